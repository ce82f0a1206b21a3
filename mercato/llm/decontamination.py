"""Documents that hold passages of a benchmark, found by shared q-grams on nearby diagonals.

A passage copied with at most k edits keeps at least ``length - Q + 1 - k * Q`` of its
q-grams, all on diagonals (place in the document less place in the passage) no more than k
apart. Bands of 2k + 2 diagonals that overlap by half therefore hold them all in one band.
Bands with that many shared q-grams are verified by an alignment within the band.

Besides its long passages an item has shorter ones that overlap, so that a quote from anywhere in it
holds one of them whole. The long ones find copies whose edits crowd in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ordering import stored
from mercato.sources.tables import read_table

Q = 10
#: Edits allowed per character of a passage.
EDITS = 0.07
#: Longer benchmark items are cut into passages of at most this length; one passage in a document suffices.
PASSAGE = 400
#: Length of the overlapping passages, and the distance from one to the next. Every quote as long as both together holds one.
WINDOW, STEP = 200, 100
#: Characters of benchmark text that go to the tasks at a time.
BLOCK = 2_000_000
#: Size of the table that tells most q-grams foreign to the benchmark at a glance.
SLOT_BITS = 23
LEAKS = "array<struct<item_id:bigint,edits:int>>"


def plain(text: str) -> np.ndarray:
    """Code points of ``text`` in lower case with single spaces."""
    return np.frombuffer(" ".join(text.lower().split()).encode("utf-32-le", "replace"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of each q-gram, put together from those of 1, 2, 4, ... characters."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    whole, length = np.zeros(len(codes) + 1, np.uint64), 0
    part, size, factor = codes.astype(np.uint64), 1, 0x100000001B3
    while length < Q:
        if Q & size:
            whole = whole[:len(whole) - size] * np.uint64(factor) + part[length:]
            length += size
        part = part[:-size] * np.uint64(factor) + part[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return whole


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


@dataclass
class Passages:
    """The q-grams of a block of benchmark items, sorted, with the passage and place of each.

    ``taken`` marks the slots that their hashes fall into, ``window`` the overlapping passages.
    """

    items: np.ndarray
    window: np.ndarray
    codes: list[np.ndarray]
    budget: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    taken: np.ndarray


def _windows(whole: np.ndarray) -> list[np.ndarray]:
    """The overlapping passages of an item; the last one ends where the item ends."""
    last = len(whole) - WINDOW
    return [whole[at:at + WINDOW] for at in [*range(0, last, STEP), last]] if last > 0 else []


def indexed(items: list[tuple[int, str]]) -> Passages:
    ids, window, codes = [], [], []
    for item, text in items:
        whole = plain(text)
        long = [p for p in np.array_split(whole, max(-(-len(whole) // PASSAGE), 1)) if len(p) >= Q]
        short = _windows(whole)
        ids += [item] * (len(long) + len(short))
        window += [False] * len(long) + [True] * len(short)
        codes += long + short
    length = np.array([len(c) for c in codes], np.int64)
    budget = np.minimum((length * EDITS).astype(np.int64), (length - Q) // Q)
    grams = np.concatenate([_grams(c) for c in codes] or [np.zeros(0, np.uint64)])
    passage = np.repeat(np.arange(len(codes)), length - Q + 1)
    place = np.concatenate([np.arange(n - Q + 1) for n in length] or [np.zeros(0, np.int64)])
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    taken = np.zeros(1 << SLOT_BITS, bool)
    taken[_slot(distinct)] = True
    return Passages(np.array(ids, np.int64), np.array(window, bool), codes, budget, length - Q + 1 - budget * Q,
                    distinct, np.append(first, len(grams)), passage[order], place[order], taken)


def edits(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """Fewest edits that turn ``passage`` into a part of ``text``, on the diagonals ``low`` to ``high``."""
    diagonal = np.arange(low, high + 1)
    far = len(passage) + len(text) + 1
    cost = np.where((diagonal >= 0) & (diagonal <= len(text)), 0, far)
    for i, code in enumerate(passage, 1):
        at = diagonal + i  # characters of the text used so far
        inside = (at >= 1) & (at <= len(text))
        differs = np.where(inside, text[np.clip(at - 1, 0, len(text) - 1)] != code, far)
        best = np.minimum(cost + differs, np.append(cost[1:], far) + 1)
        best = np.where((at >= 0) & (at <= len(text)), best, far)
        cost = np.minimum.accumulate(best - diagonal) + diagonal
    return int(cost.min())


def _verified(passage: np.ndarray, diagonal: np.ndarray, codes: np.ndarray, known: Passages) -> dict[int, int]:
    """The fewest edits of each item that has one of the passages in the text ``codes``, given the shared q-grams."""
    result: dict[int, int] = {}
    if not len(passage):
        return result
    half = known.budget[passage] + 1
    for shift in (0, 1):
        band = (diagonal + shift * half) // (2 * half)
        lowest, span = band.min(), band.max() - band.min() + 1
        both, count = np.unique(passage * span + band - lowest, return_counts=True)
        for p, b in ((x // span, x % span + lowest) for x in both[count >= known.least[both // span]]):
            width, item = 2 * int(known.budget[p] + 1), int(known.items[p])
            if result.get(item) != 0:
                low = int(b) * width - shift * width // 2
                fewest = edits(known.codes[p], codes, low, low + width - 1)
                if fewest <= known.budget[p]:
                    result[item] = min(fewest, result.get(item, fewest))
    return result


def found(text: str, known: Passages) -> list[dict]:
    """The items with a passage in ``text``, each with its fewest edits.

    The overlapping passages count only for items without a long one in the text.
    """
    codes = plain(text)
    grams = _grams(codes)
    if not len(grams) or not len(known.grams):
        return []
    where = np.flatnonzero(known.taken[_slot(grams)])
    at = np.searchsorted(known.grams, grams[where]).clip(max=len(known.grams) - 1)
    same = known.grams[at] == grams[where]
    where, at = where[same], at[same]
    if not len(where):
        return []
    start, times = known.first[at], known.first[at + 1] - known.first[at]
    shared = np.repeat(start - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
    passage, diagonal = known.passage[shared], np.repeat(where, times) - known.place[shared]
    enough = np.bincount(passage, minlength=len(known.least)) >= known.least  # in all bands together
    passage, diagonal = passage[enough[passage]], diagonal[enough[passage]]
    window = known.window[passage]
    result = _verified(passage[~window], diagonal[~window], codes, known)
    window &= ~np.isin(known.items[passage], list(result))
    result |= _verified(passage[window], diagonal[window], codes, known)
    return [{"item_id": item, "edits": n} for item, n in sorted(result.items())]


def _search(known: Passages) -> Callable:
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([found(t, known) for t in texts], dtype=object)

    return search.asNondeterministic()  # or a filter on the result would search every text a second time


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``, an array of (item_id, edits) for the benchmark items with a passage in the text.

    An unchanged quote of 300 characters from anywhere in an item is found, and so is a shorter item as a whole.
    Whole texts are searched; null and empty ones hold nothing. Case and white space don't count. Items
    without an id, and those under ten characters, are never found. The benchmark goes to the tasks
    in blocks of bounded size, each of which searches all documents. A column named leaks is replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 2 * size // BLOCK + 1
    items = stored(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "benchmark")
    leaks = F.array().cast(LEAKS)
    for block in range(blocks):
        known = indexed([tuple(r) for r in items.where(F.col("block") == block).select("item_id", "text").collect()])
        leaks = F.concat(leaks, _search(known)(F.coalesce("text", F.lit(""))))
    return docs.drop("leaks").withColumn("leaks", leaks)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document holds, with the edits between them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("leaks"))
