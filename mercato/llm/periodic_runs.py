"""Maximal stretches of a text that repeat with a period, found by block convolution.

At every dyadic scale the words are cut into blocks. The sum of squared differences between a
block and each place of the window behind it comes from one number-theoretic transform in whole numbers; it is zero
where the block occurs again. The distance between two occurrences seeds an extension in both directions, which
compares the words themselves, so that only true repetitions remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
#: A prime with roots of unity of every order up to 2^27, and a generator of its multiplicative group.
PRIME, GENERATOR = 15 * 2 ** 27 + 1, 31
#: Words searched as one sequence, and numbers transformed at once; a longer text is a sequence of its own.
SEQUENCE, AT_ONCE = 1 << 18, 1 << 18


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def transformed(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; the inverse is not divided by the length."""
    rows, n = x.shape
    root = pow(GENERATOR, (PRIME - 1) // n * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < n // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    done = 1
    while done < n:
        first, second = x.reshape(rows, 2, n // 2 // done, done).swapaxes(0, 1)
        x = np.empty((rows, n // 2 // done, 2, done), np.uint64)
        total = first + second
        x[:, :, 0] = np.where(total >= PRIME, total - np.uint64(PRIME), total)
        x[:, :, 1] = _reduced((first + np.uint64(PRIME) - second) * powers[::done, None])
        done *= 2
    return x.reshape(rows, n)


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) for every block whose words occur again 2 size - 1 to 4 size - 2 words later.

    ``words`` are numbers from 1, followed by 6 size zeros at least.
    """
    found = []
    squares = np.concatenate([[0], np.cumsum(words * words)])
    offsets = np.arange(2 * size)
    for at in range(0, len(starts), max(1, AT_ONCE // (4 * size))):
        start = starts[at:at + max(1, AT_ONCE // (4 * size))]
        behind = start[:, None] + 2 * size - 1
        block = np.zeros((len(start), 4 * size), np.uint64)
        block[:, :size] = words[start[:, None] + np.arange(size)]
        window = words[behind + np.arange(4 * size)].astype(np.uint64)
        product = transformed(_reduced(transformed(window) * transformed(block, inverse=True)), inverse=True)
        product = _reduced(product[:, :2 * size] * np.uint64(2 * pow(4 * size, -1, PRIME) % PRIME)).astype(np.int64)
        both = (squares[start + size] - squares[start])[:, None] + squares[behind + offsets + size] - squares[behind + offsets]
        row, offset = np.nonzero(both % PRIME == product)
        found.append((start[row], offset + 2 * size - 1))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on (a < b), going forwards or backwards."""
    total, size = 0, 32
    while True:
        n = min(size, len(words) - b if step > 0 else a + 1)
        same = (words[a:a + n] == words[b:b + n] if step > 0 else words[a - n + 1:a + 1][::-1] == words[b - n + 1:b + 1][::-1])
        if not same.all():
            return total + int(same.argmin())
        if n < size:
            return total + n
        a, b, total, size = a + step * n, b + step * n, total + n, size * 2


def _reaches(words: np.ndarray, start: np.ndarray, distance: np.ndarray, size: int, shortest: int) -> np.ndarray:
    """Whether the words around each block go on repeating long enough for a run of ``shortest`` words."""
    reach = size + distance
    for step in (np.arange(size, size + shortest), -np.arange(1, shortest + 1)):
        a = start[:, None] + step
        same = (words[a] == words[a + distance[:, None]]) & (a >= 0)
        reach = reach + np.logical_and.accumulate(same, axis=1).sum(axis=1)
    return reach >= shortest


def runs(words: np.ndarray, again: np.ndarray, longest: int, shortest: int = SHORTEST) -> dict[tuple[int, int], int]:
    """{(start, end): smallest period} of every run.

    ``words`` are numbers from 1 and ``again`` is the distance to the next equal one. No run is longer than ``longest``.
    A run of period q holds a whole block of the scale that covers q, and the block occurs again q words later. Blocks with a
    word that does not recur within the scale's distances can't, and are not transformed.
    """
    n, found, size = len(words), {}, 1
    start_of, end_of, period_of = np.zeros(n, int), np.zeros(n, int), np.ones(n, int)  # a run found around each word
    while 2 * (2 * size - 1) <= longest:
        whole = n // size
        starts = np.flatnonzero(again[:whole * size].reshape(whole, size).max(axis=1) <= 4 * size - 2) * size
        # In a known run, a block that holds a whole period occurs at multiples of that period only.
        starts = starts[(starts + 5 * size > end_of[starts]) | (period_of[starts] > size)]
        padded = np.concatenate([words, np.zeros(6 * size + shortest, np.int64)]) if len(starts) else words
        start, distance = occurrences(padded, starts, size)
        known = (start + distance + size <= end_of[start]) & (distance % period_of[start] == 0)
        start, distance = start[~known], distance[~known]
        if size < shortest:
            long_enough = _reaches(padded, start, distance, size, shortest)
            start, distance = start[long_enough], distance[long_enough]
        order = np.lexsort((start, distance))
        passed, last = 0, 0
        for a, d in zip(start[order].tolist(), distance[order].tolist()):
            if d == last and a + size <= passed or a + d + size > n or (words[a:a + size] != words[a + d:a + d + size]).any():
                continue
            first = a - (_agreeing(words, a - 1, a + d - 1, -1) if a else 0)
            passed, last = a + size + _agreeing(words, a + size, a + d + size, 1), d
            end = passed + d
            if end - first >= max(shortest, 2 * d) and found.get((first, end), d) >= d:
                found[first, end] = d
                free = end_of[first:end] - start_of[first:end] < end - first
                for kept, value in ((start_of, first), (end_of, end), (period_of, d)):
                    kept[first:end][free] = value
        size *= 2
    return found


def _searched(texts: list[list[bytes]], shortest: int) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, given as words, and the text without its repetitions."""
    sizes = np.array([len(t) for t in texts])
    flat = np.empty(sizes.sum(), object)
    flat[:] = [w for t in texts for w in t]
    place = np.repeat(np.arange(len(texts)), sizes)
    word = pd.factorize(flat)[0].astype(np.int64) * len(texts) + place  # no word equals one of another text
    order = np.argsort(word, kind="stable")
    new = np.diff(word[order], prepend=-1) != 0
    number, again = np.empty(len(word), np.int64), np.full(len(word), np.iinfo(np.int64).max)
    number[order] = np.cumsum(new)
    same = np.flatnonzero(~new)
    again[order[same - 1]] = order[same] - order[same - 1]
    found = runs(number, again, int(sizes.max(initial=0)), shortest)
    first, dropped = np.cumsum(sizes) - sizes, np.zeros(len(word) + 1, int)
    spans: list[list[dict]] = [[] for _ in texts]
    for (start, end), period in sorted(found.items()):
        text = place[start]
        spans[text].append({"start": int(start - first[text]), "length": end - start, "period": period})
        dropped[start + period] += 1
        dropped[end] -= 1
    kept = np.cumsum(dropped[:-1]) == 0
    return spans, [b" ".join(flat[a:a + n][kept[a:a + n]]) for a, n in zip(first, sizes)]


def repetitions(text: Column, shortest: int = SHORTEST) -> Column:
    """The runs of a text and the text without them, as a struct of ``runs`` and ``collapsed``.

    Words are stretches without ASCII white space. A run is a stretch of ``shortest`` words or more that repeats with a
    smallest period at least twice and can't be extended; ``runs`` lists their start, length and period in words, by start
    and then length. ``collapsed`` joins by single spaces the words that no run holds after its first period. A null text is an empty one.
    """
    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def searched(column: pa.Array) -> pa.Array:
        spans, collapsed, waiting, size = [], [], [], 0
        for value in [*column.cast(pa.binary()).to_pylist(), None]:
            if waiting and (value is None or size >= SEQUENCE):
                for done, part in zip((spans, collapsed), _searched(waiting, shortest)):
                    done.extend(part)
                waiting, size = [], 0
            if value is not None:
                waiting.append(value.split())
                size += len(waiting[-1])
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return searched(F.coalesce(text, F.lit("")))


def with_repetitions(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` of each whole text (see :func:`repetitions`); such columns are replaced.

    Every row is searched by itself: repeated rows get equal results and an empty table stays empty.
    """
    found = docs.withColumn("_found", repetitions(F.col("text"), shortest))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")],
                        "_found.runs", "_found.collapsed")


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs its text has, the longest one, and digests of all runs and of the text without them.

    Of runs of equal length that which starts first counts as the longest, then that of the smaller period; its columns are
    null if there is none.
    """
    run = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_sort(transform(runs, r -> struct(r.start as start, r.period as period, r.length as length)))")
    lines = F.transform(listed, lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    found = with_repetitions(docs.select("doc_id", "text")).withColumn("_run", run)
    start, length, period = -F.col("_run.start"), F.col("_run.length"), -F.col("_run.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(F.lit(1000) * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
