"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A text is the multiset of its five-word shingles. Every shingle sends Poisson
arrivals, at a rate given by its count, to random registers; a register keeps the shingle that
arrives first. Two texts agree in a register with the probability Jaccard similarity
of their shingles. Registers in bands name buckets, and texts that share a bucket
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.ordering import stored
from mercato.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 6
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a list of word hashes and their counts; a shorter text is one shingle."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    n = min(WORDS, len(words))
    hashes = np.zeros(len(words) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        hashes = _mixed(hashes + _ODD) + words[i:i + len(hashes)]
    return np.unique(_mixed(hashes), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """For each (shingles, counts) the shingle that arrives first in each register; 0 for texts without any.

    All shingles of the batch take their next arrival together. One whose arrival is later than every
    register of its text can't win any more and stops.
    """
    first = np.full(len(texts) * registers, np.inf)
    winner = np.zeros(len(first), np.uint64)
    if not texts:
        return winner.reshape(0, registers)
    shingle = np.concatenate([s for s, _ in texts])
    rate = np.concatenate([c / c.sum() for _, c in texts])
    text = np.repeat(np.arange(len(texts)), [len(s) for s, _ in texts])
    time, stream = np.zeros(len(shingle)), shingle
    while len(shingle):
        stream = stream + _ODD
        random = _mixed(stream)
        time = time - np.log1p((random >> np.uint64(11)) * -(2.0 ** -53)) / rate
        register = text * registers + (_mixed(random + _ODD) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        winner[register[won]] = shingle[won]
        latest = first.reshape(-1, registers).max(axis=1)
        live = time < latest[text]
        shingle, stream, rate, text, time = shingle[live], stream[live], rate[live], text[live], time[live]
    return winner.reshape(-1, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """The similarity that registers estimate: for shared shingles, the sum of 1 / sum(max(a'/a, b'/b)) over all others.

    Sorted by b/a, the shingles up to a shared one count by their share in a, the later ones by that in b.
    """
    (x, m), (y, n) = shingles(a), shingles(b)
    if not len(x) or not len(y):
        return float(len(x) == len(y))
    both = np.union1d(x, y)
    p, q = np.zeros(len(both)), np.zeros(len(both))
    p[np.searchsorted(both, x)], q[np.searchsorted(both, y)] = m / m.sum(), n / n.sum()
    ratio = np.divide(q, p, out=np.full(len(p), np.inf), where=p > 0)
    order = np.argsort(ratio, kind="stable")
    p, q = p[order], q[order]
    upto, after = np.cumsum(p), q.sum() - np.cumsum(q)
    shared = (p > 0) & (q > 0)
    return float((1 / (upto[shared] / p[shared] + after[shared] / q[shared])).sum())


def word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.shiftright(F.xxhash64(w), 32).cast("int"))


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text and band a bucket, and 32 bits of two registers more, by which the bucket can be split twice."""
    further = (np.arange(BANDS) * ROWS + ROWS + 1) % (BANDS * ROWS)
    for batch in batches:
        batch = batch.drop_duplicates("key")
        for at in range(0, len(batch), 256):  # bounds the arrays that arrivals need
            part = batch.iloc[at:at + 256]
            texts = [shingles(w) for w in part["words"]]
            full = np.array([len(s) > 0 for s, _ in texts], bool)
            registers = signatures([t for t, f in zip(texts, full) if f], BANDS * ROWS)
            won = registers.reshape(-1, BANDS, ROWS)
            bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), won.shape[:2])
            for row in range(ROWS):
                bucket = _mixed(bucket + _ODD) + won[:, :, row]
            split = (registers[:, further] >> np.uint64(48) << np.uint64(16)) + (registers[:, (further + 7) % (BANDS * ROWS)] >> np.uint64(48))
            yield pd.DataFrame({"bucket": _mixed(bucket).ravel().view(np.int64), "key": np.repeat(part["key"].to_numpy()[full], BANDS),
                                "split": split.astype(np.uint32).view(np.int32).ravel()})


def _pairs(texts: DataFrame) -> DataFrame:
    """(pivot, key) for every text and the pivots of its buckets; each pair once."""
    hashed = texts.select("key", word_hashes(F.col("text")).alias("words"))
    placed = stored(hashed.mapInPandas(_bands, "bucket long, key long, split int").distinct(), "buckets")
    sizes = stored(placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "sizes")
    shared = stored(placed.join(sizes, "bucket"), "shared")
    weight = stored(shared.groupBy("key").agg(F.sum("n").alias("weight")), "weights")
    parts = F.array(F.col("bucket"), F.xxhash64("bucket", F.shiftright("split", 16)), F.xxhash64("bucket", "split"))
    places = stored(shared.join(weight, "key").select(F.explode(parts).alias("bucket"), "key", "weight"), "places")
    pivots = (places.groupBy("bucket").agg(F.max(F.struct("weight", "key")).alias("most"), F.count("*").alias("n"))
              .where("n > 1").select("bucket", F.col("most.key").alias("pivot")))
    met = places.join(stored(pivots, "pivots"), "bucket").where("key != pivot")
    return stored(met.select(F.least("pivot", "key").alias("pivot"), F.greatest("pivot", "key").alias("key")).distinct(), "pairs")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (pivot, key) whose texts are similar enough; the texts meet as lists of word hashes."""
    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([probability_jaccard(x, y) for x, y in zip(a, b)], dtype=float)

    wanted = stored(pairs.select(F.explode(F.array("pivot", "key")).alias("key")).distinct(), "wanted")
    found = texts.join(wanted, "key", "left_semi").dropDuplicates(["key"])
    found = stored(found.select("key", word_hashes(F.col("text")).alias("words")), "candidates")
    both = (pairs.join(found.withColumnRenamed("words", "b"), "key")
            .join(found.select(F.col("key").alias("pivot"), F.col("words").alias("a")), "pivot"))
    return both.where(compared("a", "b") >= similarity - 1e-9).select("pivot", "key")


def components(links: DataFrame) -> DataFrame:
    """(key, label) for every key in ``links`` (two long columns) but the smallest of its component, which is the label.

    Links are turned towards the smallest neighbour, in turn for larger and smaller neighbours, until
    every component is a star. Each turn is written, and no component is gathered in one row.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("key"), F.least(a, b).alias("label")).distinct(), "links")
    while True:
        ends = links.select("key", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("label", F.lit(0), F.lit(1)))
        if not ends.groupBy("key").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count():
            return links  # every key has one label, and no label is a key
        both = links.union(links.select("label", "key"))
        least = both.groupBy("key").agg(F.min("label").alias("least")).withColumn("least", F.least("key", "least"))
        links = both.where("label > key").join(least, "key").select(F.col("label").alias("key"), F.col("least").alias("label"))
        links = stored(links.distinct(), "links")
        least = links.groupBy("key").agg(F.min("label").alias("least"))
        links = stored(links.join(least, "key").where("label != least").select("label", "least")
                       .union(least).toDF("key", "label").distinct(), "links")


def text_classes(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, label) for each text of ``texts`` (key, text) that is linked to one with a smaller key."""
    return components(_similar(_pairs(texts), texts, similarity))


def _classed(docs: DataFrame, similarity: float) -> DataFrame:
    """``docs`` with ``_class``, the smallest doc_id of its class, and ``_label``, which names a class even if it has no doc_id."""
    text = F.coalesce("text", F.lit(""))
    labels = text_classes(docs.select(F.xxhash64(text).alias("key"), text.alias("text")), similarity)
    labels = labels.select(F.col("key").alias("_key"), F.col("label").alias("_label"))
    keys = docs.select("doc_id", F.xxhash64(text).alias("_key")).groupBy("_key").agg(F.min("doc_id").alias("_least"))
    classed = keys.join(labels, "_key", "left").withColumn("_label", F.coalesce("_label", "_key"))
    least = classed.groupBy("_label").agg(F.min("_least").alias("_class"))
    classed = stored(classed.join(least, "_label").select("_key", "_class", "_label"), "classes")
    return docs.withColumn("_key", F.xxhash64(text)).join(classed, "_key").drop("_key")


def with_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``class_id``, the smallest doc_id among the documents that are copies or near copies of each other.

    Similarity carries over: if a is like b and b like c, all three share a class. Case and white space
    don't count. A null text is an empty one, and texts without words are alike only if equal. A class whose doc_ids
    are all null has a null class_id. Texts are told apart by 64-bit hashes. A column named class_id is replaced.
    """
    return _classed(docs.drop("class_id"), similarity).withColumnRenamed("_class", "class_id").drop("_label")


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: that with the smallest doc_id, once if it is repeated.

    Of a class's rows that share this doc_id, or of all its rows if none has a doc_id, any one stays.
    """
    first = _classed(docs, similarity).where(F.col("doc_id").eqNullSafe(F.col("_class")))
    return first.dropDuplicates(["_label"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of copies and near copies."""
    return with_classes(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")
