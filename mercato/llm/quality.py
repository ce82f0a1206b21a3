"""A quality classifier: naive Bayes support vectors over character n-grams.

Each text is the set of its n-grams. An n-gram's indicator is scaled by the log ratio of
its frequency in good and in bad texts, and a linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.learning import calibrated, held_out, labelled, scored, sigmoid
from mercato.sources.tables import read_table

LONGEST = 4
BITS = 18
THRESHOLD = 0.7
#: Below this score a document is rejected from a corpus. Doubtful ones up to ``THRESHOLD`` stay: among held-out texts
#: more of them are good than bad.
REJECTED = 0.3


def indicators(text: str) -> np.ndarray:
    """The buckets of all n-grams of one to four characters in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    present, gram = np.zeros(1 << BITS, bool), np.zeros(len(codes), np.uint64)
    for n in range(min(LONGEST, len(codes))):
        gram = gram[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
        present[(gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)] = True
    return np.flatnonzero(present)


def fitted(sets: list[np.ndarray], y: np.ndarray, cost: float = 1.0, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """(ratio, weight) of each bucket. Both labels weigh the same, however rare one is."""
    counts = [np.bincount(np.concatenate([s for s, l in zip(sets, y) if l == label] or [np.zeros(0, int)]),
                          minlength=1 << BITS) + 1.0 for label in (1, 0)]
    good, bad = max((y == 1).sum(), 1), max((y == 0).sum(), 1)
    ratio = np.log(counts[0] / (good + 2)) - np.log(counts[1] / (bad + 2))
    weight, alpha = np.zeros(1 << BITS), np.zeros(len(y))
    sign, limit = np.where(y == 1, 1.0, -1.0), cost * len(y) / 2 / np.where(y == 1, good, bad)
    values = [ratio[s] / (np.linalg.norm(ratio[s]) or 1.0) for s in sets]
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(y)):
            if len(sets[i]):
                step = np.clip(alpha[i] + 1 - sign[i] * (weight[sets[i]] @ values[i]), 0, limit[i]) - alpha[i]
                alpha[i] += step
                weight[sets[i]] += step * sign[i] * values[i]
    return ratio, weight


def margin(model: tuple[np.ndarray, np.ndarray], present: np.ndarray) -> float:
    ratio, weight = model
    return float(weight[present] @ ratio[present] / (np.linalg.norm(ratio[present]) or 1.0))


def with_quality(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, learned from ``labels`` (doc_id, quality).

    Null and empty texts get the score of a text without n-grams. If the labels hold
    only one class, or none, every score is 1 unless all are bad, then 0. Equal texts get equal scores.
    """
    texts, y = labelled(docs, labels, "quality")
    if len(set(y)) < 2:
        return docs.withColumn(column, F.lit(float(not len(y) or y[0])))
    model, (slope, offset) = calibrated([indicators(t) for t in texts], y, fitted, margin)
    model = tuple(part.astype(np.float32) for part in model)
    return scored(docs, column, lambda text: float(sigmoid(slope * margin(model, indicators(text)) + offset)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether it passes the threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs, read_table(spark, folder, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
