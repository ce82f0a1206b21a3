"""A toxicity classifier: averaged subword embeddings under a linear softmax.

A passage is the bag of character n-grams of its words, so a misspelt word shares most
of its vectors with the right one. Embeddings and softmax are trained
together. A text is as toxic as its worst passage, so a long text can't hide one.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.learning import calibrated, held_out, labelled, scored, sigmoid
from mercato.sources.tables import read_table

SHORTEST, LONGEST = 3, 6
BITS = 17
SIZE = 8
#: Characters in a passage; passages overlap by half.
PASSAGE = 80
#: Texts to learn from, at most.
SAMPLE = 2500
THRESHOLD = 0.3
#: Texts that must hold an n-gram before it counts.
LEAST = 5
_BETWEEN = re.compile(r"[\W_]+")


def subwords(text: str) -> np.ndarray:
    """Buckets of the n-grams that start at each character, a row per length; -1 where one would leave its word.

    Words are runs of letters and digits in lower case, with a space at each end.
    """
    text = " " + _BETWEEN.sub(" ", text.lower()).strip() + " "
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    spaces = np.cumsum(codes == 32)
    found = np.full((LONGEST - SHORTEST + 1, len(codes)), -1, np.int32)
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, min(LONGEST, len(codes)) + 1):
        gram = gram[:len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:] + np.uint64(1)
        if n >= SHORTEST:
            within = spaces[n - 2:len(codes) - 1] == spaces[:len(codes) - n + 1]
            bucket = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32)
            found[n - SHORTEST, :len(gram)] = np.where(within, bucket, -1)
    return found


def fitted(texts: list[np.ndarray], y: np.ndarray, passes: int = 4, rate: float = 0.5) -> np.ndarray:
    """How far each bucket speaks for label 1, with a 0 at the end for index -1.

    Embeddings and softmax are trained together on the average of each text's distinct n-grams. Of
    these, the ones in fewer than ``LEAST`` texts, or in more than one of ten harmless texts, tell nothing and are left out.
    """
    random = np.random.default_rng(0)
    bags = [np.unique(t[t >= 0]) for t in texts]
    seen = np.bincount(np.concatenate(bags), minlength=1 << BITS)
    harmless = np.bincount(np.concatenate([b for b, label in zip(bags, y) if label == 0]), minlength=1 << BITS)
    useful = (seen >= LEAST) & (harmless <= max((y == 0).sum() / 10, LEAST))
    bags = [b[useful[b]] for b in bags]
    vectors, softmax, bias = np.zeros((1 << BITS, SIZE), np.float32), random.normal(0, 0.5, (2, SIZE)), np.zeros(2)
    weight = len(y) / 2 / np.where(y == 1, max(y.sum(), 1), max((1 - y).sum(), 1))
    weight /= weight.max()
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in random.permutation(len(y)):
            if len(bags[i]):
                mean = vectors[bags[i]].mean(axis=0)
                logits = softmax @ mean + bias
                chance = np.exp(logits - logits.max())
                error = step * weight[i] * (chance / chance.sum() - np.array([1 - y[i], y[i]]))
                vectors[bags[i]] -= error @ softmax
                softmax -= 0.1 * np.outer(error, mean)
                bias -= 0.1 * error
    return np.append(vectors @ (softmax[1] - softmax[0]), 0.0)


def margin(value: np.ndarray, grams: np.ndarray) -> float:
    """The highest average of ``value`` over the n-grams of a passage."""
    ends = np.arange(0, grams.shape[1] + PASSAGE // 2, PASSAGE // 2).clip(max=grams.shape[1])
    total = np.concatenate([[0.0], np.cumsum(value[grams].sum(axis=0))])[ends]
    last = np.minimum(np.arange(len(ends)) + 2, len(ends) - 1)
    return float((total[last] - total)[:-1].max() / PASSAGE)


def with_toxicity(docs: DataFrame, labels: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic, learned from ``labels`` (doc_id, toxic).

    Null and empty texts get the score of a passage without words. If the labels hold only one class,
    or none, every score is 0 unless all are toxic, then 1. Equal texts get equal scores.
    """
    texts, y = labelled(docs, labels, "toxic", SAMPLE)
    if len(set(y)) < 2:
        return docs.withColumn(column, F.lit(float(len(y) > 0 and y[0])))
    value, (slope, offset) = calibrated([subwords(t) for t in texts], y, fitted, margin)
    value = value.astype(np.float32)
    return scored(docs, column, lambda text: float(sigmoid(slope * margin(value, subwords(text)) + offset)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether it reaches the threshold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_toxicity(docs, read_table(spark, folder, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
