"""What the text classifiers share: labelled samples, calibrated scores and scoring of whole tables."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts a classifier learns from, at most; scoring has no such bound.
SAMPLE = 4000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a hash of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Up to ``most`` texts with their labels, picked by a hash of doc_id among those not held out."""
    doc_id = F.col("doc_id")
    picked = (labels.where(~held_out(doc_id) & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(picked, "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("_label").alias("label")).orderBy("doc_id").toPandas())
    return rows["text"].tolist(), rows["label"].to_numpy(dtype=float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibration(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton steps on the regularised logistic loss."""
    scale = margins.std() or 1.0
    x = np.column_stack([margins / scale, np.ones(len(y))])
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * w)
    return w[0] / scale, w[1]


def calibrated(texts: list, y: np.ndarray, fit: Callable, margin: Callable, folds: int = 3) -> tuple:
    """A model of all texts, with a calibration from margins of texts that the models of other folds had not seen."""
    fold = np.arange(len(y)) % folds
    margins = np.zeros(len(y))
    for f in range(folds):
        seen = np.flatnonzero(fold != f)
        model = fit([texts[i] for i in seen], y[seen])
        for i in np.flatnonzero(fold == f):
            margins[i] = margin(model, texts[i])
    return fit(texts, y), calibration(margins, y)


def scored(docs: DataFrame, column: str, score: Callable[[str], float]) -> DataFrame:
    """``docs`` with ``score`` of each whole text; a null text counts as empty."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t) for t in texts], dtype=float)

    return docs.withColumn(column, scores(F.coalesce("text", F.lit(""))))
