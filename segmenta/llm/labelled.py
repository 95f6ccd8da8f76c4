"""Bounded, repeatable samples of labelled texts, and the logistic fit the classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``label, text`` (UTF-8 bytes) of at most ``per_label`` documents of each label.

    ``labels`` has ``doc_id, label``; null ids and labels are left out. The ids with the
    smallest hashes are taken, so reruns agree, and the list of chosen ids is small enough
    to broadcast: ``per_label`` rows for each label.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.select("doc_id", "label").dropna().distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place"))
    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("label", "text"))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                 penalty: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression over sparse entries, both classes weighing the same."""
    y = labels.astype(float)
    balance = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, m, v = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for t in range(1, steps + 1):
        margin = np.bincount(rows, w[columns] * values, len(y)) + w[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y)
        gradient = np.append(np.bincount(columns, values * error[rows], width) + penalty * w[:-1], error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-10)
    return w[:-1], float(w[-1])
