"""Logistic regression on a bounded sample of labelled rows, by Newton steps on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 20_000


def sample_labels(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, label`` (0 or 1) of at most ``rows`` documents, chosen by a hash of the id.

    Repeated ids count once, with their largest label; rows without id or
    label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    once = known.groupBy("doc_id").agg(F.max((F.col(label) > 0).cast("int")).alias("label"))
    return once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """One row of ``docs`` for each sampled id, with its label. ``sample`` has a fixed bound, so it is broadcast."""
    return docs.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> tuple[float, np.ndarray]:
    """Intercept and weights. Without both classes the weights are zero and the intercept is the smoothed rate."""
    if len(labels) == 0 or labels.min() == labels.max():
        rate = (labels.sum() + 0.5) / (len(labels) + 1)
        return float(np.log(rate / (1 - rate))), np.zeros(features.shape[1])
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - center) / scale])
    penalty = np.diag([1e-6, *[ridge] * features.shape[1]])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, gradient)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0] - (weights[1:] * center / scale).sum()), weights[1:] / scale
