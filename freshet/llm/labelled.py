"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.common import crc_fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int,
                    *extra: str) -> DataFrame:
    """At most ``per_class`` documents of each class (0 and 1): ``text``, ``label``, ``part``, ``extra``.

    ``usable`` is a condition on ``doc_id`` that excludes held-out rows. Documents are taken
    in an order that depends on their id alone. ``part`` (0 .. 3) is a second random split,
    for calibration. Rows with a null label are never used.
    """
    ids = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter(usable)
    order = F.xxhash64(F.lit(label), F.col("doc_id"))
    picked = reduce(DataFrame.unionByName, [
        ids.filter(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)])
    picked = picked.dropDuplicates(["doc_id"]).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4)))
    # At most 2 * per_class ids, whatever the size of the tables.
    return docs.select("doc_id", "text", *extra).join(F.broadcast(picked), "doc_id").select("text", "label", "part", *extra)


def outside_fold(folds: int, held_out: int) -> Column:
    """Condition on ``doc_id``: not in the held-out fold."""
    return crc_fold("doc_id", folds) != held_out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-5) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression with equally weighted classes."""
    if len(np.unique(y)) < 2:
        return 0.0, (5.0 if len(y) and y[0] else -5.0)
    centre, spread = x.mean(), x.std() + 1e-9
    design = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - ridge * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)
