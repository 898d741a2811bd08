"""Labelled samples, folds and calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """True for keys of one fold, by the CRC-32 of the key as text; a null key counts as held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    per_class: int) -> tuple[DataFrame, int, int]:
    """About ``per_class`` labelled documents of each class at most, as (doc_id, label, text), and how many there are
    in all with label 0 and with label 1.

    The sample is drawn by a hash of doc_id, so it is the same on every run. Labels other than 0 and 1 and ids whose
    labels disagree teach nothing. The sampled labels are few by construction and go to where the texts are.
    """
    known = (
        labels.where(learn_from & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
        .where(F.col("label") == F.col("_other")).drop("_other")
    )
    sizes = dict(known.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1_000_000))
    keep = F.lit(False)
    for value, n in sizes.items():
        keep = keep | ((F.col("label") == value) & (draw < min(1_000_000, 1_000_000 * per_class // n)))
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(keep)), "doc_id").select("doc_id", "label", "text")
    return sample, sizes.get(0, 0), sizes.get(1, 0)


def fit_logistic(values: np.ndarray, labels: np.ndarray, share: float = 0.5, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve of labels over values, where label 1 has the given share (Newton's method)."""
    if len(labels) == 0 or labels.min() == labels.max():
        return 1.0, 0.0
    scale = values.std() or 1.0
    x = np.stack([values / scale, np.ones(len(values))], axis=1)
    weigh = np.where(labels > 0, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    target = np.where(labels > 0, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    a = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -35, 35)))
        slope = x.T @ (weigh * (p - target)) + 1e-3 * a
        bend = (x * (weigh * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        a -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return (float(a[0] / scale), float(a[1])) if a[0] > 0 else (0.0, float(np.log(share / (1 - share))))
