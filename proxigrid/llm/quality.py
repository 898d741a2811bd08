"""Quality classifier: naive Bayes features under a linear support vector machine (Wang and Manning, 2012).

A text is the set of its byte n-grams, each scaled by the log ratio of its frequency in good and poor texts.
Dual coordinate descent fits a linear hinge-loss model on these features, and a logistic curve turns margins
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.labels import fit_logistic, held_out, labelled_sample

FEATURES = 1 << 17
SIZES = (1, 2, 3, 4)
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 6000


def ngram_set(text: str | None) -> np.ndarray:
    """Hashed ids of the distinct byte n-grams of the whole text, in order; none for a null or empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    seen = np.zeros(FEATURES, bool)
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(SIZES) + 1):
        if len(data) < n:
            break
        code = code[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        if n in SIZES:
            h = code * np.uint32(2654435761)
            seen[(h ^ (h >> np.uint32(15))) & np.uint32(FEATURES - 1)] = True
    return np.flatnonzero(seen).astype(np.int32)


class QualityModel:
    """Weights of the n-grams (class ratio times support vector weight) and the logistic curve over margins."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, shift: float):
        self.weights, self.bias, self.slope, self.shift = weights.astype(np.float32), bias, slope, shift

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum(dtype=np.float64)) / max(len(grams), 1) ** 0.5 + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_set(text)) + self.shift, -35, 35))))


def fit(grams: list[np.ndarray], labels: np.ndarray, share: float = 0.5, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on n-gram sets and 0/1 labels, where label 1 has the given share outside the sample. With a single class, every text scores that class's label."""
    if len(labels) == 0 or labels.min() == labels.max():
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, 35.0 if len(labels) and labels[0] else -35.0)
    rng = np.random.default_rng(0)
    counts = np.ones((2, FEATURES))
    for g, y in zip(grams, labels, strict=True):
        counts[int(y), g] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    # a fifth of the sample is kept from the descent, so that the logistic curve sees margins of unseen texts
    kept = rng.permutation(len(labels)) % 5 == 0
    train = np.flatnonzero(~kept)
    sign = np.where(labels > 0, 1.0, -1.0)
    weigh = np.where(labels > 0, 0.5 / max(labels[train].mean(), 1e-9), 0.5 / max(1 - labels[train].mean(), 1e-9)) * cost
    values = [ratio[g] / max(len(g), 1) ** 0.5 for g in grams]
    square = np.array([v @ v + 1 for v in values])
    w, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(labels))
    for _ in range(passes):
        for i in rng.permutation(train):
            slope = sign[i] * (w[grams[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), weigh[i])
            if (step := (new - dual[i]) * sign[i]):
                w[grams[i]] += step * values[i]
                bias += step
                dual[i] = new
    model = QualityModel(w * ratio, bias, 1.0, 0.0)
    model.slope, model.shift = fit_logistic(np.array([model.margin(grams[i]) for i in np.flatnonzero(kept)]), labels[kept], share)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, learn_from: Column) -> QualityModel:
    """Fit on a bounded sample of the labelled documents for which ``learn_from`` (over doc_id) holds.

    N-grams are extracted on the executors; the sample, at most ``SAMPLE_PER_CLASS`` texts of each class, is small
    enough to fit in one place.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grams = [ngram_set(t.as_py()) for t in b["text"]]
            yield pa.record_batch([b["doc_id"], b["label"], pa.array(grams, pa.list_(pa.int32()))], ["doc_id", "label", "grams"])

    sample, poor, good = labelled_sample(docs, labels, "quality", learn_from, SAMPLE_PER_CLASS)
    rows = sample.mapInArrow(extract, "doc_id long, label int, grams array<int>").toArrow().sort_by("doc_id")
    return fit([g.values.to_numpy() for g in rows["grams"]], rows["label"].to_numpy(),
               good / max(poor + good, 1))


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is good; null and empty texts get the score of having no n-grams."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = (4, 2), accept: float = 0.7) -> DataFrame:
    """Score every document for quality with a model that learns from the labels outside one fold.

    Documents whose doc_id falls in the fold ``(parts, part)`` never teach. Only texts are scored, so equal texts get
    equal scores. Every row of ``docs`` comes back, with nulls and repeats; an empty table gives an empty result.
    Returns doc_id, held_out, score and predicted (1 from ``accept`` on).
    """
    out = held_out("doc_id", *fold)
    model = train_quality_model(docs, labels, ~out)
    return docs.select("doc_id", out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of ``folder``."""
    return score_quality(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
