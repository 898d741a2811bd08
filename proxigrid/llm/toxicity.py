"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models know single words and pairs of neighbouring words. Each is as likely in a class as the number of different
words that it follows there, which copies of one text cannot inflate. These counts are discounted, and what that frees is
dealt out by backoff counts over the whole corpus that both models share, so expressions too rare for the labels weigh alike in
both. A text is as toxic as its worst word or pair, by the difference of its log-likelihoods under the two models. Means over
longer spans let long texts drown their few toxic words.

Only what stands in two contexts of toxic texts and is more common there than elsewhere can speak for toxicity. Contexts in
ordinary texts are counted for these words and pairs alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.bitmaps import bitmap_of, marked, share, shared
from proxigrid.llm.labels import fit_logistic, held_out, labelled_sample
from proxigrid.llm.tables import stored
from proxigrid.llm.words import BYTES_AT_ONCE, mix, word_hashes

#: Taken off every context count; what is seen in a single context is left to the shorter or shared counts.
DISCOUNT = 1
#: Added to every shared count, so that a rare word's few labelled contexts prove little.
SHARED_PRIOR = 50
#: How much more common than in the corpus a word or pair has to be in toxic texts for its contexts to be compared.
LIFT = 1.5
#: Words and pairs count only from this difference of log-likelihoods on.
TELLING = 1.0
#: Labelled documents of each class that the sample for the logistic curve is drawn from at most.
SAMPLE_PER_CLASS = 10_000
#: Labels sent to the texts at once; more labels take more passes over the documents.
LABELS_AT_ONCE = 2_000_000


def words_and_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of each word with the one before it (0 at a text's start), and where texts begin."""
    words, begins = word_hashes(texts)
    before = np.concatenate([words[:0], [np.uint64(0)] * min(len(words), 1), words[:-1]]).astype(np.uint64)
    before[begins[:-1][np.diff(begins) > 0]] = 0
    return words, pair_hash(before, words), begins


def pair_hash(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + words)


class ToxicityModel:
    """How much each telling word or pair speaks for toxicity, and the logistic curve over the worst of each text."""

    def __init__(self, items: np.ndarray, ratios: np.ndarray):
        order = np.argsort(items)
        self.items, self.ratios = items[order], ratios[order].astype(np.float32)
        self.slope, self.shift = 1.0, 0.0

    def ratio(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.items):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.items, hashes), len(self.items) - 1)
        return np.where(self.items[at] == hashes, self.ratios[at], 0.0)

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest ratio of any word or pair; 0 for a text without telling ones."""
        return np.concatenate([np.empty(0), *(self._worst(some) for some, in _pieces(texts))])

    def _worst(self, texts: list[str | None]) -> np.ndarray:
        words, pairs, begins = words_and_pairs(texts)
        found, sizes = np.zeros(len(texts)), np.diff(begins)
        if not len(words):
            return found
        ratios = np.maximum(self.ratio(words), self.ratio(pairs))
        found[sizes > 0] = np.maximum.reduceat(ratios, begins[:-1][sizes > 0])
        return found

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -35, 35)))


def all_labelled(docs: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """Every labelled document as (doc_id, label, text), for about ``n`` labels. Texts stay where they are read."""
    blocks = -(-n // LABELS_AT_ONCE)
    block = F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks))
    parts = [labelled_sample(docs, labels.where(block == i), "toxic", F.lit(True), n)[0] for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def _pieces(texts: list[str | None], *others: np.ndarray) -> Iterator[tuple]:
    """Texts and what belongs to them, about a megabyte at a time."""
    begin = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or "") + 1
        if size >= BYTES_AT_ONCE or i == len(texts):
            yield texts[begin:i], *(c[begin:i] for c in others)
            begin, size = i, 0


def contexts(labelled: DataFrame, wanted: Broadcast | None) -> DataFrame:
    """In how many contexts each word and pair stands: item, is_pair, n for all texts, and n0 and n1 for either half of them.

    ``wanted`` limits the items.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared(wanted) if wanted else None
        for b in batches:
            for texts, half in _pieces(b["text"].to_pylist(), b["half"].to_numpy()):
                words, pairs, begins = words_and_pairs(texts)
                half = np.repeat(half, np.diff(begins)).astype(np.uint64)
                before = np.concatenate([words[:1], words[:-1]])
                earlier = np.concatenate([pairs[:1], pairs[:-1]])
                starts = begins[:-1][np.diff(begins) > 0]
                before[starts] = earlier[starts] = 0
                inner = before != 0
                item = np.concatenate([words, pairs[inner]])
                context = np.concatenate([before, earlier[inner]]) >> np.uint64(33)
                is_pair = np.repeat([False, True], [len(words), inner.sum()])
                low = context * np.uint64(2) + np.concatenate([half, half[inner]])
                if bitmap is not None:
                    keep = marked(bitmap, item)
                    item, low, is_pair = item[keep], low[keep], is_pair[keep]
                order = np.lexsort((low, item))
                item, low, is_pair = item[order], low[order], is_pair[order]
                new = (np.diff(item, prepend=~item[:1]) != 0) | (np.diff(low, prepend=~low[:1]) != 0)
                item, low, is_pair = item[new], low[new], is_pair[new]
                columns = item.view(np.int64), is_pair, (low >> np.uint64(1)).astype(np.int32), (low & np.uint64(1)).astype(np.int8) + np.int8(1)
                yield pa.record_batch([pa.array(c) for c in columns], ["item", "is_pair", "context", "half"])

    halves = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)).cast("int").alias("half")
    return (
        labelled.select("text", halves).mapInArrow(find, "item long, is_pair boolean, context int, half byte")
        .groupBy("item", "is_pair", "context").agg(F.bit_or("half").alias("half"))
        .groupBy("item", "is_pair").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("half") != 2).alias("n0"), F.count_if(F.col("half") != 1).alias("n1"))
    )


def corpus_counts(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """How often each wanted word and pair occurs in all documents: item and total. Item 0 counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared(wanted)
        for b in batches:
            for (texts,) in _pieces(b["text"].to_pylist()):
                words, pairs, _ = words_and_pairs(texts)
                items = np.concatenate([words, pairs])
                found, n = np.unique(items[marked(bitmap, items)], return_counts=True)
                found, n = np.append(found, np.uint64(0)), np.append(n, len(words))
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["item", "total"])

    return docs.select("text").mapInArrow(count, "item long, total long").groupBy("item").agg(F.sum("total").alias("total"))


def telling_items(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Differences of log-likelihoods by models of all labelled texts (all) and of either half (first, second): item and these."""
    toxic = stored(contexts(labelled.where("label = 1"), None).where(F.col("n") > DISCOUNT), "toxic-contexts")
    wanted = share(docs.sparkSession, bitmap_of(toxic.select(F.col("item").alias("hash"))))
    uses = stored(corpus_counts(labelled.where("label = 1"), wanted), "toxic-uses")
    totals = stored(corpus_counts(docs, wanted), "word-totals")
    all_uses, everything = (max(counts.where("item = 0").agg(F.sum("total")).first()[0] or 0, 1) for counts in (uses, totals))
    items = max(toxic.where("not is_pair").count(), 1)
    telling = toxic.join(uses.withColumnRenamed("total", "uses"), "item").join(totals, "item").where(F.col("uses") / all_uses > LIFT * F.col("total") / everything)

    rare = share(docs.sparkSession, bitmap_of(telling.select(F.col("item").alias("hash"))))
    ordinary = contexts(labelled.where("label = 0"), rare).select("item", *[F.col("n" + half).alias("o" + half) for half in ("", "0", "1")])
    counts = telling.join(ordinary, "item", "left").na.fill(0, ["o", "o0", "o1"])
    # what the discount frees, dealt out by the shared counts
    freed = DISCOUNT * items * (F.col("total") + SHARED_PRIOR) / (everything + SHARED_PRIOR * items)

    def log_likelihood(contexts: str, words: float) -> Column:
        return F.log((F.greatest(F.col(contexts) - DISCOUNT, F.lit(0)) + freed) / (words + items))

    ratios = counts.select("item", *[
        (log_likelihood("n" + half, all_uses / parts) - log_likelihood("o" + half, (everything - all_uses) / parts)).alias(name)
        for half, name, parts in (("", "all", 1), ("0", "first", 2), ("1", "second", 2))])
    return ratios.where(F.greatest("all", "first", "second") >= TELLING)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, learn_from: Column) -> ToxicityModel:
    """Models from all labelled documents for which ``learn_from`` (over doc_id) holds, and shared counts of all texts.

    The logistic curve is fitted on a bounded sample of them. Each half of the texts is scored for it by models of the other
    half. Without labelled documents of both classes in ``docs`` every text gets the label there is, or 0.
    """
    present = stored(labels.where(learn_from).join(docs.select("doc_id"), "doc_id", "left_semi"), "present-labels")
    sample, ordinary, toxic = labelled_sample(docs, present, "toxic", F.lit(True), SAMPLE_PER_CLASS)
    share_of_toxic = toxic / max(ordinary + toxic, 1)
    if share_of_toxic in (0, 1):
        model = ToxicityModel(np.empty(0, np.uint64), np.empty(0))
        model.slope, model.shift = 0.0, 35.0 if share_of_toxic else -35.0
        return model
    telling = telling_items(docs, all_labelled(docs, present, ordinary + toxic)).toArrow().to_pandas()
    items = telling["item"].to_numpy(np.int64).view(np.uint64)
    model, first, second = (ToxicityModel(items, telling[name].where(telling[name] >= TELLING, 0).to_numpy(float)) for name in ("all", "first", "second"))
    context = docs.sparkSession.sparkContext
    by_other_half = F.when(F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)) == 0, _over_texts(context.broadcast(second), "worst")("text"))
    found = sample.select("label", by_other_half.otherwise(_over_texts(context.broadcast(first), "worst")("text")).alias("worst"))
    found = found.toPandas().sort_values(["worst", "label"])
    model.slope, model.shift = fit_logistic(found["worst"].to_numpy(), found["label"].to_numpy(), share_of_toxic)
    return model


def _over_texts(model: Broadcast, method: str):
    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(getattr(model.value, method)(texts.tolist()), dtype="float64")

    return apply


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic; null and empty texts get the score of having no telling words."""
    return _over_texts(SparkSession.active().sparkContext.broadcast(model), "scores")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = (5, 0), reject: float = 0.5) -> DataFrame:
    """Score every document for toxicity with models that learn from the labels outside one fold.

    Documents whose doc_id falls in the fold ``(parts, part)`` never teach. Only texts are scored, so equal texts get
    equal scores. Every row of ``docs`` comes back, with nulls and repeats; an empty table gives an empty result.
    Returns doc_id, held_out, score and predicted (1 from ``reject`` on).
    """
    out = held_out("doc_id", *fold)
    model = train_toxicity_model(docs, labels, ~out)
    return docs.select("doc_id", out.alias("held_out"), toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= reject).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of ``folder``."""
    return score_toxicity(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
