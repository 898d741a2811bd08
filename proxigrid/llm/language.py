"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

The text speaks through byte n-gram likelihoods. The language that the markup declares and the suffix of the address
count as much as they have agreed with the texts so far. The host adds a prior: what its other pages are written in,
smoothed towards its domain, and that towards all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.tables import stored

FEATURES = 1 << 16
SIZES = (1, 2, 3)
#: Documents of each language that the n-gram model learns from at most.
SAMPLE_PER_LANGUAGE = 2000
#: N-grams overlap, so each counts as this much independent evidence.
TEXT_WEIGHT = 0.25
#: Pages' worth of the wider level that smooth a host by its domain, a domain by all pages, and an agreement count.
SMOOTHING = 5.0

HIDDEN = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->"


def visible_text(html: str | Column) -> Column:
    """The text of a page without tags, comments, scripts, styles and navigation; null counts as empty."""
    shown = F.regexp_replace(F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit("")), HIDDEN, " ")
    return F.trim(F.regexp_replace(F.regexp_replace(shown, r"(?s)<[^>]*>|&\w+;", " "), r"\s+", " "))


def ngrams(text: str) -> np.ndarray:
    """Hashed byte n-grams of a whole text, ASCII letters in lower case, digits and the like left out."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    data = data[np.concatenate([data[:1] != 32, (data[1:] != 32) | (data[:-1] != 32)])]
    found, code = [], np.zeros(len(data), np.uint32)
    for n in SIZES:
        if len(data) < n:
            break
        code = code[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        h = code * np.uint32(2654435761)
        found.append((h ^ (h >> np.uint32(15))) & np.uint32(FEATURES - 1))
    return np.concatenate(found) if found else data


def train_text_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every n-gram in each, from a bounded sample of texts with a known language.

    ``docs`` has text and lang. The sample is drawn by a hash of the text, so that it is the same on every run.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    keep = F.lit(False)
    for lang, n in sizes.items():
        keep = keep | ((F.col("lang") == lang)
                       & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < min(1_000_000, 1_000_000 * SAMPLE_PER_LANGUAGE // n)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True):
                grams = np.bincount(ngrams(text), minlength=FEATURES)
                totals[lang] = totals[lang] + grams if lang in totals else grams
        for lang, n in totals.items():
            there = np.flatnonzero(n)
            yield pa.record_batch([pa.array([lang] * len(there), pa.string()), pa.array(there), pa.array(n[there])], ["lang", "gram", "n"])

    rows = known.where(keep).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sizes)
    counts = np.full((len(langs), FEATURES), 0.5)
    for i, lang in enumerate(langs):
        own = rows[rows["lang"] == lang]
        counts[i, own["gram"]] += own["n"]
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The most probable language of every page, among those of ``docs``.

    ``pages`` has page_id, url and html, ``docs`` text and lang. A page without text, declaration or address is judged by
    what is left, at last by the shares of all pages; ties go to the first language by name. Repeated rows come back
    repeated. If no document has a language, lang is null. An empty table gives an empty result. Hosts may hold any
    share of the pages: only their counts are grouped.

    Returns page_id, host, declared (language code or null), lang and score (its probability).
    """
    spark = pages.sparkSession
    langs, log_p = train_text_model(docs)
    if not langs:
        return pages.select("page_id", _host().alias("host"), _declared().alias("declared"),
                            F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("score"))
    shared = spark.sparkContext.broadcast(log_p.T.astype(np.float32).copy())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.zeros((len(b), shared.value.shape[1]))
            for i, text in enumerate(b["text"].to_pylist()):
                found[i] = TEXT_WEIGHT * shared.value[ngrams(text)].sum(axis=0, dtype=np.float64)
            found -= found.max(axis=1, keepdims=True)
            width = found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(b) * width + 1, width), pa.int32()), pa.array(found.ravel()))
            yield pa.record_batch([*(b[c] for c in ("page_id", "host", "declared")), lists], ["page_id", "host", "declared", "text_log"])

    texts = stored(
        pages.select("page_id", _host().alias("host"), _declared().alias("declared"), visible_text("html").alias("text"))
        .mapInArrow(weigh, "page_id long, host string, declared string, text_log array<double>"), "page-texts")
    names = F.array(*map(F.lit, langs))
    pages_by = texts.withColumns({
        "domain": F.coalesce(F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.lit("")),
        "suffix": F.coalesce(F.regexp_extract("host", r"([^.]+)$", 1), F.lit("")),
        "host": F.coalesce("host", F.lit("")), "said": F.coalesce("declared", F.lit("")), "own": _shares(F.col("text_log")),
    })
    evidence = pages_by
    total = _sums(pages_by, [], langs).first()
    everywhere = F.array(*(F.lit((total[f"n{i}"] or 0.0) + 1.0) for i in range(len(langs))))
    everywhere = F.transform(everywhere, lambda n: n / F.aggregate(everywhere, F.lit(0.0), lambda a, x: a + x))
    for key in ("domain", "host", "said", "suffix"):
        # counts are few per key and join on it; a hot key is split by the join, not gathered
        sums = _sums(pages_by, [key], langs).select(key, F.array(*(f"n{i}" for i in range(len(langs)))).alias(f"{key}_n"))
        evidence = evidence.join(sums, key)
    def minus_own(key: str) -> Column:
        return F.zip_with(f"{key}_n", "own", lambda n, o: F.greatest(n - o, F.lit(0.0)))

    domain = _smooth(minus_own("domain"), everywhere)
    prior = _smooth(minus_own("host"), domain)
    log_score = F.zip_with(F.zip_with("text_log", prior, lambda t, p: t + F.log(p)),
                           F.zip_with(_agreement(minus_own("said"), everywhere), _agreement(minus_own("suffix"), everywhere),
                                      lambda a, b: a + b), lambda x, y: x + y)
    return (
        evidence.withColumn("score", _shares(log_score))
        .withColumn("best", F.array_position("score", F.array_max("score")).cast("int"))
        .select("page_id", F.when(F.col("host") != "", F.col("host")).alias("host"), "declared",
                F.element_at(names, F.col("best")).alias("lang"), F.array_max("score").alias("score"))
    )


def _host() -> Column:
    return F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))


def _declared() -> Column:
    """The primary language code that the html tag declares."""
    code = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    return F.when(code != "", code)


def _shares(logs: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(logs)
    weights = F.transform(logs, lambda x: F.exp(x - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda w: w / total)


def _sums(pages: DataFrame, keys: list[str], langs: list[str]) -> DataFrame:
    """Pages of each language by key, each page counted by the probabilities that its text gives."""
    return pages.groupBy(*keys).agg(*(F.sum(F.col("own")[i]).alias(f"n{i}") for i in range(len(langs))))


def _smooth(counts: Column, wider: Column) -> Column:
    """Shares by counts that start from ``SMOOTHING`` pages' worth of the wider shares."""
    total = F.aggregate(counts, F.lit(SMOOTHING), lambda a, x: a + x)
    return F.zip_with(counts, wider, lambda n, p: (n + SMOOTHING * p) / total)


def _agreement(counts: Column, everywhere: Column) -> Column:
    """How much likelier a declaration or suffix is in each language than in general, as logs."""
    return F.zip_with(_smooth(counts, everywhere), everywhere, lambda p, q: F.log(p / q))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all pages of ``folder``, with its documents as examples of each language."""
    return identify_languages(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("pages", "documents")))
