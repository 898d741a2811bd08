"""Phrase collocations by dynamic itemset counting: two to four words that stand together more often than their parts.

The documents are dealt into shards that are scanned in turn, over and over. Single words are counted from the start. A
longer phrase joins the counting at the next shard once both phrases that it has without its first and without its last
word have reached the threshold, and leaves after one full cycle. Phrases of all lengths are thus counted in the same
scans, and only such as can reach the threshold at all.

Phrases are known by 64-bit hashes of their language and words until the frequent ones are spelt out. Tasks learn which
phrases are frequent so far from a bitmap of fixed size. A hash that shares its place there with a frequent one costs a
needless count, never a wrong one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.bitmaps import bitmap_of, marked, share, shared
from proxigrid.llm.tables import stored, text_or_empty
from proxigrid.llm.words import BYTES_AT_ONCE, mix, run_hashes
from proxigrid.session import fresh_path

LONGEST = 4
#: Shards of one cycle. More shards let longer phrases start earlier but take more jobs.
SHARDS = 2
NO_LANGUAGE = "und"

_ENDS_PIECE = np.zeros(256, np.int64)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = 1
_IS_GAP = _ENDS_PIECE > 0
_IS_GAP[list(b" \t")] = True


def _extend(left: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase and one more word."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + word)


def _texts_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and lower-case texts, about a megabyte at a time."""
    langs, texts, size = [], [], 0
    for b in batches:
        for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist()):
            langs.append(lang)
            texts.append(text.encode("utf-8", "surrogatepass").lower())
            size += len(texts[-1]) + 1
            if size >= BYTES_AT_ONCE:
                yield langs, texts
                langs, texts, size = [], [], 0
    if texts:
        yield langs, texts


class _Phrases:
    """All phrases of some texts: ``hashes[n]`` has the phrases of n words by the word they begin with."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        data = np.frombuffer(self.data, np.uint8)
        self.begins, self.ends, words = run_hashes(data, _IS_GAP)
        piece = np.cumsum(_ENDS_PIECE[data])[self.begins]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.begins, "right")
        self.holder = np.array([zlib.crc32(t) for t in texts], np.uint64)[self.text]
        self.hashes = [language_hashes(langs)[self.text]]
        self.whole = [np.ones(len(words), bool)]  # whether that many words follow within the piece
        for n in range(1, LONGEST + 1):
            m = max(len(words) - n + 1, 0)
            self.hashes.append(_extend(self.hashes[-1][:m], words[n - 1 :]))
            self.whole.append(piece[:m] == piece[n - 1 :])

    def active(self, n: int, bitmap: np.ndarray) -> np.ndarray:
        """Which phrases of n words have both phrases of n - 1 words in them marked."""
        parts = marked(bitmap, self.hashes[n - 1])
        return self.whole[n] & parts[:-1] & parts[1:]

    def spelt(self, n: int, i: int) -> str:
        """The phrase of n words that begins with word i, joined by single spaces."""
        return b" ".join(self.data[self.begins[j] : self.ends[j]] for j in range(i, i + n)).decode("utf-8", "replace")


def language_hashes(langs: list[str]) -> np.ndarray:
    """A hash of each name, which also counts the words of that language."""
    known = {lang: int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def scan(docs: DataFrame, now: Broadcast, cycle_ago: Broadcast | None) -> DataFrame:
    """Count in one shard all phrases that are due: those active by the bitmap ``now``, but not yet a whole cycle ago.

    In the first cycle these are also all single words, and all words of each language under its own hash.
    Returns hash, n and holder, the checksum of a text that has the phrase.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active_now, done = shared(now), shared(cycle_ago) if cycle_ago else None
        for langs, texts in _texts_at_once(batches):
            p = _Phrases(langs, texts)
            due = p.hashes[:2] if done is None else []
            holders = [p.holder] * len(due)
            for n in range(2, LONGEST + 1):
                active = p.active(n, active_now)
                if done is not None:
                    active &= ~p.active(n, done)
                due.append(p.hashes[n][active])
                holders.append(p.holder[: len(active)][active])
            found, first, counts = np.unique(np.concatenate(due), return_index=True, return_counts=True)
            holder = np.concatenate(holders)[first].astype(np.uint32).view(np.int32)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts), pa.array(holder)], ["hash", "n", "holder"])

    return docs.select("lang", "text").mapInArrow(count, "hash long, n long, holder int")


def count_phrases(docs: DataFrame, least: int, shards: int = SHARDS) -> DataFrame:
    """Exact counts of all words and phrases that occur ``least`` times, each with a text that has it: hash, n, holder."""
    spark = docs.sparkSession
    path = fresh_path(spark, "phrase-shards")
    docs.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards))).write.partitionBy("shard").parquet(path)
    dealt = spark.read.schema("lang string, text string, shard int").parquet(path)
    counts = spark.createDataFrame([], "hash long, n long, holder int, since int")
    known = [share(spark, bitmap_of(counts))]
    while len(known) <= shards or known[-1].value != known[-1 - shards].value:
        t = len(known) - 1
        found = scan(dealt.where(F.col("shard") == t % shards), known[t], known[t - shards] if t >= shards else None)
        # A phrase first found a cycle ago has been counted everywhere: it is frequent by now or never.
        counts = stored(
            counts.unionByName(found.withColumn("since", F.lit(t))).groupBy("hash")
            .agg(F.sum("n").alias("n"), F.min("holder").alias("holder"), F.min("since").alias("since"))
            .where((F.col("n") >= least) | (F.col("since") > t + 1 - shards)), "phrase-counts")
        known.append(share(spark, bitmap_of(counts.where(F.col("n") >= least))))
        if t >= shards:
            known[t - shards].unpersist()
    return counts.where(F.col("n") >= least).select("hash", "n", "holder")


def _held(hashes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Hash of a phrase in one certain text."""
    return (hashes ^ holders) * np.uint64(0x9E3779B97F4A7C15)


def spell_phrases(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Language and words of every counted phrase of two or more words, read from the text that ``counts`` names."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held = _held(b["hash"].to_numpy().view(np.uint64), b["holder"].to_numpy().view(np.uint32).astype(np.uint64))
            yield pa.record_batch([pa.array(held.view(np.int64))], ["hash"])

    wanted = share(docs.sparkSession, bitmap_of(counts.select("hash", "holder").mapInArrow(pairs, "hash long")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared(wanted)
        for langs, texts in _texts_at_once(batches):
            p = _Phrases(langs, texts)
            for n in range(2, LONGEST + 1):
                here = np.flatnonzero(p.whole[n] & marked(bitmap, _held(p.hashes[n], p.holder[: len(p.whole[n])])))
                found, first = np.unique(p.hashes[n][here], return_index=True)
                at = here[first]
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array([langs[i] for i in p.text[at]], pa.string()),
                                       pa.array([p.spelt(n, i) for i in at], pa.string())], ["hash", "lang", "phrase"])

    spelt = docs.select("lang", "text").mapInArrow(spell, "hash long, lang string, phrase string")
    return spelt.groupBy("hash").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def language_sizes(names: DataFrame, counts: DataFrame) -> DataFrame:
    """How many words the texts of each language have: lang and n."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["lang"], pa.array(language_hashes(b["lang"].to_pylist()).view(np.int64))], ["lang", "hash"])

    return names.mapInArrow(hashes, "lang string, hash long").join(counts, "hash").select("lang", "n")


def phrase_parts(phrases: DataFrame) -> DataFrame:
    """All shorter phrases within each phrase: hash and a of the phrase, the cut that makes the part, whether it is the
    left one (null for parts that take two cuts), its size in words and its own hash as part."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = _Phrases(b["lang"].to_pylist(), [t.encode() for t in b["phrase"].to_pylist()])
            sizes = np.bincount(p.text, minlength=b.num_rows)
            first = np.cumsum(sizes) - sizes
            for n in range(1, LONGEST):
                for begin in range(LONGEST - n + 1):
                    here = np.flatnonzero((begin + n <= sizes) & (n < sizes))
                    ends = begin + n == sizes[here]
                    yield pa.record_batch(
                        [b["hash"].take(pa.array(here)), b["a"].take(pa.array(here)), pa.array(np.full(len(here), begin or n, np.int32)),
                         pa.array(np.full(len(here), begin == 0), mask=~ends & (begin > 0)), pa.array(np.full(len(here), n, np.int32)),
                         pa.array(p.hashes[n][first[here] + begin].view(np.int64))], ["hash", "a", "cut", "left", "size", "part"])

    return phrases.select("hash", "a", "lang", "phrase").mapInArrow(split, "hash long, a long, cut int, left boolean, size int, part long")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Texts are cut at ``. , ; : ! ?`` and line ends, and their words at spaces and tabs; A-Z counts as a-z. A phrase has two
    to four words and occurs at least ``least`` times (a). For each place to cut it in two, its score is
    2,000,000 a / (l + r), where l and r count its two parts; the lowest score holds, and of equal ones the first cut.
    A phrase within a longer one that occurs at least ``covered`` percent as often is left out.

    A null language counts as ``und`` and a null text as empty; repeated rows count each time. No documents give no rows.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    counts = count_phrases(docs, least, shards)
    phrases = stored(spell_phrases(docs, counts).join(counts.select("hash", F.col("n").alias("a")), "hash"), "phrases")
    parts = stored(phrase_parts(phrases).join(counts.select(F.col("hash").alias("part"), "n"), "part"), "phrase-parts")

    within = parts.where("size > 1").groupBy(F.col("part").alias("hash")).agg(F.max("a").alias("longer"))
    scores = (
        parts.where("left is not null").groupBy("hash", "a", "cut")
        .agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("hash").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    names = docs.select("lang").distinct()
    return (
        phrases.join(within, "hash", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
        .join(scores, "hash").select("lang", "phrase", "a", "best.*")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        .join(language_sizes(names, counts), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The closest phrases of each language in all documents of ``folder``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
