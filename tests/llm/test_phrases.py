"""Phrase collocations against a plain count of all phrases."""

import random
import re
import string
from collections import Counter

from proxigrid.llm.phrases import collocations

SCHEMA = "lang string, text string, phrase string, n string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_collocations(rows, least, top, covered=80):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, part) for (lang, words), a in phrases.items() for n in range(2, len(words)) for i in range(len(words) - n + 1)
              if 100 * a >= covered * counts[lang, part := words[i : i + n]]}
    ranked = {}
    for (lang, words), a in phrases.items():
        if (lang, words) not in inside:
            score, cut = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:cut]], counts[lang, words[cut:]]))
    return sorted((lang, i, phrase.decode(), -a, left, right, total[lang], -score) for lang, found in ranked.items()
                  for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


def check(spark, rows, least, top, shards):
    docs = spark.createDataFrame([(lang, text, "clash", None) for lang, text in rows], SCHEMA)
    assert sorted(map(tuple, collocations(docs, least, top, shards=shards).collect())) == plain_collocations(rows, least, top)


def test_random_texts(spark):
    rng = random.Random(5)
    words = ["a", "b", "New", "york", "CITY", "é", "x\x1cy", "中文"]
    rows = [(rng.choice(["en", "fr", None, ""]), "".join(rng.choices(words, [5, 4, 3, 3, 2, 1, 1, 1])[0] + rng.choice([" ", " ", "\t ", ", ", "\r\n"])
             for _ in range(rng.randrange(80)))) for _ in range(120)]
    rows += [("en", "new york city hall")] * 40 + [(None, None), ("en", ""), ("en", " .,; "), ("en", "long " * 20_000)]
    for shards in (1, 3):
        check(spark, rows, 5, 30, shards)


def test_no_documents(spark):
    check(spark, [], 1, 10, 2)
