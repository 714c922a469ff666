"""Phrases against counts of every run of words in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from macroframe.llm import phrases
from macroframe.llm.phrases import cohesion, collocations

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def every_phrase(docs, least, longest=3, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(words[at : at + size] for at in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 50 * found[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def invented(n, seed=1):
    r = random.Random(seed)
    words = ["New", "york", "of", "the", "über", "ß", "a-b", "日本", "\0", *"abcdefghij"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "\r\n"]
    texts = ["".join(r.choice(words[: r.randint(2, len(words))]) + r.choice(ends) for _ in range(r.randint(0, 60))) for _ in range(n)]
    return [(text, r.choice(["en", "de", None, "und", ""])) for text in [*texts, None, "", " .,", "x" * 70_000]]


@pytest.mark.parametrize("dense,longest,top", [(1, 3, 2000), (1 << 16, 3, 5), (20, 4, 2000)])
def test_every_phrase_is_counted(spark, monkeypatch, dense, longest, top):
    docs = invented(400)
    monkeypatch.setattr(phrases, "DENSE_PAIRS", dense)
    got = collocations(spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n long"), longest=longest, top=top)
    assert got.columns == list(COLUMNS)
    assert sorted(map(tuple, got.collect())) == every_phrase(docs, 10, longest, top)


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_inside_longer_ones_are_dropped(spark, longest):
    docs = [("new york city hall", "en")] * 12 + [("york city", "en")] * 30 + [("new york", "en"), ("city hall", "de")] * 12
    found = every_phrase(docs, 10, longest)
    assert "city hall" not in {row[2] for row in found if row[0] == "en"} and "york city" in {row[2] for row in found}
    assert sorted(map(tuple, collocations(spark.createDataFrame(docs, "text string, lang string"), longest=longest).collect())) == found


@pytest.mark.parametrize("dense", [1, 100, 1 << 30])
def test_dense_and_sparse_tiles_agree(monkeypatch, dense):
    import numpy as np

    monkeypatch.setattr(phrases, "DENSE_PAIRS", dense)
    r = np.random.default_rng(2)
    left, right = r.integers(0, 3000, 20_000), r.zipf(1.3, 20_000) % 500
    left_ranks, right_ranks = r.permutation(5000)[:3000], np.where(np.arange(500) < 90, np.arange(500) % 80, -1)  # some share a rank
    got = {(a, b): n for a, b, n in zip(*phrases.pair_counts(left, right, left_ranks, right_ranks), strict=True)}
    assert got == Counter(zip(left, right, strict=True))


def test_scores_beyond_64_bits_are_exact(spark):
    counts = [(10**13 + 7, 10**13 + 9, 3 * 10**13 + 1), (12, 13, 17)]
    rows = spark.createDataFrame(counts, "a long, l long, r long").select("a", "l", "r", cohesion(F.col("a"), F.col("l"), F.col("r")).alias("score")).collect()
    assert all(row.score == 10**6 * row.a**2 // (row.l * row.r) for row in rows)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
