"""Quality rules and shards against plain Python; all texts are made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from helixmart.llm import kd_shards, quality_rules
from helixmart.session import cut_lineage


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_plain_python(spark):
    draw = random.Random(5)
    parts = ["a", "b", "é😀", "#x", "|", " ", " ", " ", "\n", "\n", "\t", "\r\n", "\x0b", "\xa0", "a b a b a b"]
    texts = [None, "", " \n ", "\n\n", "w " * 30_000, *("".join(draw.choices(parts, k=draw.randint(1, 60)))
                                                       for _ in range(800))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in quality_rules.describe_quality(docs.drop("n_words")).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_counts(texts[r.doc_id]), repr(texts[r.doc_id])


def test_outliers_of_each_source_are_rejected(spark):
    draw = random.Random(6)
    rows = []
    for i in range(900):
        lang, source = draw.choice([("en", "big"), ("en", "big"), ("de", None), ("fr", f"small{i % 40}")])
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(40, 200))]
        junk = i % 30 == 0
        rows.append((i, " ".join(w + "###" * junk for w in words), lang, source, junk))
    rows += [(900, None, "en", "big", True), (901, "too short", None, None, True), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, distance boolean")
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in rows if not r[4])
    assert quality_rules.good_documents(docs.limit(0)).count() == 0


def test_distance_is_mahalanobis(spark):
    draw = np.random.default_rng(2)
    names = ["a", "b", "c", "d", "e"]
    points = draw.normal(size=(50, 5)) @ draw.normal(size=(5, 5))
    spread, centre = np.cov(points.T), points.mean(axis=0)
    rows = [(*map(float, p), centre.tolist(), [r[:i + 1] for i, r in enumerate(np.linalg.cholesky(spread).tolist())])
            for p in points]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)
                                  + ", mean array<double>, root array<array<double>>")
    found = [r.distance for r in quality_rules._with_distance(table, names).collect()]
    away = points - centre
    assert np.allclose(found, np.sqrt(np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)))


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(7)
    rows = [(i, "é" * draw.randint(0, 400), draw.choice(["en", "de", None]), draw.choice(["hot"] * 9 + [f"s{i % 7}"]), i)
            for i in range(3000)]
    rows += [(1, "same", "en", "hot", 0)] * 1500 + [(None, None, None, None, 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, shard int").repartition(5)
    found = kd_shards.deal_shards(docs).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len(t := (text or "").encode()) + 8, zlib.crc32(t)) for i, text, *_ in rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 24
    assert max(abs(s - mean) for s in sizes.values()) < 1000
    assert kd_shards.deal_shards(docs.limit(0)).count() == 0
    assert kd_shards.deal_shards(cut_lineage(docs.limit(3))).count() == 3
