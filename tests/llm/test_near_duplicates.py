"""Groups of near-duplicates against all pairs compared by brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from helixmart.llm import near_duplicates as nd
from helixmart.llm.shingles import hash_shingles, hash_words


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(1, len(words)))))


def jaccard(a, b):
    return len(a.keys() & b.keys()) / max(1, len(a.keys() | b.keys()))


def made_up_texts(count=260):
    draw = random.Random(8)
    texts = []
    for _ in range(count):
        if texts and draw.random() < 0.6:
            words = draw.choice(texts).split() or ["x"]
            for _ in range(draw.choice([0, 1, 1, 2, 3])):
                words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
            words += words[:30] if draw.random() < 0.1 else []
        else:
            words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([0, 3, 40, 120, 200]))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("paired", [16, 1])
def test_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(nd, "PAIRED_NODES", paired)
    monkeypatch.setattr(nd, "BLOCK_NODES", 4)
    texts = made_up_texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(900, None, 1), (0, texts[0], 1), (None, texts[1], 1)]
    found = nd.group_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, node int")).collect()
    bags = [bag(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and jaccard(bags[i], bags[j]) >= 0.8 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    expected = [(i, group[i]) for i in range(len(texts))] + [(900, 900), (0, group[0]), (None, group[1])]
    assert Counter((r.doc_id, r.class_id) for r in found) == Counter(expected)
    assert len(set(group)) < len(texts) - 50


def test_signatures_estimate_the_similarity():
    texts = made_up_texts(80)
    shingles = hash_shingles(hash_words(pa.array(texts)))
    signs = nd.signatures(shingles, 2000)
    bags = [bag(t) for t in texts]
    for i in range(0, 80, 3):
        for j in range(i):
            if texts[i] and texts[j]:
                exact = jaccard(bags[i], bags[j])
                assert abs(np.mean(signs[i] == signs[j]) - exact) < 0.06


def test_similar_texts_share_a_band_whatever_they_repeat():
    draw = random.Random(2)
    texts = []
    for _ in range(300):  # one of each two texts repeats a line that the other lacks
        common = [f"w{draw.randrange(5000)}" for _ in range(104)]
        line = [f"w{draw.randrange(5000)}" for _ in range(16)]
        texts += [" ".join(common), " ".join(common + line * 40)]
    bags = [bag(t) for t in texts]
    assert all(jaccard(a, b) >= 0.8 for a, b in zip(bags[::2], bags[1::2], strict=True))
    signs = nd.signatures(hash_shingles(hash_words(pa.array(texts)))).reshape(-1, nd.BANDS, nd.ROWS_A_BAND)
    assert (signs[::2] == signs[1::2]).all(axis=2).any(axis=1).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.group_near_duplicates(docs).count() == 0
