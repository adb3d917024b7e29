"""Hashed words and shingles agree with plain Python lists of them."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from helixmart.llm import shingles


def plain_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())


def test_equal_words_and_shingles_have_equal_hashes(monkeypatch):
    draw = random.Random(2)
    parts = ["word", "Word", "é", "É", "x", "1", " ", "\n", "...", "-", "漢字", "long" * 30]
    texts = [None, "", " ", "a", "ab", *("".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(400))]
    texts.append("gap " * 20_000 + "z" * (5 << 20) + " word")  # runs over several chunks
    array = pa.array(texts).slice(1)
    words = shingles.hash_words(array)
    seen: dict = {}
    for i, text in enumerate(texts[1:]):
        plain = plain_words(text)
        hashes = words.hashes[words.first[i]:words.first[i + 1]].tolist()
        assert len(hashes) == len(plain)
        for word, value in zip(plain, hashes, strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    for size in (1, 5):
        runs, known = shingles.hash_shingles(words, size), {}
        for i, text in enumerate(texts[1:]):
            plain = plain_words(text)
            expected = [tuple(plain[j:j + size]) for j in range(max(len(plain) - size + 1, min(len(plain), 1)))]
            hashes = runs.hashes[runs.first[i]:runs.first[i + 1]].tolist()
            assert len(hashes) == len(expected)
            for run, value in zip(expected, hashes, strict=True):
                assert known.setdefault(run, value) == value
        assert len(set(known.values())) == len(known)


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n for n in (0, 9 << 20, 1, 2)] + [None])], names=["text"])
    cut = list(shingles.slices(batch))
    assert [s.num_rows for s in cut] == [1, 1, 3]
    assert not len(shingles.hash_words(pa.array([], pa.string())).hashes)
    assert np.array_equal(shingles.hash_shingles(shingles.hash_words(pa.array([None, ""]))).first, [0, 0, 0])
