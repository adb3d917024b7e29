"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from helixmart.llm import spelling_variants as variants


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:at] + a[at + 1:] == b for at in range(len(a)))


def plain_groups(counts):
    """word -> (form, root, n, n_near, form_n), by comparing all words with all."""
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= variants.TIMES * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found_groups(frame):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in frame.collect()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    counts = {"a" * 300: 3, "a" * 301: 40, "abababab": 2, "ababababa": 30, "bababab": 400, "àbababab": 20}
    for _ in range(60):
        word = "".join(rng.choices("abcdé", k=rng.randrange(7, 12)))
        for _ in range(8):  # invented misspellings, and misspellings of these
            counts.setdefault(word, rng.choice([2, 3, 40, 500, 6000]))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "xb"]) + word[at + 1:]
            word = word if len(word) >= variants.LEAST_LETTERS else word + "abcdefg"
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found_groups(variants.group_variants(words)) == plain_groups(counts)


def test_blocks_lose_no_pair(spark):
    counts = {f"common{a}{b}": a * 30 + b + 2 for a in range(10) for b in range(10)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    grams = {gram: n + 2 * variants.BLOCK_WORDS for gram, n in variants.count_grams(words).items()}
    entries = variants.index_entries(words, grams)  # as if each gram had enough words for three blocks
    pairs = entries.groupBy("gram", "length", "block").applyInArrow(variants._compare, "word string, near string, n long")
    assert {(r.word, r.near) for r in pairs.collect()} == {(a, b) for a in counts for b in counts if one_edit_apart(a, b)}


def test_words_are_counted_with_their_noise(spark):
    rows = [(n, f"Thinking ÀBCDEFG thinking, word{n} Sentences" if n % 7 else None, "x") for n in range(200)]
    rows += [(5, "Thinking thinking" * 3, "x"), (5, "", "x"), (None, "Thinking", "x")]
    expected = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            drawn = zlib.crc32(f"{doc_id}:{word}".encode())
            if drawn % 31 == 0:
                word = word[:drawn % len(word)] + word[drawn % len(word) + 1:]
            expected[word] += len(word) >= 7
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string")
    assert {r.word: r.n for r in variants.count_words(docs).collect()} == {w: n for w, n in expected.items() if n >= 2}
    assert variants.group_variants(variants.count_words(docs.limit(0))).count() == 0


@pytest.mark.parametrize("costs", [[5, 1, 1, 9], [1, 2, 3], [4, 4, 4, 4, 4], [9, 1, 1, 1, 9, 2]])
def test_pivots_are_the_cheapest_pair(costs):
    pairs = [(costs[i] + costs[j], i, j) for i in range(len(costs)) for j in range(i + 2, len(costs))]
    i, j = variants.choose_pivots(costs, [True] * len(costs))
    assert j - i >= 2 and costs[i] + costs[j] == min(pairs)[0]
