"""Merged word arrays give the counts of the sentencepiece library."""

from __future__ import annotations

import os
import random

import pytest

from helixmart.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "the", "Thing", "ing", "é", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "!", ",",
         "1", "23", "<s>", "</s>", "<0x0A>", "<unk>", "ﬁ", "​", "漢字", "İ", "_", "\r\n", "\0", "😀", "▁", "er", "ation"]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(PATH)


def test_counts_equal_the_library(counter):
    draw = random.Random(11)
    texts = ["", None, *("".join(draw.choices(PARTS, k=draw.randint(1, 16))) for _ in range(20_000)),
             "ab" * 3000, " " * 900 + "x"]
    for text, count in zip(texts, counter.count(texts), strict=True):
        assert count == len(counter.model.encode(text or "")), repr(text)


def test_counts_of_a_table(spark, counter):
    # Invented rows with a clashing column.
    rows = [(1, None, 9), (2, "", 9), (None, "thé end", 9), (3, "word " * 5000, 9), (3, "word " * 5000, 9)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs, PATH).collect()), key=str)
    expected = [(i, len((t or "").encode()), n := len(counter.model.encode(t or "")), n > 4096) for i, t, _ in rows]
    assert found == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), PATH).count() == 0
