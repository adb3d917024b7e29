"""Ids of remembered chunks equal those the library gives for the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from helixmart.llm import encoding
from helixmart.llm.encoding import TextEncoder

PARTS = ["a", "Ab", " Word", "B", "thé", "Ñandú", "ÀÉ", "ß", "µ", "ª", "e", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "!", "'s", ",", ".", "1",
         "23", "<|endoftext|>", "<|EndOfText|>", "<|startoftext|>", "Σ", "ΑΣ", "ﬁ", "​", "漢字", "İ", "'", "_", "\r\n", "\0", "😀", "word"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    draw = random.Random(7)
    texts = ["", *("".join(draw.choices(PARTS, k=draw.randint(1, 14))) for _ in range(20_000))]
    for text, whole in zip(texts, encoder.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == np.array(whole.ids, f"<u{encoder.id_bytes}").tobytes(), repr(text)
    assert encoder.encode(None) == b""


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_are_encoded_together(name, monkeypatch):
    monkeypatch.setattr(encoding, "STRETCH_BYTES", 2_000)
    monkeypatch.setattr(encoding, "REMEMBERED_CHUNKS", 300)
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    draw = random.Random(11)
    # Made up for the test: words with signs after them, line ends, nulls, empty texts and one long text.
    words = [*PARTS, "\nWord", "\n\nWord", "\nÀb", " word!!", " thé&&&", " word.\n", " one", " two,", "\u3000 word", "à b", "\xa0\n"]
    texts = [None, "", *("".join(draw.choices(words, k=draw.randint(0, 30))) for _ in range(3_000)), " one two," * 1_000, "", None]
    found = encoder.encode_all(pa.array(["cut off", *texts], pa.string())[1:], end=7)
    assert len(found) == len(texts)
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 7], repr(text)
    assert encoder.encode_all(pa.array([], pa.string())) == []


def test_each_different_word_is_met_once():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    met = []

    class Memory(dict):
        def get(self, chunk):
            met.append(chunk)
            return super().get(chunk)

    encoder.known = Memory()
    encoder.encode_all(pa.array([" one two" * 500] * 20))
    assert len(met) < 10
