"""Packing, token files and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from helixmart.llm import packing, token_files
from helixmart.llm.wavelet import WaveletMatrix
from helixmart.session import new_run_folder

# Invented rows: null, empty, blank and long texts, ties, a repeated row, a missing id, clashing column names.
ROWS = [(5, "one two three", 1), (1, None, 2), (2, "", 3), (3, " \n ", 4), (4, "Thé long WORD. " * 900, 5),
        (5, "one two three", 1), (None, "no id", 6), (7, "one two <|endoftext|> three!", 7)]
SCHEMA = "doc_id int, text string, length int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_bytes(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_packed_pieces_cover_every_document(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text, _ in ROWS:
        ids = ids_bytes(tokenizer, text, packing.END_ID)
        expected.update((doc_id, s, ids[4 * s:4 * (s + 64)], len(ids) // 4)
                        for s in range(0, len(ids) // 4, 64))
    def widened(ids):
        return np.frombuffer(ids, "<u2").astype("<u4").tobytes()

    assert Counter((p.doc_id, p.start, widened(p.ids), p.doc_tokens) for p in pieces) == expected
    assert all(p.ids_crc32 == zlib.crc32(widened(p.ids)) for p in pieces)
    assert sum(len(p.ids) for p in pieces) == 2 * sum(p.length for p in pieces)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_packing_places_every_length_with_little_padding():
    draw = random.Random(3)
    for counts in ({100: 41}, {2048: 3, 1: 5}, {n: draw.randint(1, 50) for n in range(1, 2049)}):
        patterns = packing.pack_lengths(counts)
        packed = Counter()
        for lengths, number in patterns:
            assert sum(lengths) <= 2048 and number > 0
            packed.update({length: each * number for length, each in Counter(lengths).items()})
        assert packed == counts
        full = sum(k * n for k, n in counts.items()) / 2048
        assert sum(number for _, number in patterns) <= full * 1.03 + 1


def test_wavelet_matrix_answers_like_the_array():
    draw = np.random.default_rng(5)
    for size in (0, 1, 7, 511, 512, 513, 5000):
        values = draw.integers(0, 37, size).astype(np.uint16)
        built = WaveletMatrix.build(values, 6)
        matrix = WaveletMatrix.load(size, [p.tobytes() for p in built.planes], built.zeros, [o.tobytes() for o in built.ones])
        assert (matrix.values() == values).all()
        for position in range(0, size, max(1, size // 50)):
            assert matrix.access(position) == values[position]
            token = int(values[position])
            assert matrix.rank(token, position) == (values[:position] == token).sum()
            assert matrix.select(token, matrix.rank(token, position)) == position
        assert matrix.rank(40, size) == 0 and matrix.select(40, 0) == -1 and matrix.rank(64, size) == 0


def test_token_files_give_back_all_ids(spark, docs):
    path, folder = tokenizer_file("byte_bpe_50k.json"), new_run_folder(spark, "token-files-test")
    token_files.write_token_files(docs, path, folder, shard_tokens=500)
    shards = token_files.read_token_files(spark, folder)
    tokenizer = Tokenizer.from_file(path)
    expected, start, ends = [], 0, 0
    for doc_id, text, _ in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = ids_bytes(tokenizer, text, token_files.END_ID)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
        ends += (np.frombuffer(ids, "<u4") == token_files.END_ID).sum()
    assert sorted(map(tuple, token_files.document_checksums(shards).collect()), key=lambda r: r[1]) == expected
    assert sum(r.n for r in token_files.count_token(shards, token_files.END_ID).collect()) == ends
    empty = new_run_folder(spark, "token-files-test")
    token_files.write_token_files(docs.limit(0), path, empty)
    assert token_files.document_checksums(token_files.read_token_files(spark, empty)).count() == 0
