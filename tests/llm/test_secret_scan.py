"""The combined automaton and the secret scan against plain regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from helixmart.llm import secret_scan
from helixmart.llm.automaton import Automaton

# All secrets here are made up for the test.
TEXTS = [
    None, "", "nothing here", 'é "API_KEY" : \'abcdef12\' ü Password=short token=abcde', "token=secret: token=abcdef",
    "secret=token: abcdefgh", "AKIA" + "B" * 15 + " AKIAAKIA" + "C" * 12, "f" * 23 + "g" + "0a" * 12 + "x" + "1" * 40,
    "ghp_" + "a1" * 18 + "\nxoxb-123-abcdefghijk", "-----BEGIN RSA PRIVATE KEY-----\nabc", "apikey==abcdef", "x" * 5000 + "passwd:abcdefg",
    "a" * 3000 + "é" + "b" * 3000, "token   =   " * 400 + "zzzzzz",
]


def plain(text):
    """The spans of all rules by their own expressions, as (start, number, end)."""
    spans = []
    for number, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(f"{rule.pattern}({rule.value}+)", text or "", re.ASCII):
            if len(m[m.lastindex]) >= rule.least:
                spans.append((m.start(), number, m.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.SecretScanner()


def test_spans_equal_plain_expressions(scanner):
    assert scanner.secrets_in(pa.array(TEXTS, pa.string())) == [plain(text) for text in TEXTS]
    assert scanner.secrets_in(pa.array([], pa.string())) == []


def test_random_texts_equal_plain_expressions(scanner):
    rng = random.Random(5)
    parts = ["token", "secret", "api_key", "=", ":", " ", '"', "abc", "deadbeef" * 3, "AKIA", "Z9" * 8, "é", ",", "\n", "0", "ghp_",
             "A1b2" * 9, "AIza", "glpat-", "eyJ", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    assert scanner.secrets_in(pa.array(texts)) == [plain(text) for text in texts]


def test_the_automaton_misses_no_stretch():
    patterns = [rb"ab{2,3}c", rb"(?i:x|yz)+q", rb"[0-9]{8,}", rb"k?[a-c]{1,2}z"]
    automaton = Automaton(patterns)
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcxyzXYq0123k -", k=rng.randrange(1, 200))).encode() for _ in range(500)]
    begins = np.cumsum([0, *map(len, texts)])
    starts, _, hits = automaton.scan(np.frombuffer(b"".join(texts), np.uint8), begins[:-1])
    found = np.zeros(len(texts), int)
    np.bitwise_or.at(found, np.searchsorted(begins, starts, "right") - 1, hits)
    for text, bits in zip(texts, found.tolist(), strict=True):
        assert bits == sum(1 << n for n, pattern in enumerate(patterns) if re.search(pattern, text))


def test_documents(spark):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "token=abcdef", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets string")
    found = sorted(((r.doc_id is None, r.doc_id or 0, [tuple(s) for s in r.secrets])
                    for r in secret_scan.find_secrets(docs).collect()))
    kinds = [rule.kind for rule in secret_scan.RULES]
    assert found == sorted((i is None, i or 0, [(kinds[k], a, b) for a, k, b in plain(t)]) for i, t, _ in rows)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_report_of_all_documents(spark, tmp_path):
    rows = [(1, "secret: abcdef é token=123456 " + "0f" * 12), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    first, second = sorted(secret_scan.document_secrets(spark, str(tmp_path)).collect())
    assert first.spans == "assign:0:14,assign:17:29,hex:30:54"
    assert (first.n_assign, first.n_access, first.n_hex) == (2, 0, 1)
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert (second.n_assign, second.spans, second.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
