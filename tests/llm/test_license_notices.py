"""Licence search against plain comparison of words, and edit distances by brute force."""

from __future__ import annotations

import random
import re

from helixmart.llm import license_notices as ln

PHRASES = {tuple(phrase.split()): label for phrase, label in ln.EXACT_PHRASES}


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if tuple(words[i:i + len(phrase)]) == phrase]
    return words, sorted(found)


def test_exact_phrases_equal_plain_search(spark):
    draw = random.Random(1)
    parts = ["Under the", "MIT", "License", "under the mit license", "CC BY-NC", "4.0", "cc", "by", "nc", ".", "\n", "É",
             "Apache License, Version 2", "word", "licence", "version 2", "2.0", "xcc"]
    texts = [None, "", " . ", "word " * 30_000 + "CC BY NC", "cc by nc " * 3000,
             *("".join(draw.choice([" ", " ", "-", ""]) + p for p in draw.choices(parts, k=draw.randint(1, 20)))
               for _ in range(600))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "cc by nc", 1), (1, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, labels int")
    result = ln.licence_labels(ln.find_licences(docs)).collect()
    assert len(result) == len(rows)
    for row in result:
        if row.doc_id is None:
            continue
        words, found = plain(texts[row.doc_id])
        assert (row.n_words, row.n_base) == (len(words), len(found))
        places = [i for i, _ in found]
        assert (row.first_word, row.last_word) == (min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(row.labels.split(",")) >= set(row.base_labels.split(",")) - {""}
        assert 0 <= row.score <= 1 and (row.score == 1 or not found)
    assert ln.licence_labels(ln.find_licences(docs.limit(0))).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_misspelt_notices_are_found_within_their_errors():
    draw = random.Random(6)
    for phrase, label, errors in ln.FUZZY_NOTICES:
        for _ in range(40):
            changed = list(phrase)
            for _ in range(draw.randint(0, errors + 2)):
                at = draw.randrange(1, len(changed) - 1)
                if changed[at] != " ":
                    changed[at:at + 1] = draw.choice([["q"], [], [changed[at], "z"]])
            text = f"some words {''.join(changed)} and more".encode()
            found = [f for f in ln.find_notices(text, ((phrase, label, errors),))]
            if (edits := distance(phrase, "".join(changed))) <= errors:
                assert found and found[0][3] <= edits, (phrase, text)
            assert all(f[3] <= errors for f in found)
