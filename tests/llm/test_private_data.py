"""Personal data against the plain forms in Python; all values are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from helixmart.llm.private_data import redact, report_spans, sanitize_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, form in PLAIN.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in match[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{match.start()}:{match.end()}")
    return found


def test_spans_equal_plain_search(spark):
    draw = random.Random(12)
    parts = ["a@b.c", "_d@e.f", "x.y%z+1@mail-1.example.com", "@", ".", "..", "10.0.0.1", "256.1.1.1", "007.08.9.255", "1.2.3",
             "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+1 (212) 555-0100", "+49 30 1234567",
             "+", "-", " ", " ", "é", "😀", "\n", "7", "12", "word"]
    texts = [None, "", "9" * 5000, "a" * 50_000 + " @", "1-" * 5000 + "1", "a@b" + ".c" * 5000, "+1" + "(" * 5000,
             *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(1500))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[9], "x"), (8, texts[8], "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, values string")
    found = report_spans(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        spans = plain_spans(texts[9 if row.doc_id is None else row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == spans, texts[row.doc_id or 9]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(kind) for s in spans) for kind in PLAIN]
    assert report_spans(docs.limit(0)).count() == 0


def test_words_that_give_a_value_away_are_hidden(spark):
    draw = random.Random(3)
    def filler():
        return " ".join(draw.choices([f"word{c}" for c in "abcdefghijklmnopqrstuvw"], k=12))
    texts = [f"{filler()} Quillfeather {filler()[:20]} q@mail.example {filler()}" for _ in range(6)]
    copied = f"{filler()} Onlyhere once@mail.example {filler()}"
    texts += [copied] * 6 + [filler() for _ in range(200)] + ["Quillfeather alone", None]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, row int")
    hidden = {r.doc_id: r for r in sanitize_documents(docs).collect()}
    assert len(hidden) == len(texts) and hidden[0].row == 0
    for i in range(6):
        assert hidden[i].text == texts[i].replace("Quillfeather", "[TERM]").replace("q@mail.example", "[EMAIL]")
    assert hidden[6].text == copied.replace("once@mail.example", "[EMAIL]")
    assert all(hidden[i].text == texts[i] for i in range(12, len(texts)))


def test_words_far_from_rare_addresses_are_hidden(spark):
    draw = random.Random(5)
    def filler(n=40):
        return " ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(n))
    # Made-up people: each address comes once, in a long text that names its owner at the top.
    texts = [f"Dear Quillfeather, {filler()} q.feather@mail{i}.example {filler()}" for i in range(4)]
    story = filler(200).split()
    for i in range(12):  # edited copies of one text
        story[draw.randrange(200)] = f"edited{'abcdefghijkl'[i]}"
        texts.append(f"Onlyhere {' '.join(story)} once@mail.example")
    texts += [f"Dear reader, {filler()}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    hidden = {r.doc_id: r.text for r in sanitize_documents(docs).collect()}
    for i, text in enumerate(texts):
        wanted = re.sub(r"\S+@\S+", "[EMAIL]", text)
        assert hidden[i] == (wanted.replace("Quillfeather", "[TERM]") if i < 4 else wanted)


def test_overlapping_spans_become_one(spark):
    table = spark.sql("select 'abcdefgh' as text, from_json("
                      "'[{\"kind\":\"ip\",\"start\":3,\"end\":5},{\"kind\":\"phone\",\"start\":1,\"end\":4}]', "
                      "'array<struct<kind: string, start: int, end: int>>') as spans")
    assert table.select(redact(table.text, table.spans)).first()[0] == "a[PHONE]fgh"
