"""Benchmark search against a brute-force comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from helixmart.llm.contamination import find_items

DOCS = "doc_id int, text string, item_id int"


def brute_force(text, item):
    """The best weighted similarity of any item-sized window."""
    words, wanted = (text or "").lower().split(), (item or "").lower().split()
    def runs(w):
        return Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    best, target = 0.0, runs(wanted)
    for start in range(max(1, len(words) - len(wanted) + 1)) if len(wanted) >= 5 else ():
        window = runs(words[start:start + len(wanted)])
        best = max(best, (window & target).total() / (window | target).total())
    return best


def test_finds_what_brute_force_finds(spark):
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    def text(n):
        return draw.choices(vocabulary, k=n)
    items = [text(draw.randint(5, 90)) for _ in range(30)]
    items.append(["again"] * 12)
    docs = []
    for i in range(150):  # passages made up here: whole, with a few words changed, or cut short
        passage = list(draw.choice(items))
        for _ in range(draw.choice([0, 0, 1, 2])):
            passage[draw.randrange(len(passage))] = "changed"
        docs.append((i, " ".join(text(draw.randint(0, 80)) + passage[draw.choice([0, 0, 2]):] + text(20)), 1))
    docs += [(150, None, 1), (151, "", 1), (None, " ".join(items[0]), 1), (0, docs[0][1], 1)]
    benchmark = [(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "too short")]
    found = find_items(spark.createDataFrame(docs, DOCS),
                       spark.createDataFrame(benchmark, "item_id int, text string"), items_a_pass=20).collect()
    expected = Counter((d, i, round(s, 6)) for d, t, _ in docs for i, b in benchmark if (s := brute_force(t, b)) >= 0.8)
    assert Counter((r.doc_id, r.item_id, round(r.similarity, 6)) for r in found) == expected
    assert len(expected) > 80


def test_finds_passages_changed_at_an_end_or_cut_short(spark):
    draw = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [draw.choices(vocabulary, k=50) for _ in range(200)]
    docs = []
    for i, item in enumerate(items):  # passages made up here
        before, after = draw.choices(vocabulary, k=30), draw.choices(vocabulary, k=30)
        docs.append((3 * i, " ".join(before + item[5:] + after), 1))
        docs.append((3 * i + 1, " ".join(before + item[:45] + after[:5]), 1))
        docs.append((3 * i + 2, " ".join(item[:draw.randint(42, 49)]), 1))
    found = find_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")).collect()
    expected = {(d, d // 3, round(s, 6)) for d, t, _ in docs if (s := brute_force(t, " ".join(items[d // 3]))) >= 0.8}
    assert {(r.doc_id, r.item_id, round(r.similarity, 6)) for r in found} == expected
    assert len(expected) == len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", 2)], DOCS)
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id int, text string")
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items).count() == 1
