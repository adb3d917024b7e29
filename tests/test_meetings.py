"""Pairs that meet through something else, in blocks far smaller than usual, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from helixmart.operators import meetings
from helixmart.plans import approximate, drugs, network

ASSOCIATION = "target struct<id string>, disease struct<id string>, overallScore double"


def test_a_hub_gene_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TASK_MEETINGS", 20)
    links = [("hub", f"d{n}", n / 100) for n in range(40)] + [(f"g{n}", f"d{n % 7}", 0.9) for n in range(30)]
    edges = [("hub", f"g{n}") for n in range(30)] + [("g1", "g2"), ("g2", "g3"), ("g3", "g1")]
    partners, of, expected = defaultdict(set), defaultdict(dict), {}
    for a, b in edges:
        partners[a].add(b)
        partners[b].add(a)
    for gene, disease, score in links:
        of[gene][disease] = score
    for gene, found in partners.items():
        counts = Counter(d for p in found for d in of[p])
        expected |= {(gene, d): (n, max(of[p].get(d, 0) for p in found)) for d, n in counts.items() if n > 1 and d not in of[gene]}
    associations = spark.createDataFrame([((g,), (d,), s) for g, d, s in links], ASSOCIATION)
    result = network.interaction_partner_diseases(spark.createDataFrame(edges, "targetA string, targetB string"), associations)
    assert expected and {(r[0], r[1]): (r[2], r[3]) for r in result.collect()} == expected


def test_drugs_of_a_common_gene_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TASK_MEETINGS", 20)
    evidence = [(f"drug{n}", "hub", f"d{n}", float(n % 4) if n % 3 else None) for n in range(20)] + [("drug0", "g", None, 4.0)]
    associations = [(("hub",), (f"d{n}",), 0.8) for n in range(20)] + [(("g",), ("d5",), 0.9)]
    result = drugs.drug_repurposing_candidates(
        spark.createDataFrame(evidence, "drugId string, targetId string, diseaseId string, clinicalPhase double"),
        spark.createDataFrame(associations, ASSOCIATION)).collect()
    expected = {(f"drug{n}", f"d{d}"): (["hub"], 0.8, 4.0 if n == 0 else float(n % 4) if n % 3 else None)
                for n in range(20) for d in range(20) if n != d} | {("drug0", "d5"): (["g", "hub"], 0.9, 4.0)}
    assert len(result) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in result} == expected


def test_genes_of_a_publication_are_counted_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(approximate, "COUNTED_PAIRS", 7)
    draw = random.Random(3)
    cited = {f"p{n}": draw.sample(range(30), draw.choice([1, 2, 5, 25])) for n in range(40)}
    expected = Counter(pair for genes in cited.values() for pair in combinations(sorted(f"g{g}" for g in genes), 2))
    rows = [(f"g{g}", [pub, pub, None]) for pub, genes in cited.items() for g in genes] + [("g1", None), (None, ["p1"])]
    evidence = spark.createDataFrame(rows, "targetId string, literature array<string>")
    for chunk in (10, 2048):
        found = {(r[0], r[1]): r[2] for r in approximate.co_cited_gene_pairs(evidence, 3, chunk).collect()}
        assert found == {pair: n for pair, n in expected.items() if n >= 3}
    assert approximate.co_cited_gene_pairs(evidence.limit(0)).collect() == []
