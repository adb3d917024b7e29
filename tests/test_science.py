"""Scores, nearest genes, enrichment and predictions against plain Python over whole tables."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from helixmart import jobs
from helixmart.plans import enrichment, genome, scoring

FOLDERS = ["sf0.001", "odd"]


def rows(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def pairs(folder, name):
    found = {((r["disease"] or {}).get("id"), (r["target"] or {}).get("id")) for r in rows(folder, name)}
    return {(d, t) for d, t in found if d is not None and t is not None}


def weighted(scores):
    return sum(s / n ** 2 for n, s in enumerate(sorted(scores, reverse=True), 1)) / (math.pi ** 2 / 6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scores_equal_sorted_sums(spark, folder):
    above = defaultdict(set)
    for r in rows(folder, "diseases"):
        above[r["id"]].update(a for a in r["ancestors"] if a is not None)
    direct, reached = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    for r in {r["id"]: r for r in rows(folder, "evidence")}.values():
        if None not in (r["targetId"], r["diseaseId"], r["score"]):
            direct[r["targetId"], r["diseaseId"]][r["sourceId"]].append(r["score"])
            for disease in {r["diseaseId"], *above.get(r["diseaseId"], ())}:
                reached[r["targetId"], disease][r["sourceId"]].append(r["score"])
    found = {(r.target_id, r.disease_id): r for r in jobs.score_associations(spark, data_dir(folder)).collect()}
    assert found.keys() == reached.keys()
    for pair, sources in reached.items():
        row = found[pair]
        assert row.sources == len(sources)
        assert row.indirect_score == pytest.approx(weighted(map(weighted, sources.values())), rel=1e-9)
        if pair in direct:
            assert row.direct_score == pytest.approx(weighted(map(weighted, direct[pair].values())), rel=1e-9)
            assert 0 <= row.direct_score <= row.indirect_score <= 1
        else:
            assert row.direct_score is None


def test_a_frequent_pair_is_ranked_in_bands(spark):
    scores = [(n % 977) / 976 for n in range(5000)] + [0.5] * 3000
    frame = spark.createDataFrame([("x", s, 1) for s in set(scores)], "k string, score double, n long").drop("n")
    counted = frame.join(spark.createDataFrame([(s,) for s in scores], "score double").groupBy("score").count()
                         .withColumnRenamed("count", "n"), "score")
    assert scoring.rank_weighted(counted, ["k"]).first().h == pytest.approx(weighted(scores), rel=1e-12)


def nearest(position, genes):
    distances = defaultdict(lambda: math.inf)
    for gene, start, end in genes:
        distances[gene] = min(distances[gene], max(start - position, position - end, 0))
    least = min(distances.values(), default=None)
    return {(gene, least) for gene, d in distances.items() if d == least} or {(None, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_genes_equal_a_full_comparison(spark, folder):
    genes, named = defaultdict(set), defaultdict(set)
    for r in rows(folder, "targets"):
        place = r["genomicLocation"] or {}
        if None not in (r["id"], place.get("chromosome"), place.get("start"), place.get("end")) and place["start"] <= place["end"]:
            genes[place["chromosome"]].add((r["id"], place["start"], place["end"]))
    for r in rows(folder, "evidence"):
        if r["variantId"] is not None:
            named[r["variantId"]].add(r["targetId"])
    expected = set()
    for variant, targets in named.items():
        parts = variant.split("_")
        if len(parts) == 4 and parts[1].isascii() and parts[1].isdigit():
            expected |= {(variant, gene, distance, gene is not None and gene in targets)
                         for gene, distance in nearest(int(parts[1]), genes[parts[0]])}
    found = [tuple(r) for r in jobs.variant_nearest_genes(spark, data_dir(folder)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_ties_and_ranges_without_genes(spark):
    genes = [("a", "1", 10, 20), ("b", "1", 15, 20), ("c", "1", 60, 60), ("a", "1", 9_000_000, 9_000_001), ("w", "2", 0, 2 ** 62)]
    points = [("1", p) for p in (0, 12, 16, 20, 40, 41, 59, 5_000_000, 7_000_000, 30_000_000)] + [("2", 7), ("3", 7)]
    found = genome.nearest_genes(spark.createDataFrame(points, "chromosome string, position long"),
                                 spark.createDataFrame(genes, "target_id string, chromosome string, start long, end long"))
    expected = {(c, p, gene, d) for c, p in points
                for gene, d in nearest(p, [g[:1] + g[2:] for g in genes if g[1] == c]) if gene is not None}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_enrichment_equals_exact_fractions(spark, folder):
    functions, members = defaultdict(set), defaultdict(set)
    for r in rows(folder, "targets"):
        if r["id"] is not None:
            functions[r["id"]].update(f for f in (r["proteinAnnotations"] or {}).get("functions") or () if f is not None)
    functions = {gene: found for gene, found in functions.items() if found}
    for disease, gene in pairs(folder, "associations"):
        if gene in functions:
            members[disease].add(gene)
    having = defaultdict(set)
    for gene, found in functions.items():
        for function in found:
            having[function].add(gene)
    total, expected = len(functions), {}
    for disease, genes in members.items():
        for function in set().union(*(functions[g] for g in genes)):
            overlap, n, k = len(genes & having[function]), len(genes), len(having[function])
            p = sum(Fraction(math.comb(k, x) * math.comb(total - k, n - x), math.comb(total, n)) for x in range(overlap, min(n, k) + 1))
            expected[disease, function] = (overlap, n, k, p)
    values = sorted(p for *_, p in expected.values())
    q, least = {}, Fraction(1)
    for at in range(len(values), 0, -1):
        if at == len(values) or values[at] != values[at - 1]:
            least = min(least, values[at - 1] * len(values) / at)
        q[values[at - 1]] = least
    found = jobs.disease_function_enrichment(spark, data_dir(folder)).collect()
    assert {(r.disease_id, r.function) for r in found} == expected.keys() and len(found) == len(expected)
    for r in found:
        overlap, n, k, p = expected[r.disease_id, r.function]
        assert (r.overlap, r.disease_genes, r.function_genes) == (overlap, n, k)
        assert r.p_value == pytest.approx(float(p), rel=1e-8) and r.q_value == pytest.approx(float(q[p]), rel=1e-8)


def test_tail_far_from_the_expected_overlap():
    exact = sum(Fraction(math.comb(900, x) * math.comb(1100, 1000 - x), math.comb(2000, 1000)) for x in range(20, 901))
    assert enrichment.upper_tail(20, 1000, 900, 2000) == pytest.approx(float(exact), rel=1e-9)
    assert enrichment.upper_tail(5, 5, 5, 5) == 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_come_true_more_often_than_guesses(spark, folder):
    before, after = pairs(folder, "associations_prev"), pairs(folder, "associations")
    diseases, genes = {d for d, _ in before}, sorted({t for _, t in before})
    found = sorted(jobs.predict_new_associations(spark, data_dir(folder)).collect())
    known = defaultdict(set)
    for disease, gene in before:
        known[disease].add(gene)
    expected = [(d, n) for d in sorted(diseases) for n in range(1, min(10, len(genes) - len(known[d])) + 1)]
    assert [(r.disease_id, r["rank"]) for r in found] == expected
    assert len({(r.disease_id, r.target_id) for r in found}) == len(found)
    for r, following in zip(found, found[1:] + found[:1], strict=True):
        assert r.target_id not in known[r.disease_id] and genes[bisect_left(genes, r.target_id)] == r.target_id
        assert r.added == ((r.disease_id, r.target_id) in after)
        if following.disease_id == r.disease_id and following["rank"] == r["rank"] + 1:
            assert (-r.predicted, r.target_id) < (-following.predicted, following.target_id)
    candidates = {(d, t) for d in diseases for t in genes} - before
    guessed = len(found) * len(candidates & after) / len(candidates)
    assert guessed < 10 or sum(r.added for r in found) >= 2 * guessed


def test_points_keep_their_columns_and_meet_a_gene_once(spark):
    genes = [("a", "1", 10, 20), ("a", "1", 15, 30), ("a", "1", 12, 14), ("b", "1", 40, 50)]  # a has places that overlap
    found = genome.nearest_genes(spark.createDataFrame([("x", "1", 16), ("y", "1", 16), ("z", "1", 35)], "name string, chromosome string, position long"),
                                 spark.createDataFrame(genes, "target_id string, chromosome string, start long, end long"))
    assert sorted((r.name, r.target_id, r.distance) for r in found.collect()) == [("x", "a", 0), ("y", "a", 0), ("z", "a", 5), ("z", "b", 5)]
