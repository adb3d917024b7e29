"""Graph and hierarchy queries against brute-force Python versions on the test tables."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helixmart import jobs
from helixmart.operators import graph
from helixmart.plans import approximate, network, ontology, scoring

from conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def parents_of(diseases):
    parents = defaultdict(set)
    ids = set()
    for r in diseases:
        if r["id"] is None:
            continue
        ids.add(r["id"])
        parents[r["id"]].update(p for p in (r["parents"] or []) if p is not None)
    return ids, parents


def reachable(start, parents):
    seen, stack = set(), list(parents.get(start, ()))
    while stack:
        x = stack.pop()
        if x in seen:
            continue
        seen.add(x)
        stack.extend(parents.get(x, ()))
    return seen


def brute_depth(ids, parents):
    memo_min = {}

    def min_depth(x, path=frozenset()):
        ps = parents.get(x, set())
        if not ps:
            return 0
        best = None
        for p in ps:
            if p in path:
                continue
            d = min_depth(p, path | {x})
            if d is not None and (best is None or d + 1 < best):
                best = d + 1
        return best

    def max_depth(x):
        anc = reachable(x, parents)
        if x in anc or any(a in reachable(a, parents) for a in anc):
            return None
        ps = parents.get(x, set())
        return 0 if not ps else 1 + max(max_depth(p) for p in ps)

    for x in ids:
        memo_min[x] = (min_depth(x), max_depth(x))
    return memo_min


def test_disease_depth_matches_brute_force(spark, folder):
    ids, parents = parents_of(table(folder, "diseases"))
    expected = brute_depth(ids, parents)
    got = {r.id: (r.min_depth, r.max_depth) for r in jobs.disease_depth(spark, folder).collect()}
    assert got == expected


def test_ontology_consistency_matches_brute_force(spark, folder):
    diseases = table(folder, "diseases")
    ids, parents = parents_of(diseases)
    carried_anc, carried_desc = defaultdict(set), defaultdict(set)
    for r in diseases:
        if r["id"] is not None:
            carried_anc[r["id"]].update(a for a in r["ancestors"] or [] if a is not None)
            carried_desc[r["id"]].update(a for a in r["descendants"] or [] if a is not None)
    true_anc = {x: reachable(x, parents) - {x} for x in ids}
    true_desc = defaultdict(set)
    for y, anc in true_anc.items():
        for x in anc:
            true_desc[x].add(y)
    expected = {}
    for x in ids:
        row = (sorted(true_anc[x] - carried_anc[x]), sorted(carried_anc[x] - true_anc[x]),
               sorted(true_desc[x] - carried_desc[x]), sorted(carried_desc[x] - true_desc[x]))
        if any(row):
            expected[x] = row
    got = {r.id: (r.missing_ancestors, r.extra_ancestors, r.missing_descendants, r.extra_descendants)
           for r in jobs.ontology_consistency(spark, folder).collect()}
    assert got == expected


def test_indirect_rollup_matches_brute_force(spark, folder):
    diseases = table(folder, "diseases")
    anc = defaultdict(set)
    for r in diseases:
        if r["id"] is not None:
            anc[r["id"]].update(a for a in r["ancestors"] or [] if a is not None)
    expected = {}
    for e in table(folder, "evidence"):
        t, d = e["targetId"], e["diseaseId"]
        if t is None or d is None:
            continue
        for reached in {d} | anc[d]:
            direct, total, best = expected.get((t, reached), (0, 0, None))
            s = e["score"]
            best = s if best is None else (best if s is None else max(best, s))
            expected[(t, reached)] = (direct + (reached == d), total + 1, best)
    got = {(r.target_id, r.disease_id): (r.direct_rows, r.indirect_rows, r.max_score)
           for r in jobs.indirect_evidence_rollup(spark, folder).collect()}
    assert got == expected


def brute_components(rows):
    adj = defaultdict(set)
    for r in rows:
        a, b = r["targetA"], r["targetB"]
        for g in (a, b):
            if g is not None:
                adj[g]
        if a is not None and b is not None:
            adj[a].add(b)
            adj[b].add(a)
    label = {}
    for v in adj:
        if v in label:
            continue
        comp, stack = set(), [v]
        while stack:
            x = stack.pop()
            if x in comp:
                continue
            comp.add(x)
            stack.extend(adj[x])
        for x in comp:
            label[x] = (min(comp), len(comp))
    return label


def test_interaction_components_match_brute_force(spark, folder):
    expected = brute_components(table(folder, "interactions"))
    got = {r.target_id: (r.component, r.component_size) for r in jobs.interaction_components(spark, folder).collect()}
    assert got == expected


def test_long_chain_components_converge(spark):
    # Made-up chain of 300 genes: one hop per round would need 300 rounds.
    rows = [(f"G{i:04d}", f"G{i + 1:04d}") for i in range(300)]
    df = spark.createDataFrame(rows, "targetA string, targetB string").withColumn("sourceDatabase", F.lit("intact"))
    got = network.interaction_components(df).collect()
    assert {r.component for r in got} == {"G0000"}
    assert all(r.component_size == 301 for r in got)


def test_network_rank_matches_power_iteration(spark, folder):
    pairs = set()
    for r in table(folder, "interactions"):
        a, b = r["targetA"], r["targetB"]
        if a is not None and b is not None and a != b:
            pairs.add(frozenset((a, b)))
    adj = defaultdict(set)
    for p in pairs:
        a, b = tuple(p)
        adj[a].add(b)
        adj[b].add(a)
    n = len(adj)
    rank = {v: 1.0 / n for v in adj}
    for _ in range(1000):
        new = {v: 0.15 / n + 0.85 * sum(rank[u] / len(adj[u]) for u in adj[v]) for v in adj}
        done = sum(abs(new[v] - rank[v]) for v in adj) < 1e-15
        rank = new
        if done:
            break
    got = {r.target_id: r.rank for r in jobs.target_network_rank(spark, folder).collect()}
    assert got.keys() == rank.keys()
    worst = max(abs(got[v] - rank[v]) / rank[v] for v in rank)
    assert worst < 1e-3


def test_similar_diseases_meets_error_bounds(spark, folder):
    sets = defaultdict(set)
    for r in table(folder, "associations"):
        t, d = (r["target"] or {}).get("id"), (r["disease"] or {}).get("id")
        if t is not None and d is not None:
            sets[d].add(t)
    sets = {d: s for d, s in sets.items() if len(s) >= 5}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.disease_a, r.disease_b): r.similarity for r in jobs.similar_diseases_by_targets(spark, folder).collect()}
    for pair, sim in exact.items():
        if sim >= 0.6:
            assert pair in got, pair
    for pair, sim in got.items():
        assert exact[pair] >= 0.4
        assert abs(sim - exact[pair]) <= 0.05


def test_co_citation_counts_hot_publication_in_full(spark):
    # Made-up evidence: one publication cited for 1,500 genes, split into many blocks.
    rows = [(f"E{i}", f"G{i:05d}", ["P1", "P2", "P3"] if i < 1500 else ["P9"]) for i in range(1600)]
    df = spark.createDataFrame(rows, "id string, targetId string, literature array<string>")
    pairs = approximate.co_cited_gene_pairs(df, chunk=100)
    assert pairs.count() == 1500 * 1499 // 2
    assert {r.shared_publications for r in pairs.select("shared_publications").distinct().collect()} == {3}


def test_carried_rollup_keeps_disease_itself_once(spark):
    # Made-up disease listing itself among its ancestors.
    d = spark.createDataFrame([("D1", ["D1", "D0"])], "id string, ancestors array<string>")
    e = spark.createDataFrame([("T1", "D1", 0.5)], "targetId string, diseaseId string, score double")
    got = {(r.disease_id, r.direct_rows, r.indirect_rows) for r in ontology.indirect_evidence_rollup(e, d).collect()}
    assert got == {("D1", 1, 1), ("D0", 0, 1)}


def test_a_long_chain_is_followed_to_its_end(spark):
    diseases = spark.createDataFrame([(f"d{i}", [f"d{i - 1}"] if i else []) for i in range(230)],
                                     "id string, parents array<string>")
    depth = {r.id: (r.min_depth, r.max_depth) for r in ontology.disease_depth(diseases).collect()}
    assert depth == {f"d{i}": (i, i) for i in range(230)}


def test_a_network_without_edges_has_no_ranks(spark):
    assert graph.pagerank(spark.createDataFrame([], "src string, dst string")).count() == 0


def round_plans(monkeypatch, module):
    """The plans that ``module`` materializes from now on, as they ran."""
    plans, cut = [], module.cut_lineage

    def recorded(df):
        out = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(module, "cut_lineage", recorded)
    return plans


def test_depths_do_not_pass_through_the_driver(spark, monkeypatch):
    plans = round_plans(monkeypatch, ontology)
    diseases = spark.sql("SELECT * FROM VALUES ('a', array('b')), ('b', array('c')), ('c', array()) AS t(id, parents)")
    assert {r.id: r.max_depth for r in ontology.disease_depth(diseases).collect()} == {"a": 2, "b": 1, "c": 0}
    assert not any("Broadcast" in plan for plan in plans[2:])  # those of the rounds


def test_terms_do_not_pass_through_the_driver_before_or_after_the_rounds(spark, monkeypatch):
    plans = round_plans(monkeypatch, ontology)
    depths = ontology.disease_depth(spark.sql("SELECT * FROM VALUES ('a', array('b')), ('b', array()) AS t(id, parents)"))
    assert not any("Broadcast" in plan for plan in [*plans, depths._jdf.queryExecution().executedPlan().toString()])


def test_labels_do_not_pass_through_the_driver(spark, monkeypatch):
    plans = round_plans(monkeypatch, graph)
    rows = spark.sql("SELECT * FROM VALUES ('a', 'b'), ('b', 'c'), ('d', 'e') AS t(targetA, targetB)")
    assert {r.target_id: r.component for r in network.interaction_components(rows).collect()} == dict(zip("abcde", "aaadd", strict=True))
    assert not any("Broadcast" in plan for plan in plans)


def test_rollup_spreads_by_what_it_makes_for_ancestors(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TASK_ROWS", 10)
    above = [f"a{n}" for n in range(400)]
    rollup = ontology.indirect_evidence_rollup(spark.createDataFrame([("g", "d", 0.5)] * 3, "targetId string, diseaseId string, score double"),
                                               spark.createDataFrame([("d", above)], "id string, ancestors array<string>"))
    assert rollup.rdd.getNumPartitions() >= 40
    assert {tuple(r) for r in rollup.collect()} == {("g", "d", 3, 3, 0.5)} | {("g", a, 0, 3, 0.5) for a in above}
