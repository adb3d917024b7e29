"""Approximate, sampled and learned queries against exact computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helixmart import jobs
from helixmart.plans import approximate

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def evidence(folder):
    return pq.read_table(f"{folder}/evidence.parquet").to_pylist()


def test_quantiles_within_rank_error(spark, folder):
    scores = defaultdict(list)
    for e in evidence(folder):
        if e["datasourceId"] is not None and e["score"] is not None:
            scores[e["datasourceId"]].append(e["score"])
    got = {r.datasource: r for r in jobs.evidence_score_quantiles(spark, folder).collect()}
    assert got.keys() == scores.keys()
    for src, values in scores.items():
        values.sort()
        n = len(values)
        assert got[src].n == n
        for p, q in ((0.5, got[src].p50), (0.9, got[src].p90), (0.99, got[src].p99)):
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (src, p, q)


def test_approx_targets_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for e in evidence(folder):
        if e["diseaseId"] is not None:
            exact[e["diseaseId"]]
            if e["targetId"] is not None:
                exact[e["diseaseId"]].add(e["targetId"])
    got = {r.disease_id: r.approx_targets for r in jobs.approx_targets_per_disease(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for d, genes in exact.items():
        assert abs(got[d] - len(genes)) <= 0.05 * len(genes), d


def test_stratified_sample_bounds_and_seed(spark, folder):
    counts = defaultdict(int)
    for e in evidence(folder):
        if e["datasourceId"] is not None:
            counts[e["datasourceId"]] += 1
    sample = jobs.evidence_stratified_sample(spark, folder, seed=11)
    rows = sample.collect()
    kept = defaultdict(int)
    for r in rows:
        kept[r.datasource] += 1
    assert kept.keys() == counts.keys()
    for src, n in counts.items():
        k = kept[src]
        assert k == 1 or abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n), (src, k, n)
    again = sorted(r.id for r in jobs.evidence_stratified_sample(spark, folder, seed=11).collect())
    assert again == sorted(r.id for r in rows)
    other = sorted(r.id for r in jobs.evidence_stratified_sample(spark, folder, seed=12).collect())
    assert other != again


def test_score_model_recovers_known_weights(spark):
    # Made-up pairs whose overall score is an exact weighted sum of per-source evidence.
    rng = np.random.default_rng(3)
    weights = {"chembl": 0.5, "eva": 0.3, "crispr": 0.1}
    ev, assoc = [], []
    for i in range(400):
        t, d = f"T{i}", f"D{i % 7}"
        total = 0.05
        for src, w in weights.items():
            if rng.random() < 0.7:
                s = float(rng.random())
                ev.append((t, d, src, s))
                total += w * s
        assoc.append(((t,), (d,), total))
    e = spark.createDataFrame(ev, "targetId string, diseaseId string, datasourceId string, score double")
    a = spark.createDataFrame(assoc, "target struct<id:string>, disease struct<id:string>, overallScore double")
    got = {r.datasource: r for r in approximate.association_score_model(a, e).collect()}
    for src, w in weights.items():
        assert abs(got[src].weight - w) < 1e-6
        assert abs(got[src].intercept - 0.05) < 1e-6
        assert got[src].r2 > 0.999999


def test_score_model_on_release(spark, folder):
    model = jobs.association_score_model(spark, folder)
    rows = model.collect()
    assert {r.datasource for r in rows} == {e["datasourceId"] for e in evidence(folder) if e["datasourceId"]}
    assert all(r.weight == r.weight for r in rows)
    assert model.where(F.col("pairs") < 0).count() == 0


def test_copies_are_drawn_independently(spark):
    # Made-up evidence: 200 items of 500 copies each, so one draw for each item would keep whole groups.
    rows = spark.range(100_000).select((F.col("id") % 200).cast("string").alias("id"), F.lit("eva").alias("datasourceId"),
                                       F.lit("T").alias("targetId"), F.lit("D").alias("diseaseId"), F.lit(0.5).alias("score"))
    for seed in range(3):
        assert abs(approximate.evidence_stratified_sample(rows, seed=seed).count() - 1000) <= 4 * 1000 ** 0.5
