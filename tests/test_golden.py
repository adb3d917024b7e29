"""The mart, its key tests and the two end-user queries on a hand-made release.

Every row below is made up for the test: three genes, three diseases, six
associations and eight evidence rows that cover duplicates, NULL scores,
NULL keys, unknown ids and pairs without evidence.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helixmart.operators.checks import key_violations
from helixmart.operators.ranking import filter_ilike, filter_threshold, sort_desc, top_k
from helixmart.plans import marts, staging

RUN_AT = "2026-01-01 00:00:00"


@pytest.fixture(scope="module")
def release(spark):
    targets = spark.createDataFrame([("T1", "INS"), ("T2", "TP53"), ("T3", "EGFR")], "id string, approvedSymbol string")
    diseases = spark.createDataFrame([("D1", "Type 2 Diabetes"), ("D2", "asthma"), ("D3", "DIABETES insipidus")],
                                     "id string, name string")
    d = dt.date
    evidence = spark.createDataFrame([
        ("T1", "D1", "chembl", 1.0, d(2020, 1, 1)), ("T1", "D1", "chembl", 1.0, d(2020, 1, 1)),
        ("T1", "D1", "eva", 0.25, None), ("T1", "D1", None, None, d(2021, 6, 30)),
        ("T2", "D2", None, None, None), ("T3", "D2", "crispr", 0.5, d(2022, 2, 2)),
        (None, "D1", "eva", 0.5, None), ("T9", "D3", "eva", 0.5, d(2023, 3, 3)),
    ], "targetId string, diseaseId string, datasourceId string, score double, date date")
    associations = spark.createDataFrame([
        (("T1",), ("D1",), 0.9), (("T2",), ("D1",), 0.7), (("T2",), ("D2",), 0.8),
        (("T9",), ("D3",), None), (("T1",), ("D9",), 0.75), (None, ("D1",), 0.5),
    ], "target struct<id:string>, disease struct<id:string>, overallScore double")
    return targets, diseases, evidence, associations


def build(release, extra_targets=None, extra_diseases=None):
    targets, diseases, evidence, associations = release
    if extra_targets is not None:
        targets = targets.unionByName(extra_targets)
    if extra_diseases is not None:
        diseases = diseases.unionByName(extra_diseases)
    return marts.mart_for_release(staging.stage_associations(associations, RUN_AT), staging.stage_targets(targets, RUN_AT),
                                  staging.stage_diseases(diseases, RUN_AT), staging.stage_evidence(evidence, RUN_AT),
                                  RUN_AT)


def test_mart_rows(release):
    rows = {(r.target_id, r.disease_id): r for r in build(release).collect()}
    assert len(rows) == 6
    r1 = rows[("T1", "D1")]
    assert (r1.target_symbol, r1.disease_name, r1.evidence_count) == ("INS", "Type 2 Diabetes", 4)
    assert (r1.max_evidence_score, r1.avg_evidence_score) == (1.0, 0.75)
    assert r1.evidence_sources == ["chembl", "eva"]
    assert [tuple(x) for x in r1.evidence_details] == [
        (None, None, dt.date(2021, 6, 30)), ("chembl", 1.0, dt.date(2020, 1, 1)),
        ("chembl", 1.0, dt.date(2020, 1, 1)), ("eva", 0.25, None)]
    r2 = rows[("T2", "D1")]
    assert (r2.evidence_count, r2.max_evidence_score, r2.evidence_sources, r2.evidence_details) == (0, None, None, None)
    r3 = rows[("T2", "D2")]
    assert (r3.evidence_count, r3.evidence_sources, [tuple(x) for x in r3.evidence_details]) == (
        1, [], [(None, None, None)])
    r4 = rows[("T9", "D3")]
    assert (r4.target_symbol, r4.disease_name, r4.evidence_count, r4.evidence_sources) == (
        None, "DIABETES insipidus", 1, ["eva"])
    assert rows[("T1", "D9")].disease_name is None and rows[("T1", "D9")].evidence_count == 0
    assert rows[(None, "D1")].evidence_count == 0
    assert {r.processed_at for r in rows.values()} == {dt.datetime(2026, 1, 1)}


def test_top_and_search(release):
    mart = build(release)
    top = top_k(filter_threshold(mart, "association_score", 0.7), "association_score", 100,
                "target_id", "disease_id").collect()
    assert [(r.target_id, r.disease_id) for r in top] == [("T1", "D1"), ("T2", "D2"), ("T1", "D9")]
    hits = sort_desc(filter_ilike(mart, "disease_name", "%diabetes%"), "association_score").collect()
    assert [(r.target_id, r.disease_id) for r in hits][:2] == [("T9", "D3"), ("T1", "D1")]
    assert sorted((r.target_id or "", r.disease_id) for r in hits[2:]) == [("", "D1"), ("T2", "D1")]


def test_dirty_dimensions(spark, release):
    extra_t = spark.createDataFrame([("T1", "INS2"), (None, "X"), (None, "Y")], "id string, approvedSymbol string")
    extra_d = spark.createDataFrame([("D2", "asthma 2"), (None, "z")], "id string, name string")
    targets = release[0].unionByName(extra_t)
    diseases = release[1].unionByName(extra_d)
    report = key_violations(targets, "id", "targets").unionByName(key_violations(diseases, "id", "diseases"))
    got = {(r.table_name, r.test, r.id, r.violations) for r in report.collect()}
    assert got == {("targets", "unique", "T1", 2), ("diseases", "unique", "D2", 2),
                   ("targets", "not_null", None, 2), ("diseases", "not_null", None, 1)}
    assert build(release, extra_t, extra_d).count() == 9


def test_absent_fields_are_typed_nulls(spark):
    raw = spark.createDataFrame([("T1", "A")], "id string, approvedSymbol string")
    staged = staging.stage_targets(raw)
    assert staged.schema["genomic_location"].dataType.simpleString() == \
        "struct<chromosome:string,start:bigint,end:bigint,strand:int>"
    row = staged.first()
    assert row.synonyms is None and row.biotype is None


def test_scalar_becomes_one_element_list(spark):
    raw = spark.createDataFrame([("T1", "syn")], "id string, synonyms string")
    assert staging.stage_targets(raw).first().synonyms == ["syn"]


def test_missing_parent_struct_gives_null_id(spark):
    raw = spark.createDataFrame([(None, ("D1",)), ((None,), ("D2",))],
                                "target struct<id:string>, disease struct<id:string>")
    assert [r.target_id for r in staging.stage_associations(raw).collect()] == [None, None]


def test_name_case_matters_in_staging(spark):
    raw = spark.createDataFrame([("T1",)], "TARGETID string")
    assert staging.stage_evidence(raw).first().target_id is None


def test_repartitioning_changes_nothing(release):
    targets, diseases, evidence, associations = release
    a = build(release).drop("processed_at")
    b = build((targets, diseases, evidence.repartition(7), associations.repartition(3))).drop("processed_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("evidence_count") > 0).where(F.size("evidence_details") != F.col("evidence_count")).count() == 0
