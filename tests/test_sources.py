"""File-level behaviour: schema drift, stray and corrupt files, repeated loads, releases."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helixmart import jobs
from helixmart.plans import staging
from helixmart.sources import catalog
from helixmart.sources.release import evidence_by_source_folder, ingest_release, release_inventory
from helixmart.sources.tables import scan_partitioned, scan_pattern

from conftest import data_dir

SF = "sf0.01"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="helixmart-test-")


def write_source(spark, root, source, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/evidence/sourceId={source}")


def test_partitioned_evidence_with_drift(spark):
    # Made-up evidence folders: one lacks date, one adds a column, one stores score as text.
    root = fresh()
    write_source(spark, root, "chembl", [("T1", "D1", "chembl", 0.5)],
                 "targetId string, diseaseId string, datasourceId string, score double")
    write_source(spark, root, "eva", [("T2", "D2", None, 0.25, "2020-01-01", "x")],
                 "targetId string, diseaseId string, datasourceId string, score double, date string, extra string")
    write_source(spark, root, "crispr", [("T3", "D3", "crispr", "0.75")],
                 "targetId string, diseaseId string, datasourceId string, score string")
    raw = scan_partitioned(spark, root, "evidence")
    staged = staging.stage_evidence(raw).collect()
    assert len(staged) == 3
    by_target = {r.target_id: r for r in staged}
    assert by_target["T3"].score == 0.75
    assert by_target["T1"].date is None and by_target["T1"].evidence_level is None
    assert by_target["T2"].datasource is None
    assert "extra" in str(by_target["T2"].raw_data)
    assert '"sourceId"' not in str(by_target["T1"].raw_data)


def test_pattern_ignores_stray_files(spark):
    root = fresh()
    write_source(spark, root, "eva", [("E1", "T1")], "id string, targetId string")
    write_source(spark, root, "chembl", [("E2", "T2")], "id string, targetId string")
    write_source(spark, root, "crispr", [("E3", "T3")], "id string, targetId string")
    eva = f"{root}/evidence/sourceId=eva"
    part = [f for f in os.listdir(eva) if f.endswith(".parquet")][0]
    with open(f"{eva}/{part}", "rb") as src, open(f"{eva}/{part}.bak", "wb") as dst:
        dst.write(src.read())
    with open(f"{root}/evidence/notes.txt", "w") as fh:
        fh.write("not data\n")
    df = scan_pattern(spark, root, r".*sourceId=(eva|chembl)/.*\.parquet", base_path=f"{root}/evidence")
    assert sorted((r.id, r.sourceId) for r in df.collect()) == [("E1", "eva"), ("E2", "chembl")]


def landing(spark, name):
    """A table name in the raw layer and a new folder for it."""
    catalog.ensure_layer(spark, "raw", fresh())
    return f"raw.{name}_{os.path.basename(out := fresh()).replace('-', '_').lower()}", f"{out}/table"


def test_ingest_round_trip_and_inventory(spark):
    out = fresh()
    report = {r.dataset: r for r in ingest_release(spark, data_dir(SF), "v1", out).collect()}
    assert all(r.ok for r in report.values())
    ev_in = spark.read.parquet(f"{data_dir(SF)}/evidence.parquet")
    ev_out = spark.read.parquet(f"{out}/v1/evidence")
    assert ev_out.select(*ev_in.columns).exceptAll(ev_in).count() == 0
    assert ev_in.exceptAll(ev_out.select(*ev_in.columns)).count() == 0
    partial = ingest_release(spark, data_dir(SF), "v2", out, ["targets", "nonexistent"]).collect()
    assert {(r.dataset, r.ok) for r in partial} == {("targets", True), ("nonexistent", False)}
    inv = {(r.dataset, r.source): r.row_count for r in release_inventory(spark, f"{out}/v2").collect()}
    assert inv[("targets", None)] == spark.read.parquet(f"{data_dir(SF)}/targets.parquet").count()
    assert inv[("evidence", None)] is None
    full = {(r.dataset, r.source): r.row_count for r in release_inventory(spark, f"{out}/v1").collect()}
    per_source = {r.sourceId: r["count"] for r in ev_in.groupBy("sourceId").count().collect()}
    assert {s: n for (d, s), n in full.items() if d == "evidence"} == per_source


def test_source_folder_selection(spark):
    out = fresh()
    ingest_release(spark, data_dir(SF), "v1", out, ["evidence"]).collect()
    df = evidence_by_source_folder(spark, f"{out}/v1", ["chembl", "eva", "crispr"])
    ev = spark.read.parquet(f"{data_dir(SF)}/evidence.parquet")
    assert df.count() == ev.where(F.col("sourceId").isin("chembl", "eva", "crispr")).count()
    assert {r.source_folder for r in df.select("source_folder").distinct().collect()} <= {"chembl", "eva", "crispr"}


def test_refresh_replaces_previous_mart(spark):
    mart = jobs.refresh_release(spark, data_dir(SF))
    current = jobs.mart_of(spark, data_dir(SF))
    assert mart.count() == current.count()
    cols = ["target_id", "disease_id", "association_score", "evidence_count"]
    assert mart.select(*cols).exceptAll(current.select(*cols)).count() == 0


def test_build_stops_and_keeps_old_mart_when_a_dataset_is_missing(spark):
    out = fresh()
    ingest_release(spark, data_dir(SF), "v1", f"{out}/releases").collect()
    ingest_release(spark, data_dir(SF), "v2", f"{out}/releases", ["targets", "diseases", "associations"]).collect()
    name = jobs.build_mart(spark, f"{out}/releases/v1", out, "v1")
    before = spark.table(name).count()
    with pytest.raises(FileNotFoundError):
        jobs.build_mart(spark, f"{out}/releases/v2", out, "v2")
    assert spark.table(name).count() == before


def test_external_table_keeps_first_location(spark):
    out = fresh()
    catalog.ensure_layer(spark, "raw", out)
    a, b = f"{out}/a", f"{out}/b"
    spark.range(3).write.parquet(a)
    spark.range(5).write.parquet(b)
    catalog.external_table(spark, "raw.test_repeated_name", a)
    catalog.external_table(spark, "raw.test_repeated_name", b)
    assert spark.table("raw.test_repeated_name").count() == 3


def test_register_release_tables(spark):
    out = jobs.register_release_tables(spark, data_dir(SF))
    rows = {(r.layer, r.name): r.row_count for r in out.collect()}
    assert rows[("raw", "evidence")] == spark.read.parquet(f"{data_dir(SF)}/evidence.parquet").count()
    assert rows[("intermediate", "enriched_associations")] >= rows[("raw", "associations")]


def test_names_show_the_release_registered_last(spark):
    for folder in (SF, "odd"):
        jobs.register_release_tables(spark, data_dir(folder))
        assert spark.table("staging.evidence").count() == spark.read.parquet(f"{data_dir(folder)}/evidence.parquet").count()


def test_lists_stay_lists_when_folders_disagree(spark):
    # Made-up evidence: one folder holds lists of publications, the other single ones, one has a column more.
    src, out = fresh(), fresh()
    spark.createDataFrame([("E1", ["11", "12"], 0.5)], "id string, literature array<string>, extra double") \
        .write.parquet(f"{src}/evidence/sourceId=eva")
    spark.createDataFrame([("E2", "13"), ("E3", None)], "id string, literature string") \
        .write.parquet(f"{src}/evidence/sourceId=chembl")
    assert [r.ok for r in ingest_release(spark, src, "v1", out, ["evidence"]).collect()] == [True]
    for root in (src, f"{out}/v1"):
        rows = jobs.read_raw(spark, root, "evidence").orderBy("id").collect()
        assert [(r.literature, r.extra, r.sourceId) for r in rows] == [
            (["11", "12"], 0.5, "eva"), (["13"], None, "chembl"), (None, None, "chembl")]


def test_mart_diff_matches_a_comparison_row_by_row(spark):
    found = {(r.target_id, r.disease_id): r for r in jobs.mart_diff(spark, data_dir(SF)).collect()}
    left_out = {"processed_at", "avg_evidence_score"}
    sides = []
    for version in ("previous", "current"):
        pairs = {}
        for row in spark.table(f"marts.target_disease_associations_{version}").collect():
            pairs.setdefault((row.target_id, row.disease_id), []).append(
                {name: repr(value) for name, value in row.asDict().items() if name not in left_out})
        sides.append(pairs)
    expected = {}
    for pair in sides[0].keys() | sides[1].keys():
        before, after = (sorted(side.get(pair, []), key=str) for side in sides)
        if before != after:
            status = "added" if not before else "removed" if not after else "changed"
            changed = sorted(c for c in before[0] if {r[c] for r in before} != {r[c] for r in after}) \
                if status == "changed" else None
            counts = [int(rows[0]["evidence_count"]) if rows else None for rows in (before, after)]
            expected[pair] = (status, len(before), len(after), *counts, changed)
    assert {pair: tuple(r)[2:] for pair, r in found.items()} == expected
    assert {r.status for r in found.values()} == {"added", "removed", "changed"}


def test_nested_fields_survive_drift(spark):
    # Made-up evidence: one folder's sentences lack a field, another's have it as text; the score conflicts, too.
    src, out = fresh(), fresh()
    spark.createDataFrame([("E1", [("c, d", 2, 9)], 1, "0.5")],
                          "id string, sentences array<struct<text:string,tStart:int,dEnd:int>>, n int, score string") \
        .write.parquet(f"{src}/evidence/sourceId=eva")
    spark.createDataFrame([("E2", [("e", 3)], 2 ** 40, 0.25), ("E3", None, None, None)],
                          "id string, sentences array<struct<text:string,tStart:int>>, n long, score double") \
        .write.parquet(f"{src}/evidence/sourceId=chembl")
    assert [r.ok for r in ingest_release(spark, src, "v1", out, ["evidence"]).collect()] == [True]
    for root in (src, f"{out}/v1"):
        rows = jobs.read_raw(spark, root, "evidence").orderBy("id").collect()
        assert [r.sentences and [s.asDict() for s in r.sentences] for r in rows] == [
            [{"text": "c, d", "tStart": 2, "dEnd": 9}], [{"text": "e", "tStart": 3, "dEnd": None}], None]
        assert [(r.n, r.score) for r in rows] == [(1, "0.5"), (2 ** 40, "0.25"), (None, None)]


def test_evidence_lands_without_a_shuffle(spark, monkeypatch):
    root = tempfile.mkdtemp()
    spark.createDataFrame([(f"{n}", f"s{n % 3}") for n in range(30)], "id string, sourceId string").write.parquet(f"{root}/evidence.parquet")
    kind = type(spark.range(0))
    for name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(kind, name, lambda *_: pytest.fail("evidence is shuffled"))
    assert [tuple(r) for r in ingest_release(spark, root, "v", f"{root}/out", ["evidence"]).collect()] == [("evidence", 30, True)]
    assert sorted(f for f in os.listdir(f"{root}/out/v/evidence") if "=" in f) == ["sourceId=s0", "sourceId=s1", "sourceId=s2"]
