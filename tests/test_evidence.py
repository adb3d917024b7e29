"""Evidence maintenance: deduplication, delivery versions, upsert and incremental mart refresh."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from helixmart import jobs
from helixmart.sources import catalog

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_dedup_keeps_each_id_once(spark, folder):
    raw = spark.read.parquet(f"{folder}/evidence.parquet")
    out = jobs.evidence_dedup(spark, folder)
    assert out.count() == raw.select("id").distinct().count()
    assert out.columns == raw.columns
    assert out.subtract(raw).count() == 0


def test_latest_version_wins_regardless_of_order(spark, folder):
    raw = spark.read.parquet(f"{folder}/evidence_delivery.parquet")
    out = jobs.delivery_latest_version(spark, folder)
    newest = raw.groupBy("ID").agg(F.max("updatedAt").alias("m"))
    assert out.count() == newest.count()
    joined = out.join(newest, "ID")
    assert joined.where(F.col("updatedAt") != F.col("m")).count() == 0
    assert out.subtract(raw).count() == 0


def part_files(spark, table):
    """The files of each part of a table."""
    files = {}
    for row in spark.table(table).select("part", F.col("_metadata.file_path").alias("file")).distinct().collect():
        files.setdefault(row.part, set()).add(row.file)
    return files


def test_quarantine_of_clean_evidence_is_empty(spark, tmp_path):
    for name in ("targets", "diseases"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    evidence = spark.read.parquet(f"{data_dir('sf0.001')}/evidence.parquet")
    bad = [r.id for r in jobs.evidence_quarantine(spark, data_dir("sf0.001")).select("id").collect()]
    evidence.where(~F.col("id").isin(bad)).write.parquet(f"{tmp_path}/evidence.parquet")
    assert jobs.evidence_quarantine(spark, str(tmp_path)).count() == 0
    assert spark.table("checks.evidence_quarantine").count() == 0
