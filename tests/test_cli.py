"""The command line runs jobs and lands releases."""

from __future__ import annotations

import tempfile

from helixmart import jobs
from helixmart.__main__ import job_names, main

from conftest import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert {"top_associations", "build_association_mart", "evidence_upsert"} <= set(names)


def test_a_running_session_keeps_its_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = f"{tempfile.mkdtemp(prefix='helixmart-cli-')}/checks"
    assert main(["run", "dimension_key_checks", "--release", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_run_writes_the_result(spark):
    out = f"{tempfile.mkdtemp(prefix='helixmart-cli-')}/top"
    assert main(["run", "top_associations", "--release", data_dir("sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 100


def test_ingest_then_build(spark):
    work = tempfile.mkdtemp(prefix="helixmart-cli-")
    assert main(["ingest", "--source", data_dir("sf0.01"), "--version", "v1", "--out", f"{work}/releases",
                 "--datasets", "targets,diseases,evidence,associations"]) == 0
    assert main(["build", "--release", f"{work}/releases/v1", "--out", f"{work}/marts", "--version", "v1"]) == 0
    assert spark.table("marts.target_disease_associations").count() == jobs.mart_of(spark, data_dir("sf0.01")).count()
