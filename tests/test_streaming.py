"""Streams over delivery files, stopped and restarted, against the batch results."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from helixmart.plans.profiles import evidence_per_pair_distribution
from helixmart.operators.summary import evidence_summary
from helixmart.streaming import jobs as streams

from conftest import assert_same_rows, data_dir, spark_rows

SF = "sf0.01"


def split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in row order, each a little newer than the last."""
    indexed = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    for i in range(parts):
        part = f"{folder}/tmp-{i}"
        indexed.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part)
        name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        target = f"{folder}/files/part-{i:03d}.parquet"
        os.makedirs(f"{folder}/files", exist_ok=True)
        os.replace(f"{part}/{name}", target)
        os.utime(target, (time.time() + i, time.time() + i))
    return [f"{folder}/files/part-{i:03d}.parquet" for i in range(parts)]


@pytest.fixture(scope="module")
def evidence_files(spark):
    work = tempfile.mkdtemp(prefix="helixmart-stream-")
    ev = spark.read.parquet(f"{data_dir(SF)}/evidence.parquet")
    files = split_files(spark, ev, f"{work}/all", 6)
    return ev, files, work


def staged_run(spark, files, work, run, upto):
    src = f"{work}/incoming"
    os.makedirs(src, exist_ok=True)
    for f in files[:upto]:
        dst = f"{src}/{os.path.basename(f)}"
        if not os.path.exists(dst):
            os.link(f, dst)
    return run(src)


def test_summary_stream_survives_restart(spark, evidence_files):
    ev, files, base = evidence_files
    work = tempfile.mkdtemp(dir=base)
    schema = ev.schema

    def run(src):
        return streams.streaming_evidence_summary(spark, src, schema, f"{work}/table", f"{work}/ckpt", 2)

    staged_run(spark, files, work, run, 3)
    final = staged_run(spark, files, work, run, 6)
    batch = evidence_summary(ev.select(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"),
                                       F.col("datasourceId").alias("datasource"), "score", "date"),
                             details=False)
    a, cols = spark_rows(final)
    b, _ = spark_rows(batch.select(*cols))
    assert_same_rows(a, b)


def test_dedup_stream_emits_each_id_once(spark, evidence_files):
    ev, files, base = evidence_files
    work = tempfile.mkdtemp(dir=base)

    def run(src):
        return streams.streaming_evidence_dedup(spark, src, ev.schema, f"{work}/table", f"{work}/ckpt", 1)

    staged_run(spark, files, work, run, 2)
    out = staged_run(spark, files, work, run, 6)
    assert out.count() == ev.select("id").distinct().count() == out.select("id").distinct().count()


def test_daily_counts_stream_counts_late_rows(spark):
    base = tempfile.mkdtemp(prefix="helixmart-stream-")
    d = spark.read.parquet(f"{data_dir(SF)}/evidence_delivery.parquet")
    files = split_files(spark, d, f"{base}/all", 4)
    work = tempfile.mkdtemp(dir=base)

    def run(src):
        return streams.streaming_daily_delivery_counts(spark, src, d.schema, f"{work}/table", f"{work}/ckpt", 1)

    staged_run(spark, files, work, run, 1)
    out = staged_run(spark, files, work, run, 4)
    batch = d.groupBy(F.to_date("updatedAt").alias("day"), F.col("SOURCEID").alias("source")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    a, cols = spark_rows(out)
    b, _ = spark_rows(batch.select(*cols))
    assert_same_rows(a, b)


def test_pair_distribution_counts_every_row(spark):
    ev = spark.read.parquet(f"{data_dir(SF)}/evidence.parquet")
    dist = evidence_per_pair_distribution(ev)
    assert dist.agg(F.sum(F.col("evidence_count") * F.col("pairs"))).first()[0] == ev.count()


def test_compaction_keeps_newest_per_key(spark):
    from helixmart.streaming.changelog import batch_writer, compact, read_latest
    path = f"{tempfile.mkdtemp(prefix='helixmart-changelog-')}/table"
    write = batch_writer(path)
    # Made-up keyed updates over five batches; key "a" changes in batches 0, 2 and 4.
    updates = [[("a", 1), ("b", 1)], [("c", 1)], [("a", 2)], [("b", 3)], [("a", 5), ("d", 1)]]
    for i, rows in enumerate(updates[:3]):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    assert compact(spark, path, ["k"], min_batches=2)
    write(spark.createDataFrame(updates[3], "k string, v long"), 3)
    write(spark.createDataFrame(updates[4], "k string, v long"), 4)
    write(spark.createDataFrame(updates[4], "k string, v long"), 4)  # a replayed batch
    got = {r.k: r.v for r in read_latest(spark, path, ["k"]).collect()}
    assert got == {"a": 5, "b": 3, "c": 1, "d": 1}


def named_like_a_file(df):
    """``df`` as two files in a folder whose name ends like a file's."""
    folder = f"{tempfile.mkdtemp(prefix='helixmart-stream-')}/delivered.parquet"
    df.repartition(2).write.parquet(folder)
    return folder, df.schema, f"{folder}-table", f"{folder}-checkpoint"


def made_up_delivery(spark):
    return spark.sql("""SELECT ID, SOURCEID, Score, 'T1' AS TARGETID, 'D1' AS DiseaseId, CAST(at AS timestamp) AS updatedAt
                        FROM VALUES ('a', 's', '0.1', '2026-07-01 10:00:00'), ('a', 's', '0.2', '2026-07-02 10:00:00'),
                                    ('b', 's', '0.3', '2026-07-02 11:00:00') AS t(ID, SOURCEID, Score, at)""")


def test_daily_counts_of_a_folder_named_like_a_file(spark):
    got = streams.streaming_daily_delivery_counts(spark, *named_like_a_file(made_up_delivery(spark)))
    assert sorted((str(r.day), r.source, r.rows) for r in got.collect()) == [("2026-07-01", "s", 1), ("2026-07-02", "s", 2)]


def test_upsert_from_a_folder_named_like_a_file(spark):
    got = streams.streaming_delivery_upsert(spark, *named_like_a_file(made_up_delivery(spark)))
    assert sorted((r.ID, r.Score) for r in got.collect()) == [("a", "0.2"), ("b", "0.3")]


def made_up_evidence(spark):
    return spark.sql("""SELECT id, 's' AS sourceId, 's' AS datasourceId, 'T1' AS targetId, 'D1' AS diseaseId, score, DATE'2020-01-01' AS date
                        FROM VALUES ('a', 0.5D), ('a', 0.5D), ('b', 1D) AS t(id, score)""")


def test_dedup_of_a_folder_named_like_a_file(spark):
    got = streams.streaming_evidence_dedup(spark, *named_like_a_file(made_up_evidence(spark)))
    assert sorted((r.id, r.score) for r in got.collect()) == [("a", 0.5), ("b", 1.0)]


def test_summary_of_a_folder_named_like_a_file(spark):
    got = streams.streaming_evidence_summary(spark, *named_like_a_file(made_up_evidence(spark)))
    assert [(r.target_id, r.evidence_count, r.max_evidence_score) for r in got.collect()] == [("T1", 3, 1.0)]
