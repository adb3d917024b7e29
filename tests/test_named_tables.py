"""Loading into tables made elsewhere, raw landing tables, and switching between releases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helixmart import jobs
from helixmart.plans import staging
from helixmart.sources import  versions


def fresh():
    return tempfile.mkdtemp(prefix="helixmart-test-")


@pytest.fixture
def files(spark):
    """Made-up delivery files: drifted names, text scores, a value that doesn't convert, a repeated row."""
    folder = fresh()
    rows = [("E1", "0.5", "x"), ("E2", "n/a", "x"), ("E1", "0.5", "x"), (None, " 1e-1 ", "x")]
    spark.createDataFrame(rows, "ID string, SCORE string, note string").write.parquet(f"{folder}/one")
    return folder


@pytest.fixture
def table(spark):
    """A table that no loader made, with a row like one of the delivery."""
    name = f"made_elsewhere_{fresh()[-8:].lower().replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (score double, id string, tags array<string>) USING parquet LOCATION '{fresh()}/t'")
    spark.sql(f"INSERT INTO {name} VALUES (0.5, 'E1', NULL), (0.25, 'old', array('a'))")
    return name


EXPECTED = [("E1", 0.5), ("E1", 0.5), ("E1", 0.5), ("old", 0.25), (None, 0.1)]


def rows_of(spark, table):
    return sorted(((r.id, r.score) for r in spark.table(table).collect()), key=str)


def test_names_switch_between_releases_and_back(spark):
    rows = {(r.phase, r.layer, r.name): (r.row_count, r.avg_score) for r in jobs.switch_release(spark, data_dir("odd")).collect()}
    assert len(rows) == 18
    for phase, associations in (("published", "associations_prev"), ("switched", "associations"), ("rolled_back", "associations_prev")):
        raw = spark.read.parquet(f"{data_dir('odd')}/{associations}.parquet")
        mart = jobs.mart_of(spark, data_dir("odd"), associations)
        for name, frame, score in (("associations", raw, "overallScore"), ("association_mart", mart, "association_score")):
            count, mean = frame.agg(F.count(F.lit(1)), F.avg(score)).first()
            layer = "marts" if name == "association_mart" else "staging"
            assert rows[phase, layer, name] == (count, pytest.approx(mean, rel=1e-9))
        assert rows[phase, "staging", "targets"][1] is None
    assert all(rows["published", layer, name] == rows["rolled_back", layer, name] for layer, name in versions.NAMES)


@pytest.mark.parametrize(("name", "stage"), [("targets", staging.stage_targets), ("diseases", staging.stage_diseases),
                                             ("evidence", staging.stage_evidence), ("associations", staging.stage_associations)])
def test_staging_views_equal_the_models(spark, name, stage):
    raw = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    jobs.register_release_tables(spark, data_dir("odd"))
    text = [F.to_json("raw_data").alias("raw_data")]
    columns = [c for c in stage(raw).columns if c not in ("raw_data", "loaded_at")]
    view, model = spark.table(f"staging.{name}").select(*columns, *text), stage(raw).select(*columns, *text)
    assert view.schema.simpleString() == model.schema.simpleString()
    assert view.exceptAll(model).isEmpty() and model.exceptAll(view).isEmpty()


def test_drifted_fields_have_the_types_of_the_models(spark):
    raw = spark.createDataFrame([("T1", "syn", ("x",), "7")], "id string, synonyms string, approvedName struct<a:string>, score string")
    raw.createOrReplaceTempView("drifted")
    view = spark.sql(versions.staging_sql("drifted", raw.schema, staging.TARGET_FIELDS)).drop("raw_data", "loaded_at")
    assert view.collect() == staging.stage_targets(raw).drop("raw_data", "loaded_at").collect()
