"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from helixmart.session import DEFAULT_CONF

TABLES = ("targets", "diseases", "evidence", "associations", "associations_prev", "interactions",
          "evidence_delivery")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("helixmart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               # The whole suite shares one JVM across thousands of stages.
               .config("spark.driver.memory", "6g")
               .config("spark.sql.ui.retainedExecutions", "50")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="helixmart-test-ckpt-"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, unordered: bool = False):
    """A hashable, tolerance-rounded form of a result value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return canon(float(v))
    if isinstance(v, (datetime.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        items = [canon(x) for x in v]
        if unordered:
            items.sort(key=repr)
        return tuple(items)
    return v


def spark_rows(df, unordered_cols=()):
    cols = df.columns
    return [tuple(canon(r[c], c in unordered_cols) for c in cols) for r in df.collect()], cols


def duck_rows(con, sql, cols, unordered_cols=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(canon(rec[c], c in unordered_cols) for c in cols))
    return out


def assert_same_rows(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; unexpected {list(extra.items())[:5]}")
