"""Catalog publishing: layers as databases, tables over versioned locations.

A published table is written in full to a new version folder first and only
then pointed at, so readers see either the previous version or the new one,
never a half-written table.  Old version folders are left in place (they are
cheap to expire later and make a rollback a pointer change).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "staging", "intermediate", "marts", "checks")


def ensure_layer(spark: SparkSession, layer: str, root: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}.db'")


def external_table(spark: SparkSession, name: str, location: str, partitioned: bool = False) -> str:
    """Make a Parquet location queryable by name; an existing name keeps its location."""
    if spark.catalog.tableExists(name):
        return name
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{location}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return name


def point_table(spark: SparkSession, full_name: str, location: str, schema=None) -> None:
    """Create ``full_name`` over ``location`` or re-point an existing table to it.

    With ``schema`` given, creating the table reads no file footers.
    """
    if spark.catalog.tableExists(full_name):
        if schema is not None and spark.table(full_name).schema.simpleString() != schema.simpleString():
            spark.sql(f"DROP TABLE {full_name}")
        else:
            spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full_name)
            return
    if schema is not None:
        spark.catalog.createTable(full_name, path=location, source="parquet", schema=schema)
    else:
        spark.sql(f"CREATE TABLE {full_name} USING parquet LOCATION '{location}'")


def publish_table(spark: SparkSession, df: DataFrame, name: str, layer: str, root: str,
                  version: str | None = None, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a fresh version folder of ``layer.name`` and point the table at it."""
    ensure_layer(spark, layer, root)
    location = f"{root}/{layer}/{name}/version={version or uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    full_name = f"{layer}.{name}"
    if partition_by:
        # Partition metadata belongs to a location, so a new version is a new table entry.
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {full_name} ({columns}) USING parquet PARTITIONED BY ({keys}) "
                  f"LOCATION '{location}'")
        spark.catalog.recoverPartitions(full_name)
    else:
        point_table(spark, full_name, location, df.schema)
    return full_name


#: Tables that are merged into are split by a hash of their key into so many parts.
PARTS = 64
PART = "part"


def part_of(*key: str, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int").alias(PART)


def publish_parts(spark: SparkSession, df: DataFrame, name: str, layer: str, root: str, key: list[str]) -> str:
    """Publish ``df`` as a table split by a hash of ``key``, so that ``replace_parts`` can renew parts of it."""
    parted = df.select("*", part_of(*key)).hint("rebalance", PART)
    return publish_table(spark, parted, name, layer, root, partition_by=[PART])


def replace_parts(spark: SparkSession, df: DataFrame, table: str, root: str) -> list[int]:
    """Replace those parts of ``table`` that ``df`` has rows of (with their ``part``); returns their numbers.

    The new rows go to a folder of their own and each part is then pointed there.
    All other parts keep their files, and the replaced files stay for older readers.
    """
    location = f"{root}/{table.replace('.', '/')}/version={uuid.uuid4().hex[:12]}"
    df.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(location)
    parts = sorted(r[0] for r in spark.read.schema(df.schema).parquet(location).select(PART).distinct().collect())
    for part in parts:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({PART} = {part})")
        spark.sql(f"ALTER TABLE {table} PARTITION ({PART} = {part}) SET LOCATION '{location}/{PART}={part}'")
    spark.catalog.refreshTable(table)
    return parts
