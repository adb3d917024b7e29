"""Declarative data tests: key uniqueness and presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("violations")).where(F.col("violations") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def key_violations(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Both key tests as report rows ``(table_name, test, id, violations)``.

    ``not_null`` gives one row with id NULL and the NULL-row count, or none.
    """
    unique = check_unique(df, column).select(
        F.lit(table_name).alias("table_name"), F.lit("unique").alias("test"),
        F.col(column).cast("string").alias("id"), F.col("violations").cast("bigint"))
    nulls = (check_not_null(df, column).agg(F.count(F.lit(1)).alias("violations"))
             .where(F.col("violations") > 0)
             .select(F.lit(table_name).alias("table_name"), F.lit("not_null").alias("test"),
                     F.lit(None).cast("string").alias("id"), F.col("violations").cast("bigint")))
    return unique.unionByName(nulls)
