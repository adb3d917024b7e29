"""Ordering operators: global top-k, full sorts and top-n per group.

Global top-k compiles to ``TakeOrderedAndProject`` (each task keeps its k best,
one task merges), so it never sorts the whole table.  Top-n per group uses a
window over the group key; groups are rows of one key only after the input is
reduced to one row per (group, member), which bounds every window partition
by the number of distinct members rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_threshold(df: DataFrame, column: str, x: float) -> DataFrame:
    """Rows with ``column > x``; NULLs and values equal to ``x`` drop out."""
    return df.where(F.col(column) > F.lit(x))


def filter_ilike(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a SQL LIKE pattern, ignoring case; NULLs drop out."""
    return df.where(F.col(column).ilike(pattern))


def sort_desc(df: DataFrame, column: str, *ties: str | Column) -> DataFrame:
    """Full descending sort, NULLs first, then the tie-break columns ascending."""
    return df.orderBy(F.col(column).desc_nulls_first(), *[_asc(t) for t in ties])


def top_k(df: DataFrame, column: str, k: int, *ties: str | Column) -> DataFrame:
    """The first ``k`` rows of ``sort_desc``."""
    return sort_desc(df, column, *ties).limit(k)


def _asc(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Number each group's rows by ``order`` from 1 and keep ranks up to ``n``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def percentile_in_group(df: DataFrame, group: str, value: str, name: str = "percentile") -> DataFrame:
    """(rows with a strictly lower value) / (n - 1) within the group; 0 when n = 1.

    Equal values share a percentile, exactly like SQL ``PERCENT_RANK``.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).asc())
    return df.withColumn(name, F.percent_rank().over(w))
