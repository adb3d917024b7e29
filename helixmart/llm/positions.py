"""Gapless positions of rows inside groups, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: each row's position, from 0 without gaps, among the rows with its ``group``.

    ``rows`` must be materialized (a checkpoint or a written table), so that
    its partitions hold the same rows whenever they are read.  Rows are counted
    within each partition; the counts of the partitions before it give each its
    start.  So no task ever holds a whole group.
    """
    row, part, start = f"{name}_row", f"{name}_part", f"{name}_start"
    rows = rows.withColumn(row, F.monotonically_increasing_id()).withColumn(part, F.shiftright(F.col(row), 33))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, part).count()
              .select(group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start)))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(row)) - 1
    return (rows.withColumn(name, within.cast("long")).join(starts, [group, part])
            .withColumn(name, F.col(name) + F.col(start)).drop(row, part, start))
