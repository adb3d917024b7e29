"""Freshness of each evidence source folder: volume, dating and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evidence_source_freshness(evidence: DataFrame, recent_years: int = 2) -> DataFrame:
    """Per source folder: rows, dated rows, first and latest publication date, and recent rows.

    ``recent_rows`` counts rows dated within ``recent_years`` years before the
    source's own latest date, so a source that stopped growing shows few.
    One aggregation pass plus a join of two per-source aggregates.
    """
    per_source = evidence.groupBy(F.col("sourceId").alias("source")).agg(
        F.count(F.lit(1)).alias("rows"), F.count("date").alias("dated_rows"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    cutoff = per_source.select("source", F.add_months("last_date", -12 * recent_years).alias("cutoff"))
    recent = (evidence.select(F.col("sourceId").alias("source"), "date")
              .join(F.broadcast(cutoff), "source")
              .groupBy("source").agg(F.count_if(F.col("date") > F.col("cutoff")).alias("recent_rows")))
    return per_source.join(recent, "source").select(
        "source", "rows", "dated_rows", "first_date", "last_date", "recent_rows")


EVIDENCE_SOURCE_FRESHNESS_SQL = """
WITH s AS (SELECT sourceId AS source, count(*) AS "rows", count("date") AS dated_rows,
                  min("date") AS first_date, max("date") AS last_date FROM evidence GROUP BY sourceId)
SELECT s.source, s."rows", s.dated_rows, s.first_date, s.last_date,
       (SELECT count(*) FROM evidence e WHERE e.sourceId = s.source
          AND e."date" > s.last_date - INTERVAL 2 YEAR) AS recent_rows
FROM s
"""
