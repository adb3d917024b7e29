"""Comparison of two association releases, pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.plans.marts import MART_COLUMNS


def pair_scores(associations: DataFrame, name: str) -> DataFrame:
    """One row per pair (both ids present) with its best non-NULL overall score."""
    return (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull())
            .groupBy(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"))
            .agg(F.max("overallScore").alias(name), F.lit(True).alias(f"in_{name}")))


def release_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs of either release with both scores and status added/removed/changed/same."""
    p = pair_scores(previous, "prev_score")
    c = pair_scores(current, "current_score")
    both = p.join(c, ["target_id", "disease_id"], "full")
    status = (F.when(F.col("in_prev_score").isNull(), "added")
              .when(F.col("in_current_score").isNull(), "removed")
              .when(~F.col("prev_score").eqNullSafe(F.col("current_score")), "changed")
              .otherwise("same"))
    return both.select("target_id", "disease_id", "prev_score", "current_score", status.alias("status"))


def largest_score_changes(previous: DataFrame, current: DataFrame, k: int = 50) -> DataFrame:
    """The k pairs whose score moved most between releases (ties by ids ascending)."""
    diff = release_diff(previous, current).where(
        F.col("prev_score").isNotNull() & F.col("current_score").isNotNull())
    change = F.col("current_score") - F.col("prev_score")
    return (diff.select("target_id", "disease_id", "prev_score", "current_score", change.alias("change"))
            .orderBy(F.abs("change").desc(), "target_id", "disease_id").limit(k))


def mart_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs whose rows differ between two versions of the association mart, and in which columns.

    Rows are compared as multisets by pair; a missing id is a value of its own.
    When the row was built and the mean score, which rounding may move, are left
    out.  Returns the rows and the evidence count of each side, and for a
    ``changed`` pair the columns whose distinct values differ.  Each value is
    counted by itself before a pair is put together, so a pair of many rows
    never lies in one task.
    """
    keys = ["target_id", "disease_id"]
    compared = [c for c in MART_COLUMNS if c not in (*keys, "processed_at", "avg_evidence_score")]

    def values(mart: DataFrame, side: str) -> DataFrame:
        def value(name: str | None, *columns: str):
            return F.struct(F.lit(name).alias("column"), F.xxhash64(F.to_json(F.struct(*columns))).alias("value"))

        other = "current" if side == "previous" else "previous"
        return mart.select(
            *keys, F.lit(1).alias(side), F.lit(0).alias(other), F.col("evidence_count").alias(f"{side}_evidence"),
            F.lit(None).cast("bigint").alias(f"{other}_evidence"),
            F.inline(F.array(value(None, *compared), *(value(c, c) for c in compared))))

    counted = (values(previous, "previous").unionByName(values(current, "current"))
               .groupBy(*keys, "column", "value")
               .agg(F.sum("previous").alias("previous"), F.sum("current").alias("current"),
                    F.max("previous_evidence").alias("previous_evidence"),
                    F.max("current_evidence").alias("current_evidence")))
    whole_row = F.col("column").isNull()
    one_sided = (F.col("previous") > 0) != (F.col("current") > 0)
    pairs = counted.groupBy(*keys).agg(
        F.sum(F.when(whole_row, F.col("previous"))).alias("prev_rows"),
        F.sum(F.when(whole_row, F.col("current"))).alias("current_rows"),
        F.max("previous_evidence").alias("prev_evidence_count"),
        F.max("current_evidence").alias("current_evidence_count"),
        F.sort_array(F.collect_set(F.when(one_sided, F.col("column")))).alias("changed_columns"),
        F.bool_or(whole_row & (F.col("previous") != F.col("current"))).alias("differs"))
    status = (F.when(F.col("prev_rows") == 0, "added").when(F.col("current_rows") == 0, "removed")
              .otherwise("changed"))
    return (pairs.where("differs").withColumn("status", status)
            .select(*keys, "status", "prev_rows", "current_rows", "prev_evidence_count", "current_evidence_count",
                    F.when(F.col("status") == "changed", F.col("changed_columns")).alias("changed_columns")))


# Equivalent SQL (DuckDB dialect, both releases as views).

RELEASE_DIFF_SQL = """
WITH p AS (SELECT struct_extract(target, 'id') AS t, struct_extract(disease, 'id') AS d, max(overallScore) AS s
           FROM associations_prev
           WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL GROUP BY 1, 2),
c AS (SELECT struct_extract(target, 'id') AS t, struct_extract(disease, 'id') AS d, max(overallScore) AS s
      FROM associations
      WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.t, c.t) AS target_id, coalesce(p.d, c.d) AS disease_id, p.s AS prev_score, c.s AS current_score,
       CASE WHEN p.t IS NULL THEN 'added' WHEN c.t IS NULL THEN 'removed'
            WHEN p.s IS DISTINCT FROM c.s THEN 'changed' ELSE 'same' END AS status
FROM p FULL OUTER JOIN c ON p.t = c.t AND p.d = c.d
"""

LARGEST_SCORE_CHANGES_SQL = """
SELECT target_id, disease_id, prev_score, current_score, current_score - prev_score AS change
FROM (""" + RELEASE_DIFF_SQL + """)
WHERE prev_score IS NOT NULL AND current_score IS NOT NULL
ORDER BY abs(current_score - prev_score) DESC, target_id, disease_id LIMIT 50
"""
