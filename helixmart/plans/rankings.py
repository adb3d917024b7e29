"""Per-group rankings over associations, and gene-flag filters.

Rankings first reduce associations to one row per (gene, disease) pair, so a
window partition holds one row per member, not per delivered row; Catalyst's
window group limit then keeps only the top n per group on each map task before
the shuffle.  Percentiles are computed from per-(group, score) counts, so a
disease with millions of rows becomes a window over its distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixmart.operators.joins import join_dimension, maybe_broadcast
from helixmart.operators.ranking import top_n_per_group


def best_pair_scores(associations: DataFrame) -> DataFrame:
    """One row per (target_id, disease_id), both ids and the score present, with its best score."""
    return (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull()
                               & F.col("overallScore").isNotNull())
            .groupBy(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"))
            .agg(F.max("overallScore").alias("score")))


def top_targets_per_disease(associations: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(best_pair_scores(associations), "disease_id",
                             [F.col("score").desc(), F.col("target_id").asc()], n)
    return ranked.select("disease_id", F.col("rank").cast("int"), "target_id", "score")


def top_diseases_per_target(associations: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n_per_group(best_pair_scores(associations), "target_id",
                             [F.col("score").desc(), F.col("disease_id").asc()], n)
    return ranked.select("target_id", F.col("rank").cast("int"), "disease_id", "score")


def association_percentile_within_disease(associations: DataFrame) -> DataFrame:
    """Each association's percentile rank among its disease's associations.

    percentile = (rows with a strictly lower score) / (n - 1), 0 when n = 1.
    Rows are counted per (disease, score) first; the window then runs over
    distinct scores only, and the result joins back on (disease, score).
    """
    rows = (associations.where(F.col("disease.id").isNotNull() & F.col("overallScore").isNotNull())
            .select(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
                    F.col("overallScore").alias("score")))
    counts = rows.groupBy("disease_id", "score").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("disease_id").orderBy("score")
    lower = F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    n = F.sum("c").over(Window.partitionBy("disease_id"))
    ranks = counts.select("disease_id", "score",
                          F.when(n <= 1, F.lit(0.0)).otherwise(F.try_divide(lower, n - 1)).alias("percentile"))
    return rows.join(maybe_broadcast(ranks), ["disease_id", "score"], "inner").select(
        "target_id", "disease_id", "score", "percentile")


def tractable_top_associations(associations: DataFrame, targets: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Associations above ``min_score`` whose gene is tractable, with its tractable modalities."""
    tractable = (targets.where(F.col("id").isNotNull())
                 .select(F.col("id").alias("target_id"),
                         F.explode(F.filter("tractability", lambda e: e["value"])).alias("t"))
                 .groupBy("target_id")
                 .agg(F.array_sort(F.collect_set(F.col("t.modality"))).alias("modalities")))
    strong = associations.where(F.col("overallScore") > min_score).select(
        F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
        F.col("overallScore").alias("score"))
    return join_dimension(strong, tractable, "target_id", "inner").select(
        "target_id", "disease_id", "score", "modalities")


def safety_flagged_associations(associations: DataFrame, targets: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Associations at or above ``min_score`` whose gene has safety liabilities, listing them."""
    flagged = (targets.where(F.col("id").isNotNull() & (F.size("safetyLiabilities") > 0))
               .select(F.col("id").alias("target_id"), F.explode("safetyLiabilities").alias("s"))
               .groupBy("target_id")
               .agg(F.array_sort(F.collect_set(F.col("s.event"))).alias("liabilities")))
    strong = associations.where(F.col("overallScore") >= min_score).select(
        F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
        F.col("overallScore").alias("score"))
    return join_dimension(strong, flagged, "target_id", "inner").select(
        "target_id", "disease_id", "score", "liabilities")


# Equivalent SQL (DuckDB dialect, raw tables as views).

_BEST_PAIRS = """
WITH p AS (
  SELECT struct_extract(target, 'id') AS target_id, struct_extract(disease, 'id') AS disease_id,
         max(overallScore) AS score
  FROM associations
  WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL
    AND overallScore IS NOT NULL
  GROUP BY 1, 2)
"""

TOP_TARGETS_PER_DISEASE_SQL = _BEST_PAIRS + """
SELECT disease_id, CAST(rank AS INTEGER) AS rank, target_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY disease_id ORDER BY score DESC, target_id ASC) AS rank FROM p)
WHERE rank <= 10
"""

TOP_DISEASES_PER_TARGET_SQL = _BEST_PAIRS + """
SELECT target_id, CAST(rank AS INTEGER) AS rank, disease_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY score DESC, disease_id ASC) AS rank FROM p)
WHERE rank <= 5
"""

ASSOCIATION_PERCENTILE_WITHIN_DISEASE_SQL = """
SELECT struct_extract(target, 'id') AS target_id, struct_extract(disease, 'id') AS disease_id,
       overallScore AS score,
       percent_rank() OVER (PARTITION BY struct_extract(disease, 'id') ORDER BY overallScore) AS percentile
FROM associations WHERE struct_extract(disease, 'id') IS NOT NULL AND overallScore IS NOT NULL
"""

TRACTABLE_TOP_ASSOCIATIONS_SQL = """
WITH el AS (SELECT id, unnest(tractability) AS e FROM targets WHERE id IS NOT NULL),
t AS (SELECT id, list_sort(list(DISTINCT struct_extract(e, 'modality'))
                           FILTER (WHERE struct_extract(e, 'modality') IS NOT NULL)) AS modalities
      FROM el WHERE struct_extract(e, 'value') GROUP BY id)
SELECT struct_extract(a.target, 'id') AS target_id, struct_extract(a.disease, 'id') AS disease_id,
       a.overallScore AS score, coalesce(t.modalities, []) AS modalities
FROM associations a JOIN t ON struct_extract(a.target, 'id') = t.id WHERE a.overallScore > 0.7
"""

SAFETY_FLAGGED_ASSOCIATIONS_SQL = """
WITH el AS (SELECT id, unnest(safetyLiabilities) AS e FROM targets WHERE id IS NOT NULL),
t AS (SELECT id, list_sort(list(DISTINCT struct_extract(e, 'event'))
                           FILTER (WHERE struct_extract(e, 'event') IS NOT NULL)) AS liabilities
      FROM el GROUP BY id)
SELECT struct_extract(a.target, 'id') AS target_id, struct_extract(a.disease, 'id') AS disease_id,
       a.overallScore AS score, coalesce(t.liabilities, []) AS liabilities
FROM associations a JOIN t ON struct_extract(a.target, 'id') = t.id WHERE a.overallScore >= 0.5
"""
