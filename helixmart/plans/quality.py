"""Data-quality reports: orphan keys, duplicate pairs, score rules and schema drift.

Fact tables are reduced to one row per key before they meet a dimension, and
dimension lookups use a checked broadcast (or a shuffle join whose skewed
partitions adaptive execution splits), so a hot gene never lands whole in one
join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helixmart.operators.joins import maybe_broadcast

# Evidence validation rules, in the order in which they are applied.
QUARANTINE_RULES = ("null_target", "null_disease", "unknown_target", "unknown_disease",
                    "score_out_of_range", "source_mismatch")


def _known_ids(dim: DataFrame, flag: str) -> DataFrame:
    return dim.where(F.col("id").isNotNull()).select(F.col("id").alias(f"{flag}_id")).distinct() \
        .withColumn(flag, F.lit(True))


def evidence_with_reason(evidence: DataFrame, targets: DataFrame, diseases: DataFrame) -> DataFrame:
    """Evidence rows with ``reason``: the first rule each row breaks, NULL if it passes."""
    known_t = maybe_broadcast(_known_ids(targets, "known_target"))
    known_d = maybe_broadcast(_known_ids(diseases, "known_disease"))
    checked = (evidence
               .join(known_t, evidence["targetId"] == known_t["known_target_id"], "left")
               .join(known_d, evidence["diseaseId"] == known_d["known_disease_id"], "left"))
    reason = (F.when(F.col("targetId").isNull(), "null_target")
              .when(F.col("diseaseId").isNull(), "null_disease")
              .when(F.col("known_target").isNull(), "unknown_target")
              .when(F.col("known_disease").isNull(), "unknown_disease")
              .when(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 1)),
                    "score_out_of_range")
              .when(F.col("datasourceId").isNotNull() & (F.col("datasourceId") != F.col("sourceId")),
                    "source_mismatch"))
    return checked.select(*[F.col(f"`{c}`") for c in evidence.columns], reason.alias("reason"))


def _out_of_range(c):
    return c.isNotNull() & ((c < 0) | (c > 1))


def association_score_checks(associations: DataFrame) -> DataFrame:
    """Rows failing each association score rule (every rule reported, also at zero)."""
    counts = associations.agg(
        F.count_if(F.col("directScore").isNotNull() & F.col("indirectScore").isNotNull()
                   & (F.col("directScore") > F.col("indirectScore"))).alias("direct_above_indirect"),
        F.count_if(_out_of_range(F.col("overallScore"))).alias("overall_out_of_range"),
        F.count_if(F.coalesce(F.exists("datasourceScores", lambda e: _out_of_range(e["score"])), F.lit(False))
                   ).alias("source_score_out_of_range"),
        F.count_if(F.col("overallScore").isNull()).alias("overall_null"))
    rules = ["direct_above_indirect", "overall_out_of_range", "source_score_out_of_range", "overall_null"]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("failing_rows")) for r in rules])))


def unmatched_association_keys(associations: DataFrame, targets: DataFrame, diseases: DataFrame) -> DataFrame:
    """Association gene and disease ids unknown to the dimensions, with their row counts."""
    def unmatched(kind: str, key: str, dim: DataFrame) -> DataFrame:
        used = associations.groupBy(F.col(f"{key}.id").alias("id")).agg(F.count(F.lit(1)).alias("association_rows"))
        known = maybe_broadcast(dim.where(F.col("id").isNotNull()).select("id").distinct())
        return used.join(known, "id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", F.col("association_rows").cast("bigint"))
    return unmatched("target", "target", targets).unionByName(unmatched("disease", "disease", diseases))


def orphan_evidence_pairs(evidence: DataFrame, associations: DataFrame) -> DataFrame:
    """Evidence pairs without any association row, with their evidence row counts."""
    pairs = (evidence.where(F.col("targetId").isNotNull() & F.col("diseaseId").isNotNull())
             .groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
             .agg(F.count(F.lit(1)).alias("evidence_rows")))
    assoc = associations.select(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"))
    return pairs.join(assoc, ["target_id", "disease_id"], "left_anti")


def association_duplicate_pairs(associations: DataFrame) -> DataFrame:
    """Pairs delivered in more than one association row, with how far their scores disagree."""
    return (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull())
            .groupBy(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("overallScore").alias("distinct_scores"),
                 F.min("overallScore").alias("min_score"), F.max("overallScore").alias("max_score"))
            .where(F.col("rows") >= 2))


DRIFT_SCHEMA = T.StructType([
    T.StructField("delivery_column", T.StringType()), T.StructField("evidence_column", T.StringType()),
    T.StructField("delivery_type", T.StringType()), T.StructField("evidence_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def schema_drift(spark: SparkSession, delivery: T.StructType, evidence: T.StructType) -> DataFrame:
    """Pair the columns of two schemas ignoring case and classify each pair.

    Works on schemas only (file footers), so it costs nothing per row.
    """
    ev_by_key = {f.name.lower(): f for f in evidence.fields}
    rows, seen = [], set()
    for f in delivery.fields:
        other = ev_by_key.get(f.name.lower())
        if other is None:
            rows.append((f.name, None, f.dataType.simpleString(), None, "only_delivery"))
            continue
        seen.add(other.name)
        if f.dataType.simpleString() != other.dataType.simpleString():
            status = "type_differs"
        elif f.name != other.name:
            status = "case_differs"
        else:
            status = "same"
        rows.append((f.name, other.name, f.dataType.simpleString(), other.dataType.simpleString(), status))
    for f in evidence.fields:
        if f.name not in seen:
            rows.append((None, f.name, None, f.dataType.simpleString(), "only_evidence"))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


# Equivalent SQL (DuckDB dialect, raw tables as views).

EVIDENCE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT e.id, e.targetId AS target_id, e.diseaseId AS disease_id,
    CASE WHEN e.targetId IS NULL THEN 'null_target'
         WHEN e.diseaseId IS NULL THEN 'null_disease'
         WHEN NOT EXISTS (SELECT 1 FROM targets t WHERE t.id = e.targetId) THEN 'unknown_target'
         WHEN NOT EXISTS (SELECT 1 FROM diseases d WHERE d.id = e.diseaseId) THEN 'unknown_disease'
         WHEN e.score IS NOT NULL AND (e.score < 0 OR e.score > 1) THEN 'score_out_of_range'
         WHEN e.datasourceId IS NOT NULL AND e.datasourceId <> e.sourceId THEN 'source_mismatch'
    END AS reason
  FROM evidence e)
WHERE reason IS NOT NULL
"""

ASSOCIATION_SCORE_CHECKS_SQL = """
SELECT 'direct_above_indirect' AS rule,
       count(*) FILTER (WHERE directScore IS NOT NULL AND indirectScore IS NOT NULL AND directScore > indirectScore)
       AS failing_rows FROM associations
UNION ALL
SELECT 'overall_out_of_range', count(*) FILTER (WHERE overallScore < 0 OR overallScore > 1) FROM associations
UNION ALL
SELECT 'source_score_out_of_range',
       count(*) FILTER (WHERE len(list_filter(datasourceScores, lambda x: x.score < 0 OR x.score > 1)) > 0)
FROM associations
UNION ALL
SELECT 'overall_null', count(*) FILTER (WHERE overallScore IS NULL) FROM associations
"""

UNMATCHED_ASSOCIATION_KEYS_SQL = """
SELECT 'target' AS kind, tid AS id, count(*) AS association_rows
FROM (SELECT struct_extract(target, 'id') AS tid FROM associations) a
WHERE tid IS NULL OR NOT EXISTS (SELECT 1 FROM targets t WHERE t.id = a.tid) GROUP BY tid
UNION ALL
SELECT 'disease' AS kind, did AS id, count(*) AS association_rows
FROM (SELECT struct_extract(disease, 'id') AS did FROM associations) a
WHERE did IS NULL OR NOT EXISTS (SELECT 1 FROM diseases d WHERE d.id = a.did) GROUP BY did
"""

ORPHAN_EVIDENCE_PAIRS_SQL = """
SELECT targetId AS target_id, diseaseId AS disease_id, count(*) AS evidence_rows
FROM evidence e
WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM associations a WHERE struct_extract(a.target, 'id') = e.targetId
                    AND struct_extract(a.disease, 'id') = e.diseaseId)
GROUP BY 1, 2
"""

ASSOCIATION_DUPLICATE_PAIRS_SQL = """
SELECT struct_extract(target, 'id') AS target_id, struct_extract(disease, 'id') AS disease_id,
       count(*) AS "rows", count(DISTINCT overallScore) AS distinct_scores,
       min(overallScore) AS min_score, max(overallScore) AS max_score
FROM associations
WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""
