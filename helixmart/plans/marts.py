"""Intermediate and mart models: enriched associations and the evidence mart.

Plan shape at scale: the two dimensions are joined to the associations with a
checked broadcast (genes and diseases are catalogue-sized, not data-sized);
evidence is aggregated to one row per pair before it meets the associations,
so the only large shuffle is the evidence aggregation on the pair key, and the
join to the summary reuses that partitioning on its side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.functions.fields import run_time
from helixmart.operators.joins import join_dimension
from helixmart.operators.summary import evidence_summary

PAIR_COLUMNS = [
    "target_id", "disease_id", "target_name", "target_symbol", "biotype", "disease_name",
    "disease_description", "therapeutic_areas", "association_score", "score_direct",
    "score_indirect", "datasource_scores",
]
SUMMARY_COLUMNS = [
    "evidence_count", "max_evidence_score", "avg_evidence_score", "evidence_sources", "evidence_details",
]
MART_COLUMNS = PAIR_COLUMNS + SUMMARY_COLUMNS + ["processed_at"]


def enrich_associations(associations: DataFrame, targets: DataFrame, diseases: DataFrame,
                        processed_at=None) -> DataFrame:
    """Associations with gene and disease details (two left joins).

    Inputs are the staging models.  Unknown or NULL ids keep their association
    with NULL details; a dimension id present n times yields n rows.
    """
    a = associations.select(
        "target_id", "disease_id", F.col("score_overall").alias("association_score"),
        "score_direct", "score_indirect", "datasource_scores")
    t = targets.where(F.col("id").isNotNull()).select(
        F.col("id").alias("target_id"), F.col("approved_name").alias("target_name"),
        F.col("approved_symbol").alias("target_symbol"), "biotype")
    d = diseases.where(F.col("id").isNotNull()).select(
        F.col("id").alias("disease_id"), F.col("name").alias("disease_name"),
        F.col("description").alias("disease_description"), "therapeutic_areas")
    joined = join_dimension(join_dimension(a, t, "target_id"), d, "disease_id")
    return joined.select(*PAIR_COLUMNS, run_time(processed_at).alias("processed_at"))


def association_mart(pairs: DataFrame, evidence: DataFrame, processed_at=None) -> DataFrame:
    """Each enriched association with the summary of its pair's evidence.

    ``evidence`` is staged evidence (or any frame with the pair keys,
    ``datasource``, ``score`` and ``date``).  Pairs without evidence get count 0
    and NULL for the other summary columns; evidence without an association is
    dropped.  NULL keys never join.
    """
    summary = evidence_summary(evidence.where(F.col("target_id").isNotNull() & F.col("disease_id").isNotNull())
                               .select("target_id", "disease_id", "datasource", "score", "date"))
    mart = pairs.select(*PAIR_COLUMNS).join(summary, ["target_id", "disease_id"], "left")
    return mart.select(
        *PAIR_COLUMNS,
        F.coalesce(F.col("evidence_count"), F.lit(0)).cast("bigint").alias("evidence_count"),
        *SUMMARY_COLUMNS[1:],
        run_time(processed_at).alias("processed_at"))


def mart_for_release(associations: DataFrame, targets: DataFrame, diseases: DataFrame,
                     evidence: DataFrame, processed_at=None) -> DataFrame:
    """Staged inputs to the mart in one lazy plan."""
    return association_mart(enrich_associations(associations, targets, diseases, processed_at),
                            evidence, processed_at)


def mart_by_area(mart: DataFrame) -> DataFrame:
    """One row per mart row and distinct therapeutic area (NULL area for none)."""
    areas = F.array_distinct(F.col("therapeutic_areas"))
    return mart.select(
        F.explode_outer(F.when(F.size(areas) > 0, areas)).alias("therapeutic_area"),
        "target_id", "disease_id", "target_symbol", "disease_name", "association_score", "evidence_count")


def mart_invariants(mart: DataFrame, associations: DataFrame) -> DataFrame:
    """One row per invariant of a built mart with the number of failing rows."""
    stats = mart.agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_if((F.col("evidence_count") > 0)
                   & (F.coalesce(F.size("evidence_details"), F.lit(-1)) != F.col("evidence_count"))).alias("details_size"),
        F.count_if((F.col("evidence_count") == 0)
                   & (F.col("max_evidence_score").isNotNull() | F.col("avg_evidence_score").isNotNull()
                      | F.col("evidence_sources").isNotNull() | F.col("evidence_details").isNotNull())
                   ).alias("no_evidence_nulls"),
        F.count_if(F.col("max_evidence_score") < F.col("avg_evidence_score")).alias("max_ge_avg"))
    assoc = associations.agg(F.count(F.lit(1)).alias("association_rows"))
    both = stats.withColumn("_one", F.lit(1)).join(assoc.withColumn("_one", F.lit(1)), "_one")
    checks = F.array(
        F.struct(F.lit("extra_rows").alias("check_name"),
                 (F.col("mart_rows") - F.col("association_rows")).alias("failing")),
        F.struct(F.lit("details_size").alias("check_name"), F.col("details_size").alias("failing")),
        F.struct(F.lit("no_evidence_nulls").alias("check_name"), F.col("no_evidence_nulls").alias("failing")),
        F.struct(F.lit("max_ge_avg").alias("check_name"), F.col("max_ge_avg").alias("failing")))
    return (both.select(F.inline(checks))
            .select("check_name", F.col("failing").cast("bigint"), (F.col("failing") == 0).alias("passed")))


def refresh_pairs(mart: DataFrame, pairs: DataFrame, evidence: DataFrame, touched: DataFrame,
                  processed_at=None) -> DataFrame:
    """The mart with only the rows of ``touched`` pairs recomputed from ``evidence``.

    Rows of other pairs are kept as they are (including their processed_at).
    The touched-pair set is delivery-sized, so it is broadcast when its size
    check passes and both big inputs are only semi- or anti-joined against it.
    """
    from helixmart.operators.joins import maybe_broadcast

    keys = maybe_broadcast(touched.select("target_id", "disease_id").distinct())
    kept = mart.join(keys, ["target_id", "disease_id"], "left_anti")
    fresh = association_mart(pairs.join(keys, ["target_id", "disease_id"], "left_semi"),
                             evidence.join(keys, ["target_id", "disease_id"], "left_semi"), processed_at)
    return kept.unionByName(fresh.select(*MART_COLUMNS))


# Equivalent SQL (DuckDB dialect, raw tables as views).  The mart columns other
# than processed_at, which is the run time.

EVIDENCE_SUMMARY_SQL = """
SELECT targetId AS target_id, diseaseId AS disease_id, count(*) AS evidence_count,
       max(score) AS max_evidence_score, avg(score) AS avg_evidence_score,
       coalesce(list_sort(list(DISTINCT datasourceId) FILTER (WHERE datasourceId IS NOT NULL)), [])
           AS evidence_sources,
       list({'datasource': datasourceId, 'score': score, 'date': "date"}) AS evidence_details
FROM evidence GROUP BY 1, 2
"""

MART_SQL = """
WITH t AS (SELECT id, approvedName, approvedSymbol, biotype FROM targets WHERE id IS NOT NULL),
d AS (SELECT id, name, description, therapeuticAreas FROM diseases WHERE id IS NOT NULL),
es AS (""" + EVIDENCE_SUMMARY_SQL + """)
SELECT struct_extract(a.target, 'id') AS target_id, struct_extract(a.disease, 'id') AS disease_id,
       t.approvedName AS target_name, t.approvedSymbol AS target_symbol, t.biotype,
       d.name AS disease_name, d.description AS disease_description, d.therapeuticAreas AS therapeutic_areas,
       a.overallScore AS association_score, a.directScore AS score_direct, a.indirectScore AS score_indirect,
       a.datasourceScores AS datasource_scores, coalesce(es.evidence_count, 0) AS evidence_count,
       es.max_evidence_score, es.avg_evidence_score, es.evidence_sources, es.evidence_details
FROM associations a
LEFT JOIN t ON t.id = struct_extract(a.target, 'id')
LEFT JOIN d ON d.id = struct_extract(a.disease, 'id')
LEFT JOIN es ON es.target_id = struct_extract(a.target, 'id') AND es.disease_id = struct_extract(a.disease, 'id')
"""

TOP_ASSOCIATIONS_SQL = """
SELECT target_symbol, disease_name, association_score, evidence_count FROM (""" + MART_SQL + """)
WHERE association_score > 0.7
ORDER BY association_score DESC, target_id ASC NULLS FIRST, disease_id ASC NULLS FIRST,
         target_symbol ASC NULLS FIRST, disease_name ASC NULLS FIRST
LIMIT 100
"""

TARGETS_FOR_DISEASE_SQL = """
SELECT target_id, target_symbol, target_name, association_score, evidence_count FROM (""" + MART_SQL + """)
WHERE disease_name ILIKE '%diabetes%'
ORDER BY association_score DESC NULLS FIRST
"""

MART_BY_AREA_SQL = """
SELECT area AS therapeutic_area, target_id, disease_id, target_symbol, disease_name, association_score,
       evidence_count
FROM (SELECT *, unnest(CASE WHEN len(therapeutic_areas) > 0 THEN list_distinct(therapeutic_areas)
                            ELSE [NULL] END) AS area
      FROM (""" + MART_SQL + """))
"""

DIMENSION_KEY_CHECKS_SQL = """
SELECT 'targets' AS table_name, 'unique' AS test, id, count(*) AS violations FROM targets
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'targets', 'not_null', NULL, count(*) FROM targets WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'diseases', 'unique', id, count(*) FROM diseases WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'diseases', 'not_null', NULL, count(*) FROM diseases WHERE id IS NULL HAVING count(*) > 0
"""
