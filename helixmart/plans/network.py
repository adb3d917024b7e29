"""Gene interaction network: degree, components, random-walk rank and link suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.operators.graph import connected_components, pagerank, undirected_edges
from helixmart.operators.meetings import new_pairs
from helixmart.session import cut_lineage


def interaction_edges(interactions: DataFrame) -> DataFrame:
    """Distinct gene pairs in both orientations (self-pairs and missing partners dropped)."""
    return undirected_edges(interactions, "targetA", "targetB")


def interaction_degree(interactions: DataFrame) -> DataFrame:
    """Distinct partners, reporting databases and interaction rows per gene."""
    genes = F.array_distinct(F.filter(F.array("targetA", "targetB"), lambda g: g.isNotNull()))
    mentions = interactions.select(
        "sourceDatabase", "targetA", "targetB", F.explode(genes).alias("target_id"))
    partner = F.when(F.col("target_id") == F.col("targetA"), F.col("targetB")).otherwise(F.col("targetA"))
    mentions = mentions.withColumn(
        "partner", F.when(partner.isNotNull() & (partner != F.col("target_id")), partner))
    return mentions.groupBy("target_id").agg(
        F.countDistinct("partner").alias("partners"),
        F.countDistinct("sourceDatabase").alias("databases"),
        F.count(F.lit(1)).alias("rows"))


def interaction_components(interactions: DataFrame) -> DataFrame:
    """Each gene with its component label (smallest gene id) and component size."""
    vertices = (interactions.select(F.col("targetA").alias("id"))
                .unionByName(interactions.select(F.col("targetB").alias("id")))
                .where(F.col("id").isNotNull()).distinct())
    labels = connected_components(vertices, interaction_edges(interactions))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("target_id"), F.col("label").alias("component"), "component_size")


def target_network_rank(interactions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Random-walk (PageRank) score of every gene in the interaction network."""
    return pagerank(interaction_edges(interactions), damping).select(F.col("id").alias("target_id"), "rank")


def interaction_partner_diseases(interactions: DataFrame, associations: DataFrame, min_partners: int = 2) -> DataFrame:
    """Diseases linked to at least ``min_partners`` partners of a gene but not to the gene itself.

    Associations are first reduced to one row per (gene, disease) with the best
    score.  Only lists of genes and diseases travel, so a gene with many partners
    and many diseases spreads over all tasks.
    """
    pair = [F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id")]
    links = (associations.select(*pair, F.col("overallScore").alias("score")).dropna()
             .groupBy(F.col("target_id").alias("via"), F.col("disease_id").alias("b")).agg(F.max("score").alias("score")))
    partners = interaction_edges(interactions).select(F.col("dst").alias("via"), F.col("src").alias("a"))
    own = associations.select(*pair).dropna().distinct().toDF("a", "b")
    return (new_pairs(cut_lineage(partners), cut_lineage(links), own, F.count("via").alias("partners"), F.max("score").alias("best_partner_score"))
            .where(F.col("partners") >= min_partners)
            .select(F.col("a").alias("target_id"), F.col("b").alias("disease_id"), "partners", "best_partner_score"))


# Equivalent SQL (DuckDB dialect, raw tables as views).

INTERACTION_DEGREE_SQL = """
WITH m AS (
  SELECT targetA AS g, CASE WHEN targetB IS NOT NULL AND targetB <> targetA THEN targetB END AS partner,
         sourceDatabase, 1 AS row_part FROM interactions WHERE targetA IS NOT NULL
  UNION ALL
  SELECT targetB, CASE WHEN targetA IS NOT NULL AND targetA <> targetB THEN targetA END, sourceDatabase, 1
  FROM interactions WHERE targetB IS NOT NULL AND (targetA IS NULL OR targetA <> targetB))
SELECT g AS target_id, count(DISTINCT partner) AS partners, count(DISTINCT sourceDatabase) AS databases,
       count(*) AS "rows"
FROM m GROUP BY g
"""

INTERACTION_PARTNER_DISEASES_SQL = """
WITH e AS (SELECT DISTINCT targetA AS t, targetB AS p FROM interactions
           WHERE targetA IS NOT NULL AND targetB IS NOT NULL AND targetA <> targetB
           UNION SELECT DISTINCT targetB, targetA FROM interactions
           WHERE targetA IS NOT NULL AND targetB IS NOT NULL AND targetA <> targetB),
l AS (SELECT struct_extract(target, 'id') AS p, struct_extract(disease, 'id') AS d, max(overallScore) AS s
      FROM associations WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL
        AND overallScore IS NOT NULL GROUP BY 1, 2)
SELECT e.t AS target_id, l.d AS disease_id, count(DISTINCT e.p) AS partners, max(l.s) AS best_partner_score
FROM e JOIN l ON e.p = l.p
WHERE NOT EXISTS (SELECT 1 FROM associations a WHERE struct_extract(a.target, 'id') = e.t
                    AND struct_extract(a.disease, 'id') = l.d)
GROUP BY 1, 2 HAVING count(DISTINCT e.p) >= 2
"""
