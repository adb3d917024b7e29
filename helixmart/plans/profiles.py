"""Profiles and per-key summaries of the raw release tables.

All functions take raw release DataFrames (source field names) and return one
aggregated DataFrame.  Every aggregation is a single shuffle on its key with
map-side partial aggregation, so a hot gene, disease or source sends partial
rows rather than its raw rows; distinct counts are pre-aggregated on
(key, value) by Catalyst's distinct-aggregate rewrite.  Where two tables meet,
each is reduced to one row per join key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.operators.joins import join_dimension

# The six association data types, as delivered in scoresByDatatype.
DATATYPES = ("animal_model", "affected_pathway", "genetic_association", "known_drug",
             "literature", "somatic_mutation")


def _both_ids() -> F.Column:
    return F.col("targetId").isNotNull() & F.col("diseaseId").isNotNull()


def datasource_profile(evidence: DataFrame) -> DataFrame:
    """Volume, coverage and score statistics per evidence data source."""
    return evidence.groupBy(F.col("datasourceId").alias("datasource")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("targetId", "diseaseId").alias("distinct_pairs"),
        F.countDistinct("targetId").alias("distinct_targets"),
        F.countDistinct("diseaseId").alias("distinct_diseases"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("score").alias("avg_score"))


def datatype_profile(evidence: DataFrame) -> DataFrame:
    """Rows, share of all rows, contributing sources and mean score per data type."""
    per_type = evidence.groupBy(F.col("datatypeId").alias("datatype")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("datasourceId").alias("sources"),
        F.avg("score").alias("avg_score"))
    # The total is one row; it meets the handful of per-type rows in a broadcast join.
    total = evidence.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return (per_type.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("datatype", "rows", (F.col("rows") / F.col("total")).alias("share"), "sources", "avg_score"))


def disease_association_counts(associations: DataFrame) -> DataFrame:
    """Association rows, distinct genes and score summary per disease."""
    return (associations.where(F.col("disease.id").isNotNull())
            .groupBy(F.col("disease.id").alias("disease_id")).agg(
                F.count(F.lit(1)).alias("association_rows"),
                F.countDistinct(F.col("target.id")).alias("distinct_targets"),
                F.max("overallScore").alias("max_score"),
                F.avg("overallScore").alias("avg_score"),
                F.count_if(F.col("overallScore") > 0.7).alias("strong")))


def target_association_counts(associations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Associations, distinct diseases, evidence rows and best score per gene."""
    a = (associations.where(F.col("target.id").isNotNull())
         .groupBy(F.col("target.id").alias("target_id")).agg(
             F.count(F.lit(1)).alias("association_rows"),
             F.countDistinct(F.col("disease.id")).alias("distinct_diseases"),
             F.max("overallScore").alias("max_score")))
    e = (evidence.where(F.col("targetId").isNotNull())
         .groupBy(F.col("targetId").alias("target_id")).agg(F.count(F.lit(1)).alias("evidence_rows")))
    return a.join(e, "target_id", "full").select(
        "target_id",
        F.coalesce("association_rows", F.lit(0)).cast("bigint").alias("association_rows"),
        F.coalesce("distinct_diseases", F.lit(0)).cast("bigint").alias("distinct_diseases"),
        F.coalesce("evidence_rows", F.lit(0)).cast("bigint").alias("evidence_rows"),
        "max_score")


def therapeutic_area_summary(associations: DataFrame, diseases: DataFrame) -> DataFrame:
    """Volume, genes, mean and strong scores of the associations of each therapeutic area."""
    areas = (diseases.where(F.col("id").isNotNull())
             .select(F.col("id").alias("disease_id"), F.explode("therapeuticAreas").alias("therapeutic_area"))
             .where(F.col("therapeutic_area").isNotNull()).distinct())
    # Reduce associations to one row per (disease, gene) before the fan-out to areas.
    per_pair = (associations.where(F.col("disease.id").isNotNull())
                .groupBy(F.col("disease.id").alias("disease_id"), F.col("target.id").alias("target_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("overallScore").alias("score_sum"),
                     F.count("overallScore").alias("score_n"),
                     F.count_if(F.col("overallScore") > 0.7).alias("strong")))
    by_area = join_dimension(per_pair, areas, "disease_id", "inner").groupBy("therapeutic_area").agg(
        F.sum("n").alias("associations"),
        F.countDistinct("target_id").alias("distinct_targets"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("avg_score"),
        F.sum("strong").alias("strong"))
    names = (diseases.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("therapeutic_area"))
             .agg(F.min("name").alias("area_name")))
    return join_dimension(by_area, names, "therapeutic_area").select(
        "therapeutic_area", "area_name", F.col("associations").cast("bigint"),
        "distinct_targets", "avg_score", F.col("strong").cast("bigint"))


def association_score_histogram(associations: DataFrame) -> DataFrame:
    """Rows per tenth of the overall score (exact decimal bins) plus one row of NULL scores."""
    exact = F.col("overallScore").cast("decimal(38,18)")
    k = F.when(exact == 1, F.lit(9)).otherwise(F.floor(exact * 10).cast("int"))
    binned = associations.select(
        F.when(F.col("overallScore").isNull(), F.lit(None).cast("int")).otherwise(k).alias("k"),
        F.col("overallScore").isNull().alias("missing"))
    return (binned.where(F.col("missing") | F.col("k").between(0, 9))
            .groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
            .select((F.col("k").cast("double") / 10).alias("bin_start"), "rows"))


def evidence_by_year(evidence: DataFrame) -> DataFrame:
    """Evidence rows and distinct pairs per data source and publication year."""
    return evidence.groupBy(F.col("datasourceId").alias("datasource"), F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("targetId", "diseaseId").alias("distinct_pairs"))


def evidence_per_pair_distribution(evidence: DataFrame) -> DataFrame:
    """How many pairs have exactly c evidence rows, for every c that occurs."""
    per_pair = evidence.groupBy("targetId", "diseaseId").agg(F.count(F.lit(1)).alias("evidence_count"))
    return per_pair.groupBy("evidence_count").agg(F.count(F.lit(1)).alias("pairs"))


def chromosome_association_density(targets: DataFrame, associations: DataFrame) -> DataFrame:
    """Genes, association rows and mean score per chromosome of the gene location."""
    located = (targets.where(F.col("id").isNotNull() & F.col("genomicLocation.chromosome").isNotNull())
               .select(F.col("id").alias("target_id"),
                       F.col("genomicLocation.chromosome").alias("chromosome")).distinct())
    per_gene = (associations.where(F.col("target.id").isNotNull())
                .groupBy(F.col("target.id").alias("target_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("overallScore").alias("s"),
                     F.count("overallScore").alias("c")))
    joined = located.join(per_gene, "target_id", "left")
    return joined.groupBy("chromosome").agg(
        F.countDistinct("target_id").alias("genes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("associations"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_score"))


def pair_evidence_timeline(evidence: DataFrame) -> DataFrame:
    """First and latest publication date of each pair's evidence, and whether it is recent."""
    return (evidence.where(_both_ids() & F.col("date").isNotNull())
            .groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("dated_rows"))
            .withColumn("recent", F.col("first_date") >= F.lit("2024-01-01").cast("date")))


def drug_target_indications(evidence: DataFrame) -> DataFrame:
    """Drug, gene and disease triples with the highest clinical phase and evidence items."""
    return (evidence.where(F.col("drugId").isNotNull() & _both_ids())
            .groupBy(F.col("drugId").alias("drug_id"), F.col("targetId").alias("target_id"),
                     F.col("diseaseId").alias("disease_id"))
            .agg(F.max("clinicalPhase").alias("max_phase"), F.countDistinct("id").alias("evidence_items")))


def genetic_best_signal(evidence: DataFrame) -> DataFrame:
    """Per pair with genetic evidence: smallest source p-value, its variant and variant count."""
    rows = evidence.where((F.col("datatypeId") == "genetic_association") & _both_ids()
                          & F.col("resourceScore").isNotNull())
    # Smallest value first; among equal values a present variant id before a NULL one, then the smallest.
    best = F.min(F.struct(F.col("resourceScore").alias("v"), F.col("variantId").isNull().alias("no_variant"),
                          F.col("variantId").alias("variant")))
    return (rows.groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
            .agg(best.alias("best"), F.countDistinct("variantId").alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .select("target_id", "disease_id", F.col("best.v").alias("best_value"),
                    F.col("best.variant").alias("best_variant"), "variants", "rows"))


def datasource_scores_long(associations: DataFrame) -> DataFrame:
    """One row per element of each association's per-source score list."""
    return associations.select(
        F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
        F.inline("datasourceScores")).select(
        "target_id", "disease_id", F.col("id").alias("datasource"), "score")


def datatype_score_pivot(associations: DataFrame, datatypes=DATATYPES) -> DataFrame:
    """Each association's per-datatype scores as one column per data type (row-local, no shuffle)."""
    def best(name):
        matches = F.filter("scoresByDatatype", lambda e: e["id"] == F.lit(name))
        return F.array_max(F.transform(matches, lambda e: e["score"])).alias(name)
    return associations.select(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
                               *[best(t) for t in datatypes])


def source_agreement(evidence: DataFrame, associations: DataFrame) -> DataFrame:
    """Per pair in both tables: sources in both, only in evidence, only in the association scores."""
    ev = (evidence.where(_both_ids())
          .groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
          .agg(F.collect_set("datasourceId").alias("ev")))
    assoc = (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull())
             .select(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"),
                     F.explode_outer(F.col("datasourceScores.id")).alias("source"))
             .groupBy("target_id", "disease_id").agg(F.collect_set("source").alias("assoc")))
    both = ev.join(assoc, ["target_id", "disease_id"], "inner")
    return both.select(
        "target_id", "disease_id",
        F.size(F.array_intersect("ev", "assoc")).cast("bigint").alias("both"),
        F.array_sort(F.array_except("ev", "assoc")).alias("only_evidence"),
        F.array_sort(F.array_except("assoc", "ev")).alias("only_association"))


def literature_citation_counts(evidence: DataFrame) -> DataFrame:
    """Evidence items, genes and diseases resting on each cited publication.

    Copies of an evidence item share its id, so distinct ids count items once
    without a separate deduplication shuffle.
    """
    cited = evidence.select("id", "targetId", "diseaseId",
                            F.explode(F.array_distinct("literature")).alias("publication"))
    return (cited.where(F.col("publication").isNotNull()).groupBy("publication").agg(
        F.countDistinct("id").alias("evidence_items"),
        F.countDistinct("targetId").alias("distinct_targets"),
        F.countDistinct("diseaseId").alias("distinct_diseases")))


# Equivalent SQL (DuckDB dialect, raw tables as views) stating what each profile returns.

DATASOURCE_PROFILE_SQL = """
SELECT datasourceId AS datasource, count(*) AS "rows",
       count(DISTINCT [targetId, diseaseId]) FILTER (WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL)
           AS distinct_pairs,
       count(DISTINCT targetId) AS distinct_targets, count(DISTINCT diseaseId) AS distinct_diseases,
       count(*) FILTER (WHERE score IS NULL) AS null_scores,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS avg_score
FROM evidence GROUP BY datasourceId
"""

DATATYPE_PROFILE_SQL = """
SELECT datatypeId AS datatype, count(*) AS "rows",
       count(*) / (SELECT count(*) FROM evidence) AS share,
       count(DISTINCT datasourceId) AS sources, avg(score) AS avg_score
FROM evidence GROUP BY datatypeId
"""

DISEASE_ASSOCIATION_COUNTS_SQL = """
SELECT struct_extract(disease, 'id') AS disease_id, count(*) AS association_rows,
       count(DISTINCT struct_extract(target, 'id')) AS distinct_targets,
       max(overallScore) AS max_score, avg(overallScore) AS avg_score,
       count(*) FILTER (WHERE overallScore > 0.7) AS strong
FROM associations WHERE struct_extract(disease, 'id') IS NOT NULL GROUP BY 1
"""

TARGET_ASSOCIATION_COUNTS_SQL = """
WITH a AS (
  SELECT struct_extract(target, 'id') AS target_id, count(*) AS association_rows,
         count(DISTINCT struct_extract(disease, 'id')) AS distinct_diseases, max(overallScore) AS max_score
  FROM associations WHERE struct_extract(target, 'id') IS NOT NULL GROUP BY 1),
e AS (SELECT targetId AS target_id, count(*) AS evidence_rows FROM evidence WHERE targetId IS NOT NULL GROUP BY 1)
SELECT coalesce(a.target_id, e.target_id) AS target_id, coalesce(association_rows, 0) AS association_rows,
       coalesce(distinct_diseases, 0) AS distinct_diseases, coalesce(evidence_rows, 0) AS evidence_rows, max_score
FROM a FULL OUTER JOIN e ON a.target_id = e.target_id
"""

THERAPEUTIC_AREA_SUMMARY_SQL = """
WITH areas AS (
  SELECT DISTINCT disease_id, area FROM (
    SELECT id AS disease_id, unnest(therapeuticAreas) AS area FROM diseases WHERE id IS NOT NULL)
  WHERE area IS NOT NULL),
a AS (SELECT struct_extract(disease, 'id') AS disease_id, struct_extract(target, 'id') AS target_id, overallScore
      FROM associations),
names AS (SELECT id, min(name) AS area_name FROM diseases WHERE id IS NOT NULL GROUP BY id)
SELECT areas.area AS therapeutic_area, names.area_name, count(*) AS associations,
       count(DISTINCT a.target_id) AS distinct_targets, avg(overallScore) AS avg_score,
       count(*) FILTER (WHERE overallScore > 0.7) AS strong
FROM a JOIN areas ON a.disease_id = areas.disease_id LEFT JOIN names ON names.id = areas.area
GROUP BY areas.area, names.area_name
"""

ASSOCIATION_SCORE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN overallScore IS NULL THEN NULL WHEN overallScore = 1 THEN 0.9
                 ELSE floor(CAST(overallScore AS DECIMAL(18, 6)) * 10) / 10 END AS DOUBLE) AS bin_start,
       count(*) AS "rows"
FROM associations WHERE overallScore IS NULL OR (overallScore >= 0 AND overallScore <= 1) GROUP BY 1
"""

EVIDENCE_BY_YEAR_SQL = """
SELECT datasourceId AS datasource, CAST(year("date") AS INTEGER) AS year, count(*) AS "rows",
       count(DISTINCT [targetId, diseaseId]) FILTER (WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL)
           AS distinct_pairs
FROM evidence GROUP BY 1, 2
"""

EVIDENCE_PER_PAIR_DISTRIBUTION_SQL = """
SELECT evidence_count, count(*) AS pairs
FROM (SELECT targetId, diseaseId, count(*) AS evidence_count FROM evidence GROUP BY 1, 2) GROUP BY 1
"""

CHROMOSOME_ASSOCIATION_DENSITY_SQL = """
WITH g AS (
  SELECT DISTINCT id, struct_extract(genomicLocation, 'chromosome') AS chromosome FROM targets
  WHERE id IS NOT NULL AND struct_extract(genomicLocation, 'chromosome') IS NOT NULL)
SELECT g.chromosome, count(DISTINCT g.id) AS genes, count(a.tid) AS associations, avg(a.overallScore) AS avg_score
FROM g LEFT JOIN (SELECT struct_extract(target, 'id') AS tid, overallScore FROM associations) a ON a.tid = g.id
GROUP BY g.chromosome
"""

PAIR_EVIDENCE_TIMELINE_SQL = """
SELECT targetId AS target_id, diseaseId AS disease_id, min("date") AS first_date, max("date") AS last_date,
       count(*) AS dated_rows, min("date") >= DATE '2024-01-01' AS recent
FROM evidence WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2
"""

DRUG_TARGET_INDICATIONS_SQL = """
SELECT drugId AS drug_id, targetId AS target_id, diseaseId AS disease_id, max(clinicalPhase) AS max_phase,
       count(DISTINCT id) AS evidence_items
FROM evidence WHERE drugId IS NOT NULL AND targetId IS NOT NULL AND diseaseId IS NOT NULL GROUP BY 1, 2, 3
"""

GENETIC_BEST_SIGNAL_SQL = """
WITH r AS (
  SELECT * FROM evidence WHERE datatypeId = 'genetic_association' AND targetId IS NOT NULL
    AND diseaseId IS NOT NULL AND resourceScore IS NOT NULL),
b AS (SELECT targetId, diseaseId, min(resourceScore) AS best_value, count(DISTINCT variantId) AS variants,
             count(*) AS "rows" FROM r GROUP BY 1, 2)
SELECT b.targetId AS target_id, b.diseaseId AS disease_id, b.best_value,
       (SELECT min(variantId) FROM r WHERE r.targetId = b.targetId AND r.diseaseId = b.diseaseId
          AND r.resourceScore = b.best_value) AS best_variant,
       b.variants, b."rows"
FROM b
"""

DATASOURCE_SCORES_LONG_SQL = """
SELECT struct_extract(target, 'id') AS target_id, struct_extract(disease, 'id') AS disease_id,
       struct_extract(e, 'id') AS datasource, struct_extract(e, 'score') AS score
FROM (SELECT target, disease, unnest(datasourceScores) AS e FROM associations)
"""

DATATYPE_SCORE_PIVOT_SQL = (
    "SELECT struct_extract(target, 'id') AS target_id, struct_extract(disease, 'id') AS disease_id, "
    + ", ".join(f"list_max(list_transform(list_filter(scoresByDatatype, lambda x: x.id = '{t}'), lambda x: x.score)) AS {t}"
                for t in DATATYPES)
    + " FROM associations")

LITERATURE_CITATION_COUNTS_SQL = """
SELECT pub AS publication, count(DISTINCT id) AS evidence_items, count(DISTINCT targetId) AS distinct_targets,
       count(DISTINCT diseaseId) AS distinct_diseases
FROM (SELECT id, targetId, diseaseId, unnest(literature) AS pub FROM evidence) WHERE pub IS NOT NULL GROUP BY pub
"""

SOURCE_AGREEMENT_SQL = """
WITH ev AS (SELECT DISTINCT targetId AS t, diseaseId AS d, datasourceId AS s FROM evidence
            WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL),
asx AS (SELECT DISTINCT struct_extract(target, 'id') AS t, struct_extract(disease, 'id') AS d,
               struct_extract(e, 'id') AS s
        FROM (SELECT target, disease, unnest(datasourceScores) AS e FROM associations)),
asp AS (SELECT DISTINCT struct_extract(target, 'id') AS t, struct_extract(disease, 'id') AS d FROM associations
        WHERE struct_extract(target, 'id') IS NOT NULL AND struct_extract(disease, 'id') IS NOT NULL),
pairs AS (SELECT t, d FROM (SELECT DISTINCT t, d FROM ev) INTERSECT SELECT t, d FROM asp),
es AS (SELECT t, d, s FROM ev WHERE s IS NOT NULL),
xs AS (SELECT t, d, s FROM asx WHERE s IS NOT NULL)
SELECT p.t AS target_id, p.d AS disease_id,
  (SELECT count(*) FROM (SELECT s FROM es WHERE es.t = p.t AND es.d = p.d
                         INTERSECT SELECT s FROM xs WHERE xs.t = p.t AND xs.d = p.d)) AS "both",
  coalesce((SELECT list_sort(list(s)) FROM (SELECT s FROM es WHERE es.t = p.t AND es.d = p.d
                                             EXCEPT SELECT s FROM xs WHERE xs.t = p.t AND xs.d = p.d)), [])
      AS only_evidence,
  coalesce((SELECT list_sort(list(s)) FROM (SELECT s FROM xs WHERE xs.t = p.t AND xs.d = p.d
                                             EXCEPT SELECT s FROM es WHERE es.t = p.t AND es.d = p.d)), [])
      AS only_association
FROM pairs p
"""
