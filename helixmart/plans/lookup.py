"""Name resolution: gene names to ids, disease text search and vocabulary maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixmart.operators.joins import maybe_broadcast

# Kinds of gene name, best first.
MATCH_KINDS = ("symbol", "synonym", "obsolete_symbol")


def normalize_name(c) -> F.Column:
    """Lower case without surrounding white space: the comparison key of a gene name."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def gene_name_dictionary(targets: DataFrame) -> DataFrame:
    """(key, target_id, kind, kind_rank) for every approved symbol, synonym and obsolete symbol."""
    t = targets.where(F.col("id").isNotNull())
    parts = [
        t.select(F.col("approvedSymbol").alias("name"), F.col("id").alias("target_id"),
                 F.lit(MATCH_KINDS[0]).alias("matched_on"), F.lit(0).alias("kind_rank")),
        t.select(F.explode("synonyms").alias("name"), F.col("id").alias("target_id"),
                 F.lit(MATCH_KINDS[1]).alias("matched_on"), F.lit(1).alias("kind_rank")),
        t.select(F.explode("obsoleteSymbols").alias("name"), F.col("id").alias("target_id"),
                 F.lit(MATCH_KINDS[2]).alias("matched_on"), F.lit(2).alias("kind_rank")),
    ]
    d = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("name").isNotNull())
    return d.select(normalize_name(F.col("name")).alias("key"), "target_id", "matched_on", "kind_rank").distinct()


def target_lookup(evidence: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source gene name with the gene ids it resolves to, by the best kind of match."""
    terms = (evidence.where(F.col("targetFromSourceId").isNotNull())
             .select(F.col("targetFromSourceId").alias("term")).distinct()
             .withColumn("key", normalize_name(F.col("term"))))
    hits = terms.join(maybe_broadcast(gene_name_dictionary(targets)), "key", "left")
    best = F.min("kind_rank").over(Window.partitionBy("term"))
    ranked = hits.withColumn("best", best)
    return (ranked.where(F.col("kind_rank").isNull() | (F.col("kind_rank") == F.col("best")))
            .select("term", "target_id", "matched_on").distinct())


def disease_text_search(diseases: DataFrame, term: str = "diabetes") -> DataFrame:
    """Diseases whose name or a synonym contains ``term``, ignoring letter case."""
    needle = F.lit(term.lower())
    in_name = F.coalesce(F.contains(F.lower("name"), needle), F.lit(False))
    in_synonym = F.coalesce(F.exists("synonyms", lambda s: F.contains(F.lower(s), needle)), F.lit(False))
    return (diseases.where(F.col("id").isNotNull() & (in_name | in_synonym))
            .select("id", "name", F.when(in_name, "name").otherwise("synonym").alias("matched_in")))


def disease_xref_map(diseases: DataFrame) -> DataFrame:
    """Distinct (disease_id, xref_source, xref_id) from cross-references split at the first colon."""
    x = (diseases.where(F.col("id").isNotNull())
         .select(F.col("id").alias("disease_id"), F.explode("dbXRefs").alias("x"))
         .where(F.col("x").isNotNull()))
    colon = F.instr("x", ":")
    return x.select(
        "disease_id",
        F.when(colon > 0, F.substring_index("x", ":", 1)).alias("xref_source"),
        F.when(colon > 0, F.expr("substring(x, instr(x, ':') + 1)")).otherwise(F.col("x")).alias("xref_id"),
    ).distinct()


def obsolete_symbol_map(targets: DataFrame) -> DataFrame:
    """Each retired symbol with the genes listing it, flagged ambiguous and reused."""
    t = targets.where(F.col("id").isNotNull())
    listed = (t.select(F.explode("obsoleteSymbols").alias("obsolete_symbol"), "id")
              .where(F.col("obsolete_symbol").isNotNull())
              .groupBy("obsolete_symbol").agg(F.array_sort(F.collect_set("id")).alias("target_ids")))
    approved = (t.where(F.col("approvedSymbol").isNotNull())
                .select(F.col("approvedSymbol").alias("obsolete_symbol")).distinct()
                .withColumn("reused", F.lit(True)))
    return listed.join(maybe_broadcast(approved), "obsolete_symbol", "left").select(
        "obsolete_symbol", "target_ids", (F.size("target_ids") > 1).alias("ambiguous"),
        F.coalesce("reused", F.lit(False)).alias("reused"))


# Equivalent SQL (DuckDB dialect, raw tables as views).

TARGET_LOOKUP_SQL = """
WITH terms AS (SELECT DISTINCT targetFromSourceId AS term,
                      lower(regexp_replace(targetFromSourceId, '^\\s+|\\s+$', '', 'g')) AS k
               FROM evidence WHERE targetFromSourceId IS NOT NULL),
dict AS (
  SELECT lower(regexp_replace(approvedSymbol, '^\\s+|\\s+$', '', 'g')) AS k, id, 'symbol' AS kind, 0 AS r
  FROM targets WHERE id IS NOT NULL AND approvedSymbol IS NOT NULL
  UNION ALL
  SELECT lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')), id, 'synonym', 1
  FROM (SELECT id, unnest(synonyms) AS s FROM targets WHERE id IS NOT NULL) WHERE s IS NOT NULL
  UNION ALL
  SELECT lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g')), id, 'obsolete_symbol', 2
  FROM (SELECT id, unnest(obsoleteSymbols) AS s FROM targets WHERE id IS NOT NULL) WHERE s IS NOT NULL),
hits AS (SELECT terms.term, dict.id, dict.kind, dict.r FROM terms LEFT JOIN dict ON terms.k = dict.k),
best AS (SELECT term, min(r) AS r FROM hits GROUP BY term)
SELECT DISTINCT hits.term, hits.id AS target_id, hits.kind AS matched_on
FROM hits JOIN best ON hits.term = best.term
WHERE hits.r IS NULL OR hits.r = best.r
"""

DISEASE_TEXT_SEARCH_SQL = """
SELECT id, name, CASE WHEN coalesce(contains(lower(name), 'diabetes'), false) THEN 'name' ELSE 'synonym' END
       AS matched_in
FROM diseases
WHERE id IS NOT NULL AND (coalesce(contains(lower(name), 'diabetes'), false)
      OR len(list_filter(synonyms, lambda s: contains(lower(s), 'diabetes'))) > 0)
"""

DISEASE_XREF_MAP_SQL = """
SELECT DISTINCT disease_id,
       CASE WHEN instr(x, ':') > 0 THEN substr(x, 1, instr(x, ':') - 1) END AS xref_source,
       CASE WHEN instr(x, ':') > 0 THEN substr(x, instr(x, ':') + 1) ELSE x END AS xref_id
FROM (SELECT id AS disease_id, unnest(dbXRefs) AS x FROM diseases WHERE id IS NOT NULL) WHERE x IS NOT NULL
"""

OBSOLETE_SYMBOL_MAP_SQL = """
WITH l AS (SELECT s, id FROM (SELECT id, unnest(obsoleteSymbols) AS s FROM targets WHERE id IS NOT NULL)
           WHERE s IS NOT NULL)
SELECT s AS obsolete_symbol, list_sort(list(DISTINCT id)) AS target_ids, count(DISTINCT id) > 1 AS ambiguous,
       s IN (SELECT approvedSymbol FROM targets WHERE id IS NOT NULL AND approvedSymbol IS NOT NULL) AS reused
FROM l GROUP BY s
"""
