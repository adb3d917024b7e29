"""Sketches, sampling and a learned score model over the release tables.

Approximate operators trade a stated error for bounded memory per group:
quantile and distinct-count sketches merge partial states map-side, so a hot
source or disease never gathers its raw rows in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.operators.meetings import blocks_needed, member_lists, together
from helixmart.session import cut_lineage

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


#: Median, 90th and 99th percentile, each asked a little low: the sketch answers with the next rank.
QUANTILES = {"p50": 0.4905, "p90": 0.8905, "p99": 0.9805}


def evidence_score_quantiles(evidence: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of evidence scores per data source.

    Each returned value is one of the source's scores, at a rank within 1% of the
    number of scores from the wanted one, wherever a whole rank lies that near.
    Partial sketches combine map-side, so a hot source never gathers its rows.
    """
    scored = evidence.where(F.col("datasourceId").isNotNull() & F.col("score").isNotNull())
    quantiles = F.percentile_approx("score", list(QUANTILES.values()), accuracy)
    return (scored.groupBy(F.col("datasourceId").alias("datasource"))
            .agg(quantiles.alias("q"), F.count(F.lit(1)).alias("n"))
            .select("datasource", *(F.col("q")[i].alias(name) for i, name in enumerate(QUANTILES)), "n"))


def approx_targets_per_disease(evidence: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct genes with evidence per disease, well within 5%, from mergeable sketches."""
    return (evidence.where(F.col("diseaseId").isNotNull())
            .groupBy(F.col("diseaseId").alias("disease_id"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("targetId", F.lit(log_buckets))), F.lit(0)).cast("double").alias("approx_targets")))


#: Copies of a row that are numbered at once.
NUMBERED_COPIES = 10_000


def evidence_stratified_sample(evidence: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row of a known source with probability ``fraction``; every source keeps at least one.

    Sources that drew no row contribute their row with the smallest draw, found
    with a partial ``min_by`` aggregation, so no source's rows are gathered.
    A row's draw comes from its id, its number among its copies and the seed, so copies
    are drawn independently and the same seed gives the same sample however the input is read.
    """
    cols = ["id", "datasource", "target_id", "disease_id", "score"]
    counted = (evidence.where(F.col("datasourceId").isNotNull())
               .groupBy("id", F.col("datasourceId").alias("datasource"), F.col("targetId").alias("target_id"),
                        F.col("diseaseId").alias("disease_id"), "score").agg(F.count(F.lit(1)).alias("n")))
    # Numbered in runs, so that no list grows with the number of copies.
    runs = counted.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(NUMBERED_COPIES).cast("long"))))
    copies = runs.withColumn("copy", F.explode(F.sequence("first", F.least(F.col("first") + NUMBERED_COPIES, "n") - 1)))
    draw = F.pmod(F.xxhash64("id", "copy", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    drawn = copies.select(*cols, draw.alias("u"))
    kept = drawn.where(F.col("u") < fraction).select(*cols)
    fallback = (drawn.groupBy("datasource")
                .agg(F.min_by(F.struct(*cols), F.col("u")).alias("r"), F.min("u").alias("u"))
                .where(F.col("u") >= fraction).select("r.*"))
    return kept.unionByName(fallback)


def similar_diseases_by_targets(associations: DataFrame, min_genes: int = 5, threshold: float = 0.5,
                                rows_per_band: int = 3, bands: int = 64) -> DataFrame:
    """Disease pairs whose gene sets have Jaccard similarity at least ``threshold``.

    MinHash signatures (``bands * rows_per_band`` hash functions, computed
    JVM-side with xxhash64) are banded; diseases sharing a band signature
    become candidates, and each candidate's similarity is then computed
    exactly.  With 64 bands of 3, a pair at similarity 0.6 is missed with
    probability (1 - 0.6^3)^64 < 2e-7; pairs below ``threshold`` are never
    returned.
    """
    k = rows_per_band * bands
    pairs = (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull())
             .select(F.col("disease.id").alias("disease_id"), F.col("target.id").alias("gene")).distinct())
    sets = (pairs.groupBy("disease_id").agg(F.collect_set("gene").alias("genes"))
            .where(F.size("genes") >= min_genes))
    eligible = pairs.join(sets.select("disease_id"), "disease_id", "left_semi")
    hashes = eligible.select("disease_id", F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.xxhash64(F.col("gene"), i))).alias("i", "h"))
    minhash = hashes.groupBy("disease_id", "i").agg(F.min("h").alias("h"))
    banded = (minhash.groupBy("disease_id", (F.col("i") / rows_per_band).cast("int").alias("band"))
              .agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "h")))).alias("sig")))
    a = banded.select(F.col("disease_id").alias("disease_a"), "band", "sig")
    b = banded.select(F.col("disease_id").alias("disease_b"), "band", "sig")
    candidates = (a.join(b, ["band", "sig"]).where(F.col("disease_a") < F.col("disease_b"))
                  .select("disease_a", "disease_b").distinct())
    sa = sets.select(F.col("disease_id").alias("disease_a"), F.col("genes").alias("ga"))
    sb = sets.select(F.col("disease_id").alias("disease_b"), F.col("genes").alias("gb"))
    inter = F.size(F.array_intersect("ga", "gb"))
    sim = inter / (F.size("ga") + F.size("gb") - inter)
    return (candidates.join(sa, "disease_a").join(sb, "disease_b")
            .select("disease_a", "disease_b", sim.alias("similarity"))
            .where(F.col("similarity") >= threshold))


def association_score_model(associations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per-source weights of a linear model of the overall score on per-source evidence.

    Features are each source's best evidence score for the pair (0 when the
    source has none); the target is the pair's best published overall score.
    Fitting runs distributed (Spark ML normal equations over a tree
    aggregate).  Returns one row per source with its weight, the number of
    pairs it has evidence for, and the model's intercept and R².
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    sources = [r[0] for r in evidence.where(F.col("datasourceId").isNotNull())
               .select("datasourceId").distinct().orderBy("datasourceId").collect()]
    per_source = (evidence.where(F.col("targetId").isNotNull() & F.col("diseaseId").isNotNull()
                                 & F.col("datasourceId").isNotNull())
                  .groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
                  .pivot("datasourceId", sources).agg(F.max("score")))
    target = (associations.where(F.col("target.id").isNotNull() & F.col("disease.id").isNotNull()
                                 & F.col("overallScore").isNotNull())
              .groupBy(F.col("target.id").alias("target_id"), F.col("disease.id").alias("disease_id"))
              .agg(F.max("overallScore").alias("label")))
    data = target.join(per_source, ["target_id", "disease_id"], "inner")
    features = [F.coalesce(F.col(f"`{s}`"), F.lit(0.0)).alias(f"f{i}") for i, s in enumerate(sources)]
    present = [F.sum(F.col(f"`{s}`").isNotNull().cast("long")).alias(f"p{i}") for i, s in enumerate(sources)]
    counts = data.agg(*present).first()
    assembled = VectorAssembler(inputCols=[f"f{i}" for i in range(len(sources))], outputCol="features") \
        .transform(data.select("label", *features))
    model = LinearRegression(solver="normal", regParam=0.0, standardization=False).fit(assembled)
    spark = associations.sparkSession
    rows = [(s, float(model.coefficients[i]), int(counts[f"p{i}"]), float(model.intercept),
             float(model.summary.r2)) for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, "datasource string, weight double, pairs bigint, intercept double, r2 double")


#: Pairs that are counted at once within a task.
COUNTED_PAIRS = 4_000_000


def _counted(lists, min_shared: int):
    """The pairs of genes that at least ``min_shared`` rows of ``lists`` (lefts, rights) have in common, as an Arrow table."""
    sides = [lists[name].combine_chunks() for name in ("lefts", "rights")]
    (n_left, n_right) = (pc.list_value_length(side).to_numpy() for side in sides)
    genes = pa.chunked_array([side.flatten() for side in sides]).combine_chunks().dictionary_encode()
    names, order = genes.dictionary, pc.sort_indices(genes.dictionary)
    place = np.empty(len(names), np.int64)
    place[order.to_numpy()] = np.arange(len(names))
    left, right = np.split(place[genes.indices.to_numpy()], [n_left.sum()])
    from_left, from_right = np.cumsum(n_left) - n_left, np.cumsum(n_right) - n_right
    pairs = n_left.astype(np.int64) * n_right
    same_block = lists["row"][0] == lists["column"][0]  # there each pair comes in both orders, and genes meet themselves
    found = []
    for at in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(np.cumsum(pairs) // COUNTED_PAIRS)) + 1):
        row = np.repeat(at, pairs[at])
        number = np.arange(len(row)) - np.repeat(np.cumsum(pairs[at]) - pairs[at], pairs[at])
        of_left, of_right = np.divmod(number, n_right[row])
        a, b = left[from_left[row] + of_left], right[from_right[row] + of_right]
        pair = (a * len(names) + b)[a < b] if same_block else np.minimum(a, b) * len(names) + np.maximum(a, b)
        found.append(np.unique(pair, return_counts=True))
    pair, of = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    shared = np.zeros(len(pair), np.int64)
    np.add.at(shared, of, np.concatenate([n for _, n in found]))
    pair, shared = pair[shared >= min_shared], shared[shared >= min_shared]
    names = names.take(order)
    return pa.table({"target_a": names.take(pa.array(pair // len(names))), "target_b": names.take(pa.array(pair % len(names))),
                     "shared_publications": shared})


def co_cited_gene_pairs(evidence: DataFrame, min_shared: int = 3, chunk: int = 2048) -> DataFrame:
    """Unordered gene pairs cited together by at least ``min_shared`` publications.

    Every publication counts in full.  Genes are dealt into blocks, and one task counts
    all pairs between two blocks, about ``chunk`` x ``chunk`` meetings.  Only lists of
    genes travel, and a publication citing many genes spreads over many tasks.
    """
    cites = cut_lineage(evidence.where(F.col("targetId").isNotNull())
                        .select(F.explode(F.array_distinct("literature")).alias("via"), F.col("targetId").alias("a"))
                        .where(F.col("via").isNotNull()).distinct())
    other = cites.withColumnRenamed("a", "b")
    blocks = blocks_needed(cites, other, chunk ** 2)
    lists = member_lists(cites, other, blocks).where(F.col("row") <= F.col("column")).select("row", "column", "lefts", "rights")
    return together(lists, blocks).groupBy("row", "column").applyInArrow(
        lambda lists: _counted(lists, min_shared), "target_a string, target_b string, shared_publications long")


# Equivalent SQL (DuckDB) for the exact co-citation count: all pairs per publication.
CO_CITED_GENE_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT pub, g FROM (
             SELECT targetId AS g, unnest(literature) AS pub FROM evidence WHERE targetId IS NOT NULL)
           WHERE pub IS NOT NULL)
SELECT a.g AS target_a, b.g AS target_b, count(*) AS shared_publications
FROM c a JOIN c b ON a.pub = b.pub AND a.g < b.g GROUP BY 1, 2 HAVING count(*) >= 3
"""
