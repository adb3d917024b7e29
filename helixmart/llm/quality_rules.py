"""Reject documents of poor quality: fixed rules, then robust outliers by language and source.

Every text is described by counts over its whole length.  Transformed, they make
one vector for each document.  For each language and source the minimum
covariance determinant method finds the centre and spread of the most
concentrated part of the vectors: it starts from medians, keeps the closest
three quarters, takes their mean and covariance, and repeats.  Documents too far
away by Mahalanobis distance are rejected.  All of it runs as DataFrame
expressions; hot sources are summed up before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixmart.llm.native import let
from helixmart.operators.joins import maybe_broadcast
from helixmart.session import cut_lineage

#: Texts with fewer words fail, and those with more than this percentage of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
WINDOW_WORDS = 5

#: Share of a group's vectors that its covariance is taken from, and how much larger the
#: covariance of five normal features is than that of their closest three quarters.
CORE_SHARE, CORE_TO_WHOLE = 0.75, 1.41
#: Rounds of keeping the closest vectors and estimating anew; the determinant never grows.
CONCENTRATION_STEPS = 3
#: Groups with fewer rows are judged by their language, and small languages by all documents.
MIN_GROUP_ROWS = 200
#: Largest Mahalanobis distance kept.
MAX_DISTANCE = 8.0

SPACES = " \t\n\x0b\f\r"


def features() -> dict[str, tuple[Column, float]]:
    """Each feature of a described text, and a floor for its standard deviation.

    Most texts have no symbols or repeated lines at all; without a floor the
    first one would be infinitely far from them.
    """
    words = F.greatest("n_words", F.lit(1))
    return {
        "log_words": (F.log1p("n_words"), 0.3),
        "log_word_length": (F.log1p(F.col("word_chars") / words), 0.12),
        "symbols": (F.sqrt(F.col("n_symbols") / words), 0.05),
        "dup_lines": (F.sqrt(F.col("n_dup_lines") / words), 0.1),
        "repeats": (F.sqrt(F.col("n_repeat_words") / words), 0.15),
    }


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda left, c: F.replace(left, F.lit(c), F.lit("")), characters, text)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that the array ``words`` holds twice or more."""
    def covered(places: Column) -> Column:
        # Sorted places of repeated windows; each covers five words, up to the next place.
        return F.aggregate(
            places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda sofar, at: F.struct((sofar["n"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("n"),
                                       at.alias("last")),
            lambda sofar: sofar["n"])

    def places(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        return let(F.array_sort(windows), lambda ordered: F.array_sort(F.filter(
            F.transform(ordered, lambda w, i: F.when(
                (F.get(ordered, i - 1)["hash"] == w["hash"]) | (F.get(ordered, i + 1)["hash"] == w["hash"]), w["at"])),
            lambda at: at.isNotNull())))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), lambda i: F.xxhash64(
        *(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        covered(places(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(counted).cast("long")


def describe_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with word counts added; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return docs.withColumns({
        "n_words": let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r"))),
        "word_chars": F.length(_without(text, SPACES)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_repeat_words": F.col("n_words.r"), "n_words": F.col("n_words.n")})


def fit_groups(described: DataFrame) -> DataFrame:
    """For each lang and source of ``described`` texts, the centre and spread to judge by.

    Returns lang, source, ``mean`` (an array) and ``root``: the rows of the lower
    triangular square root of the covariance.  Texts that fail the fixed rules
    don't count.  ``described`` must be materialized.
    """
    names, n = list(features()), len(features())
    rows = described.where(~base_failed()).select("lang", "source", *(f.alias(x) for x, (f, _) in features().items()))

    # Small groups are pooled: first by language, then all together.
    sizes = rows.groupBy("lang", "source").count()
    of_lang = F.sum("count").over(Window.partitionBy("lang"))
    pools = cut_lineage(sizes.withColumn("in_lang", of_lang).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.when(F.col("count") >= MIN_GROUP_ROWS, F.to_json(F.struct("lang", "source")))
        .when(F.col("in_lang") >= MIN_GROUP_ROWS, F.to_json(F.struct("lang"))).otherwise("all").alias("pool")))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    rows = cut_lineage(rows.join(maybe_broadcast(pools), same).select("pool", *names))

    quartiles = rows.groupBy("pool").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in names))
    spread = [((F.col(x)[2] - F.col(x)[0]) / 1.349) for x in names]
    model = _with_root(quartiles, [F.col(x)[1] for x in names],
                       [[F.pow(spread[i], 2) if i == j else F.lit(0.0) for j in range(n)] for i in range(n)])
    for _ in range(CONCENTRATION_STEPS):
        near = _with_distance(rows.join(maybe_broadcast(model), "pool"), names)
        core = near.groupBy("pool").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("edge"))
        sums = (near.join(maybe_broadcast(core), "pool").where("distance <= edge").groupBy("pool").agg(
            *(F.avg(x).alias(x) for x in names),
            *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1))))
        model = _with_root(sums, [F.col(x) for x in names],
                           [[F.col(f"c{i}{j}") * CORE_TO_WHOLE for j in range(i + 1)] for i in range(n)])
    return pools.join(model, "pool").select(F.col("of_lang").alias("lang"), F.col("of_source").alias("source"),
                                            "mean", "root")


def _with_root(pools: DataFrame, mean: list[Column], covariance: list[list[Column]]) -> DataFrame:
    """pool, mean and root from columns of ``pools``, by Cholesky's decomposition."""
    floors = [floor for _, floor in features().values()]
    made = pools.select("pool", F.array(*mean).alias("mean"), *(
        (c + (floors[i] ** 2 if i == j else 0.0)).alias(f"r{i}{j}")
        for i, row in enumerate(covariance) for j, c in enumerate(row[:i + 1])))
    for j in range(len(mean)):
        for i in range(j, len(mean)):
            left = F.col(f"r{i}{j}") - sum((F.col(f"r{i}{k}") * F.col(f"r{j}{k}") for k in range(j)), F.lit(0.0))
            made = made.withColumn(f"r{i}{j}", F.sqrt(left) if i == j else left / F.col(f"r{j}{j}"))
    root = F.array(*(F.array(*(F.col(f"r{i}{j}") for j in range(i + 1))) for i in range(len(mean))))
    return cut_lineage(made.select("pool", "mean", root.alias("root")))


def _with_distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add the Mahalanobis ``distance`` of the columns ``names`` from ``mean``, given ``root``."""
    for i, x in enumerate(names):
        known = sum((F.col("root")[i][k] * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z{i}", (F.col(x) - F.col("mean")[i] - known) / F.col("root")[i][i])
    z = [f"z{i}" for i in range(len(names))]
    return rows.withColumn("distance", F.sqrt(sum((F.col(c) * F.col(c) for c in z), F.lit(0.0)))).drop(*z)


def base_failed() -> Column:
    """Whether a described text fails the fixed rules."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(described: DataFrame, groups: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Add base_failed, distance and kept to ``described`` texts, by the ``groups`` that were fitted to them."""
    same = F.col("lang").eqNullSafe(F.col("fit_lang")) & F.col("source").eqNullSafe(F.col("fit_source"))
    groups = groups.select(F.col("lang").alias("fit_lang"), F.col("source").alias("fit_source"), "mean", "root")
    rows = described.withColumns({"base_failed": base_failed(), **{f"_{x}": f for x, (f, _) in features().items()}})
    judged = _with_distance(rows.join(maybe_broadcast(groups), same, "left"), [f"_{x}" for x in features()])
    # One comparison: a condition on base_failed alone would move below the join and count all words again there.
    away = F.greatest("distance", F.when(F.col("base_failed"), F.lit(float("inf"))).otherwise(0.0))
    return judged.withColumn("kept", away <= max_distance).select(
        *described.columns, "base_failed", "distance", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """Those of ``docs`` (lang, source, text and any others) that are kept, with the same columns."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "lang", "source", "text")
    described = describe_quality(own)
    groups = fit_groups(cut_lineage(described.drop("row", "text")))
    return judge(described, groups).where("kept").select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts of every document's text, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    described = cut_lineage(describe_quality(docs).drop("text"))
    return judge(described, fit_groups(described)).drop("lang", "source")
