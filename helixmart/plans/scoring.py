"""Association scores from the evidence itself, directly and through the disease hierarchy.

A set of scores, sorted from high to low, is summed with weights 1, 1/4, 1/9 and
so on, and divided by the most that such a sum can reach.  Equal scores are
counted first, and a run of them takes the sum of its weights at once, so a pair
with a great share of all evidence sends counts, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixmart.operators.summary import PAIR
from helixmart.session import cut_lineage

#: The sum of 1/k^2 over all k: the bound of the weighted sum for scores up to 1.
WHOLE = math.pi ** 2 / 6
#: Sums of 1/k^2 for few terms; from there on the series below is exact to the last digit.
FEW_TERMS = [math.fsum(1 / k ** 2 for k in range(1, n + 1)) for n in range(32)]
#: Rows that one task multiplies and sums up, about.
TASK_ROWS = 1_000_000


def sum_of_weights(n: Column) -> Column:
    """1 + 1/4 + ... + 1/n^2 (0 for n = 0)."""
    x = n.cast("double")
    series = F.lit(WHOLE) - 1 / x + 1 / (2 * x ** 2) - 1 / (6 * x ** 3) + 1 / (30 * x ** 5) - 1 / (42 * x ** 7)
    return F.when(n < len(FEW_TERMS), F.get(F.array(*map(F.lit, FEW_TERMS)), n.cast("int"))).otherwise(series)


def rank_weighted(scores: DataFrame, keys: list[str]) -> DataFrame:
    """The weighted sum ``h`` of each group of ``scores`` (keys, score, n: how often it occurs), and its number ``n`` of scores."""
    higher = Window.partitionBy(*keys).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before")
    return (scores.withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0))).groupBy(*keys)
            .agg((F.sum(F.col("score") * (sum_of_weights(before + F.col("n")) - sum_of_weights(before))) / WHOLE).alias("h"), F.sum("n").alias("n")))


def combined(h: str) -> Column:
    """The weighted sum over the values ``h`` of a group's sources."""
    ranked = F.sort_array(F.collect_list(h), asc=False)  # as many as there are sources
    return F.aggregate(F.transform(ranked, lambda h, at: h / ((at + 1) * (at + 1))), F.lit(0.0), lambda a, b: a + b) / WHOLE


def scored_items(evidence: DataFrame) -> DataFrame:
    """Each evidence id once, with gene, disease, source, score and date, where the first two and the score are known."""
    return (evidence.where(F.col("targetId").isNotNull() & F.col("diseaseId").isNotNull() & F.col("score").isNotNull())
            .select("id", F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"),
                    F.col("sourceId").alias("source"), "score", "date").dropDuplicates(["id"]))


def reached_diseases(diseases: DataFrame) -> DataFrame:
    """Per disease id, the ids that its evidence counts for: the carried ancestors of all its rows."""
    return (diseases.where(F.col("id").isNotNull()).select(F.col("id").alias("disease_id"), F.explode("ancestors").alias("above"))
            .where(F.col("above").isNotNull() & (F.col("above") != F.col("disease_id"))).distinct()
            .groupBy("disease_id").agg(F.collect_list("above").alias("above")))


def dealt_out(rows: DataFrame, keys: list[str], copies: str, each: Column) -> DataFrame:
    """``rows`` with a ``part``, and those of the same ``keys`` and part in one task, where each can be copied for all elements of its list ``copies``.

    ``each`` is the number of rows that an element makes.  Keys that make very many are dealt out by element.
    """
    by_key = cut_lineage(rows.groupBy(*keys).agg(F.sum(each.cast("long") * F.size(copies)).alias("rows")))
    total = by_key.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    # Few by their definition: each has a task's worth of rows or more.
    large = by_key.where(F.col("rows") > TASK_ROWS).select(*keys, F.ceil(F.col("rows") / TASK_ROWS).alias("parts"))
    alone = F.transform(copies, lambda element: F.array(element))
    dealt = (rows.join(F.broadcast(large), keys, "left")
             .withColumn(copies, F.explode(F.when(F.col("parts").isNull(), F.array(copies)).otherwise(alone)))
             .withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(F.col(copies)[0]), F.col("parts")))))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_ROWS))
    return dealt.repartition(tasks, *keys, "part").drop("parts")


def by_reached_disease(counted: DataFrame, diseases: DataFrame) -> DataFrame:
    """``counted`` (pair, n and more) once for each disease it counts for, with ``direct``: n if it names that disease itself, else 0.

    A pair travels once with the list of its diseases and is only multiplied where it is summed up: all rows
    of a gene and disease have the same ``part`` and lie together.  Genes with many such rows are dealt out by disease.
    """
    pairs = counted.groupBy(*PAIR).agg(F.collect_list(F.struct(*[c for c in counted.columns if c not in PAIR])).alias("items"))
    reached = F.concat(F.array("disease_id"), F.coalesce("above", F.array().cast("array<string>")))
    pairs = cut_lineage(pairs.join(reached_diseases(diseases), "disease_id", "left").select(*PAIR, "items", reached.alias("reached")))
    return (dealt_out(pairs, ["target_id"], "reached", F.size("items"))
            .select("target_id", "part", F.col("disease_id").alias("named"), "items", F.explode("reached").alias("disease_id"))
            .select("target_id", "part", "named", "disease_id", F.inline("items"))
            .withColumn("direct", F.when(F.col("named") == F.col("disease_id"), F.col("n")).otherwise(0)).drop("named"))


def score_associations(evidence: DataFrame, diseases: DataFrame) -> DataFrame:
    """One row for each gene and disease that scored evidence reaches.

    ``direct_score`` rests on the evidence that names the disease (null without
    any), ``indirect_score`` also on that of its descendants.  Both combine the scores of each source first, then the sources.
    """
    items = scored_items(evidence)
    counted = items.groupBy(*PAIR, "source", "score").agg(F.count(F.lit(1)).alias("n"))
    keys = ["target_id", "part", "disease_id"]
    scores = (by_reached_disease(counted, diseases).groupBy(*keys, "source", "score")
              .agg(F.sum("n").alias("n"), F.sum("direct").alias("direct")))
    higher = Window.partitionBy(*keys, "source").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = scores.select("*", *(F.coalesce(F.sum(n).over(higher), F.lit(0)).alias(f"{n}_before") for n in ("n", "direct")))

    def weighted(n: str) -> Column:
        before = F.col(f"{n}_before")
        return F.sum(F.col("score") * (sum_of_weights(before + F.col(n)) - sum_of_weights(before))) / WHOLE

    by_source = ranked.groupBy(*keys, "source").agg(
        weighted("n").alias("h"), F.when(F.sum("direct") > 0, weighted("direct")).alias("direct_h"))
    indirect = F.least(combined("h"), F.lit(1.0))
    return (by_source.groupBy(*keys)
            # Sums of the same scores may differ in the last digit.
            .agg(F.when(F.count("direct_h") > 0, F.least(combined("direct_h"), indirect)).alias("direct_score"),
                 indirect.alias("indirect_score"), F.count(F.lit(1)).alias("sources")).drop("part"))


def association_score_history(evidence: DataFrame) -> DataFrame:
    """For each pair and year with new evidence: its score, evidence items and sources up to then.

    Undated evidence is left out.  Scores are counted by year, and each count is carried on to
    the pair's later years only in the task that sums them up.
    """
    counted = cut_lineage(scored_items(evidence).where(F.col("date").isNotNull())
                          .groupBy(*PAIR, "source", F.year("date").alias("since"), "score").agg(F.count(F.lit(1)).alias("n")))
    years = counted.groupBy(*PAIR).agg(F.collect_set("since").alias("years"))
    carried = cut_lineage(counted.join(years, list(PAIR)).select(
        *PAIR, "source", "score", "n", F.filter("years", lambda year: year >= F.col("since")).alias("years")))
    keys = [*PAIR, "source", "part", "year"]
    so_far = (dealt_out(carried, [*PAIR, "source"], "years", F.lit(1)).withColumn("year", F.explode("years"))
              .groupBy(*keys, "score").agg(F.sum("n").alias("n")))
    # More evidence never lowers a score; a sum in another order might, in its last digit.
    past = Window.partitionBy(*PAIR).orderBy("year")
    return (rank_weighted(so_far, keys).repartition(*PAIR).groupBy(*PAIR, "year")
            .agg(combined("h").alias("score"), F.sum("n").alias("evidence_items"), F.count(F.lit(1)).alias("sources"))
            .select(*PAIR, "year", F.least(F.max("score").over(past), F.lit(1.0)).alias("score"), "evidence_items", "sources"))
