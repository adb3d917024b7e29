"""Protein functions over-represented among the genes of a disease, with corrected p-values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixmart.session import cut_lineage


def upper_tail(overlap: int, drawn: int, marked: int, total: int) -> float:
    """Probability that ``drawn`` of ``total`` genes hold at least ``overlap`` of the ``marked`` ones.

    The first term comes from log factorials, each further one from its ratio to the one before.
    """
    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    first = max(overlap, drawn + marked - total)
    if first > overlap or overlap <= 0:  # fewer are impossible
        return 1.0
    log_first = log_choose(marked, first) + log_choose(total - marked, drawn - first) - log_choose(total, drawn)
    x = np.arange(first, min(drawn, marked), dtype=float)
    ratios = np.log(marked - x) + np.log(drawn - x) - np.log(x + 1) - np.log(total - marked - drawn + x + 1)
    return float(min(1.0, np.exp(log_first + np.concatenate([[0.0], np.cumsum(ratios)])).sum()))


def with_tails(counts: DataFrame, total: int) -> DataFrame:
    """Add ``p_value`` to distinct counts (overlap, drawn, marked)."""
    def tails(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("overlap", "drawn", "marked")), strict=True)
            yield batch.append_column("p_value", pa.array([upper_tail(*row, total) for row in rows], pa.float64()))

    return counts.select("overlap", "drawn", "marked").mapInArrow(tails, "overlap long, drawn long, marked long, p_value double")


def adjusted(values: DataFrame) -> DataFrame:
    """Benjamini-Hochberg: ``q_value`` for each distinct ``p_value`` of ``values`` (p_value, n: rows that have it).

    The values are sorted over all tasks.  Counts and minima cross from one
    partition to the next, one number each, so nothing passes through a single task.
    """
    parts = cut_lineage(values.repartitionByRange("p_value").withColumn("part", F.spark_partition_id()))
    up = Window.partitionBy("part").orderBy("p_value").rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.groupBy("part").agg(F.sum("n").alias("in_part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as partitions
    offsets = totals.select("part", F.coalesce(F.sum("in_part").over(earlier), F.lit(0)).alias("before"),
                            F.sum("in_part").over(Window.partitionBy()).alias("m"))
    rank = F.col("before") + F.sum("n").over(up)
    ratios = cut_lineage(parts.join(F.broadcast(offsets), "part")
                         .withColumn("ratio", F.col("p_value") * F.col("m") / rank).select("part", "p_value", "ratio"))
    later = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    minima = ratios.groupBy("part").agg(F.min("ratio").alias("least")).select("part", F.min("least").over(later).alias("later"))
    down = Window.partitionBy("part").orderBy(F.desc("p_value")).rowsBetween(Window.unboundedPreceding, 0)
    return (ratios.withColumn("least", F.min("ratio").over(down)).join(F.broadcast(minima), "part")
            .select("p_value", F.least("least", "later", F.lit(1.0)).alias("q_value")))


def disease_function_enrichment(associations: DataFrame, targets: DataFrame) -> DataFrame:
    """One row for each disease and function that have a gene in common.

    ``p_value`` is the chance that as many genes drawn at random from those with
    a known function share it at least as often; ``q_value`` corrects it for all rows.
    """
    functions = cut_lineage(targets.where(F.col("id").isNotNull())
                            .select(F.col("id").alias("gene"), F.explode("proteinAnnotations.functions").alias("function"))
                            .where(F.col("function").isNotNull()).distinct())
    universe = cut_lineage(functions.select("gene").distinct())
    total = universe.count()
    members = cut_lineage(associations.select(F.col("disease.id").alias("disease_id"), F.col("target.id").alias("gene"))
                          .dropna().distinct().join(universe, "gene", "left_semi"))
    overlaps = (members.join(functions, "gene").groupBy("disease_id", "function").agg(F.count(F.lit(1)).alias("overlap"))
                .join(members.groupBy("disease_id").agg(F.count(F.lit(1)).alias("disease_genes")), "disease_id")
                .join(functions.groupBy("function").agg(F.count(F.lit(1)).alias("function_genes")), "function"))
    # The two group sizes may trade places without changing the chance, and few counts are distinct.
    counts = [F.col("overlap"), F.least("disease_genes", "function_genes").alias("drawn"),
              F.greatest("disease_genes", "function_genes").alias("marked")]
    overlaps = cut_lineage(overlaps.select("disease_id", "function", "disease_genes", "function_genes", *counts))
    key = ["overlap", "drawn", "marked"]
    tails = cut_lineage(with_tails(overlaps.select(key).distinct(), total))
    tested = cut_lineage(overlaps.join(tails, key))
    corrected = adjusted(tested.groupBy("p_value").agg(F.count(F.lit(1)).alias("n")))
    return tested.join(corrected, "p_value").select("disease_id", "function", "overlap", "disease_genes", "function_genes",
                                                    "p_value", "q_value")
