"""Variants and their nearest genes: a nearest-interval join over whole chromosomes.

Genes that cover a variant are found through nested bins: each gene lies in the
smallest bin that holds it whole, and a variant looks into the one bin of each
size.  For all other variants the nearest gene end before and gene start behind
are carried along the sorted chromosome, range by range, so that neither a
chromosome nor a dense region goes to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixmart.session import cut_lineage

#: Sizes of the nested bins, as powers of two.
BIN_BITS = range(17, 64, 3)
#: Length of a range along which the nearest gene is carried within one task.
RANGE_BITS = 20


def _covering(points: DataFrame, genes: DataFrame) -> DataFrame:
    """The genes around each of ``points`` (chromosome, position and perhaps more): with their id."""
    bits = F.lit(BIN_BITS[-1])
    for size in reversed(BIN_BITS):
        bits = F.when(F.shiftright("start", size) == F.shiftright("end", size), F.lit(size)).otherwise(bits)
    binned = cut_lineage(genes.withColumn("bits", bits))
    sizes = sorted(row.bits for row in binned.select("bits").distinct().collect())  # at most one for each size
    binned = binned.withColumn("bin", _shifted("start", sizes))
    looks = points.withColumn("bits", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>"))).withColumn("bin", _shifted("position", sizes))
    return (looks.join(binned, ["chromosome", "bits", "bin"]).where(F.col("position").between(F.col("start"), F.col("end")))
            .select(*points.columns, "target_id"))


def _shifted(column: str, sizes: list[int]) -> Column:
    value = F.lit(0).cast("long")
    for size in sizes:
        value = F.when(F.col("bits") == size, F.shiftright(column, size)).otherwise(value)
    return value


def _last_before(points: DataFrame, marks: DataFrame) -> DataFrame:
    """For each of ``points`` (chromosome, at) the greatest ``mark`` of ``marks`` (chromosome, at, mark) that lie up to it, or null."""
    both = points.withColumn("mark", F.lit(None).cast("long")).withColumn("asked", F.lit(True)).unionByName(marks.withColumn("asked", F.lit(False)))
    both = both.withColumn("range", F.shiftright("at", RANGE_BITS))
    inside = Window.partitionBy("chromosome", "range").orderBy("at")  # equal positions see each other
    earlier = Window.partitionBy("chromosome").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range that holds anything crosses the borders.
    carried = both.groupBy("chromosome", "range").agg(F.max("mark").alias("last")).select(
        "chromosome", "range", F.max("last").over(earlier).alias("carried"))
    return (both.withColumn("own", F.max("mark").over(inside)).where("asked")
            .join(carried, ["chromosome", "range"]).select("chromosome", "at", F.greatest("own", "carried").alias("mark")))


def _merged(genes: DataFrame) -> DataFrame:
    """``genes`` with overlapping places of the same gene as one, so that it is around a position once at most."""
    places = Window.partitionBy("chromosome", "target_id").orderBy("start", "end")
    reached = F.max("end").over(places.rowsBetween(Window.unboundedPreceding, -1))
    apart = genes.withColumn("apart", F.when(reached >= F.col("start"), 0).otherwise(1))
    return (apart.withColumn("place", F.sum("apart").over(places.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("chromosome", "target_id", "place").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("place"))


def nearest_genes(points: DataFrame, genes: DataFrame) -> DataFrame:
    """All genes at the smallest distance from each of ``points`` (chromosome, position and perhaps more), with ``distance``.

    ``genes`` has target_id, chromosome, start and end.  A gene around the
    point has distance 0.  Points on a chromosome without genes get no row.
    Where many genes overlap, their rows are by far the most, so they leave the join as they are.
    """
    points, genes = cut_lineage(points), cut_lineage(_merged(genes))
    at = points.select("chromosome", "position").distinct()
    # Of the genes that start up to a point, the last end tells whether one is around it.
    before = _last_before(at.select("chromosome", F.col("position").alias("at")),
                          genes.select("chromosome", F.col("start").alias("at"), F.col("end").alias("mark")))
    behind = _last_before(at.select("chromosome", (-F.col("position")).alias("at")),
                          genes.select("chromosome", (-F.col("start")).alias("at"), (-F.col("start")).alias("mark")))
    sides = (before.select("chromosome", F.col("at").alias("position"), F.col("mark").alias("end"))
             .join(behind.select("chromosome", (-F.col("at")).alias("position"), (-F.col("mark")).alias("start")), ["chromosome", "position"])
             .where(F.col("end").isNull() | (F.col("end") < F.col("position")))
             .withColumn("distance", F.least(F.col("position") - F.col("end"), F.col("start") - F.col("position"))))
    sides = cut_lineage(points.join(sides, ["chromosome", "position"]))
    ending = sides.where(F.col("position") - F.col("end") == F.col("distance")).join(
        genes.select("chromosome", "end", "target_id"), ["chromosome", "end"])
    starting = sides.where(F.col("start") - F.col("position") == F.col("distance")).join(
        genes.select("chromosome", "start", "target_id"), ["chromosome", "start"])
    columns = [*points.columns, "target_id", "distance"]
    beside = ending.select(columns).unionByName(starting.select(columns)).distinct()
    return _covering(points, genes).withColumn("distance", F.lit(0).cast("long")).select(columns).unionByName(beside)


def variant_nearest_genes(evidence: DataFrame, targets: DataFrame) -> DataFrame:
    """Each variant of the evidence with its nearest genes, and whether the evidence names them.

    A variant id reads chromosome_position_reference_alternate; others are left out, as are positions beyond 64 bits.
    """
    named = (evidence.where(F.col("variantId").isNotNull()).groupBy(F.col("variantId").alias("variant_id"))
             .agg(F.collect_set("targetId").alias("named")))
    parts = F.split("variant_id", "_")
    variants = cut_lineage(
        named.where((F.size(parts) == 4) & parts[1].rlike(r"\A[0-9]+\z"))
        .select("variant_id", parts[0].alias("chromosome"), parts[1].try_cast("long").alias("position"), "named")
        .where(F.col("position").isNotNull()))
    location = F.col("genomicLocation")
    genes = cut_lineage(targets.select(F.col("id").alias("target_id"), *[location[c].alias(c) for c in ("chromosome", "start", "end")])
                        .dropna().where(F.col("start") <= F.col("end")).distinct())
    without = (variants.join(genes.select("chromosome").distinct(), "chromosome", "left_anti")
               .withColumns({"target_id": F.lit(None).cast("string"), "distance": F.lit(None).cast("long")}))
    return (nearest_genes(variants, genes).unionByName(without)
            .select("variant_id", "target_id", "distance", F.coalesce(F.array_contains("named", F.col("target_id")), F.lit(False)).alias("named")))
