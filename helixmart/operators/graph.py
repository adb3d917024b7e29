"""Iterative graph operators over edge DataFrames.

Each round is a join plus an aggregation; the state is checkpointed every
round (``cut_lineage``) so lineage stays one round long and a lost executor
costs one round.  Convergence is tested with a single count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.session import cut_lineage


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both orientations of every edge between two different, present vertices, once each."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    both = e.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        e.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
    return both.distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its connected component.

    ``vertices`` has column ``id``; ``edges`` has ``src``/``dst`` in both
    orientations.  Rounds alternate min-label propagation over edges with
    pointer jumping (a vertex adopts its label's label), which shortens long
    chains geometrically instead of one hop per round.
    """
    # Edges are shuffled by source once and kept partitioned; each round then
    # shuffles only the (smaller) label table to meet them.  Broadcasts would pass
    # the labels through the driver several times a round.
    edges = cut_lineage(edges.select("src", "dst").repartition("src"))
    labels = cut_lineage(vertices.select("id").distinct().withColumn("label", F.col("id")))
    while True:
        from_neighbours = (edges.join(labels.withColumnRenamed("id", "src").hint("merge"), "src")
                           .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nlabel")))
        step = (labels.join(from_neighbours.hint("merge"), "id", "left")
                .select("id", F.least("label", F.coalesce("nlabel", "label")).alias("label")))
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("plabel"))
        jumped = (step.join(parent.hint("merge"), "label", "left")
                  .select("id", F.least("label", F.coalesce("plabel", "label")).alias("label")))
        jumped = cut_lineage(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) such that dst is reachable from src by one or more edges.

    Semi-naive: each round extends only the pairs found in the previous round.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    closure = cut_lineage(e)
    delta = closure
    while True:
        step = (delta.join(e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "next"),
                           delta["dst"] == F.col("mid"))
                .select("src", F.col("next").alias("dst")).distinct())
        new = cut_lineage(step.join(closure, ["src", "dst"], "left_anti"))
        if new.limit(1).count() == 0:
            return closure
        closure = cut_lineage(closure.unionByName(new))
        delta = new


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
             rounds_per_check: int = 4) -> DataFrame:
    """Random-walk rank of every vertex of an undirected graph (edges in both orientations).

    rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u)/degree(u); every
    vertex has a neighbour, so no rank mass leaks.  Rounds run in groups of
    ``rounds_per_check``; after each group the ranks are checkpointed and the
    last round's largest change of any vertex, relative to its rank, is compared
    with ``rel_tol``.  The remaining error is then at most about d/(1 - d) times
    that change.  A graph without edges has no ranks.
    """
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    n = degree.count()
    out_links = cut_lineage(edges.join(degree, "src"))
    ranks = cut_lineage(degree.select(F.col("src").alias("id"), F.lit(1.0 / max(n, 1)).alias("rank")))

    def step(current: DataFrame) -> DataFrame:
        contrib = (out_links.join(current.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") / F.col("deg")).alias("s")))
        return current.select("id").join(contrib, "id", "left").select(
            "id", (F.lit((1 - damping) / max(n, 1)) + damping * F.coalesce("s", F.lit(0.0))).alias("rank"))

    while True:
        before_last = ranks
        for _ in range(rounds_per_check - 1):
            before_last = step(before_last)
        before_last = cut_lineage(before_last)
        new = cut_lineage(step(before_last))
        delta = (new.join(before_last.withColumnRenamed("rank", "old"), "id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0])
        ranks = new
        if delta is None or delta < rel_tol:
            return ranks
