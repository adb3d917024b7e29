"""Disease hierarchy: depth, closure consistency and evidence roll-up.

The hierarchy is an edge DataFrame (child, parent) over the ontology, which
is catalogue-sized; iterative steps run as joins with a checkpoint per round.
Evidence is reduced to one row per (gene, disease) before it is fanned out to
ancestors, so the fan-out grows with distinct pairs, not evidence rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixmart.operators.graph import transitive_closure
from helixmart.plans.scoring import by_reached_disease
from helixmart.session import cut_lineage


def parent_edges(diseases: DataFrame) -> DataFrame:
    """Distinct (src = child, dst = parent) links over rows with an id (repeated ids unioned)."""
    return (diseases.where(F.col("id").isNotNull())
            .select(F.col("id").alias("src"), F.explode("parents").alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())


def _carried(diseases: DataFrame, column: str) -> DataFrame:
    return (diseases.where(F.col("id").isNotNull())
            .select("id", F.explode(column).alias("other"))
            .where(F.col("other").isNotNull()).distinct())


def disease_depth(diseases: DataFrame) -> DataFrame:
    """Shortest and longest chain of parent links from each disease up to a top-level term.

    A term without parents has depth 0.  max_depth is defined once every parent
    has one, so terms that reach a cycle keep a NULL max_depth; min_depth is
    defined as soon as some parent has one.
    """
    edges = cut_lineage(parent_edges(diseases))
    ids = diseases.where(F.col("id").isNotNull()).select("id").distinct()
    vertices = ids.unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    n_parents = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("np"))
    state = cut_lineage(vertices.join(n_parents.hint("merge"), "id", "left").select(
        "id", F.coalesce("np", F.lit(0)).alias("np"),
        F.when(F.col("np").isNull(), F.lit(0)).alias("min_depth"),
        F.when(F.col("np").isNull(), F.lit(0)).alias("max_depth")))
    while True:  # broadcasts would pass the state through the driver several times a round
        parent_state = state.select(F.col("id").alias("dst"), F.col("min_depth").alias("pmin"),
                                    F.col("max_depth").alias("pmax"))
        agg = (edges.join(parent_state.hint("merge"), "dst")
               .groupBy(F.col("src").alias("id"))
               .agg((F.min("pmin") + 1).alias("cmin"), F.count("pmax").alias("known"),
                    (F.max("pmax") + 1).alias("cmax")))
        new = cut_lineage(state.join(agg.hint("merge"), "id", "left").select(
            "id", "np",
            F.when(F.col("np") == 0, F.lit(0)).otherwise(
                F.least(F.col("min_depth"), F.col("cmin"))).alias("min_depth"),
            F.when(F.col("np") == 0, F.lit(0))
             .when(F.col("known") == F.col("np"), F.col("cmax")).alias("max_depth")))
        changed = (new.join(state.select("id", F.col("min_depth").alias("om"), F.col("max_depth").alias("ox")).hint("merge"), "id")
                   .where(~F.col("min_depth").eqNullSafe(F.col("om")) | ~F.col("max_depth").eqNullSafe(F.col("ox")))
                   .limit(1).count())
        state = new
        if changed == 0:
            break
    return state.join(ids.hint("merge"), "id", "left_semi").select(
        "id", F.col("min_depth").cast("int"), F.col("max_depth").cast("int"))


def true_ancestors(diseases: DataFrame) -> DataFrame:
    """(id, ancestor) for every id reachable by following parents one or more times, itself excluded."""
    closure = transitive_closure(parent_edges(diseases))
    return closure.where(F.col("src") != F.col("dst")).select(F.col("src").alias("id"), F.col("dst").alias("other"))


def _differences(true_pairs: DataFrame, carried: DataFrame, missing: str, extra: str) -> DataFrame:
    t = true_pairs.withColumn("t", F.lit(True))
    c = carried.withColumn("c", F.lit(True))
    j = t.join(c, ["id", "other"], "full").where(F.col("t").isNull() | F.col("c").isNull())
    return j.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("c").isNull(), F.col("other")))).alias(missing),
        F.array_sort(F.collect_set(F.when(F.col("t").isNull(), F.col("other")))).alias(extra))


def ontology_consistency(diseases: DataFrame) -> DataFrame:
    """Diseases whose carried ancestor or descendant lists disagree with the parent links."""
    ids = diseases.where(F.col("id").isNotNull()).select("id").distinct()
    anc = cut_lineage(true_ancestors(diseases))
    desc = anc.select(F.col("other").alias("id"), F.col("id").alias("other")).join(ids, "id", "left_semi")
    a = _differences(anc.join(ids, "id", "left_semi"), _carried(diseases, "ancestors"),
                     "missing_ancestors", "extra_ancestors")
    d = _differences(desc, _carried(diseases, "descendants"), "missing_descendants", "extra_descendants")
    empty = F.array().cast("array<string>")
    return a.join(d, "id", "full").join(ids, "id", "left_semi").select(
        "id", *[F.coalesce(c, empty).alias(c) for c in
                ("missing_ancestors", "extra_ancestors", "missing_descendants", "extra_descendants")])


def indirect_evidence_rollup(evidence: DataFrame, diseases: DataFrame) -> DataFrame:
    """Evidence counted for its disease and every carried ancestor of that disease."""
    per_pair = (evidence.where(F.col("targetId").isNotNull() & F.col("diseaseId").isNotNull())
                .groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("max_score")))
    return (by_reached_disease(per_pair, diseases).groupBy("target_id", "part", "disease_id")
            .agg(F.sum("direct").alias("direct_rows"), F.sum("n").alias("indirect_rows"), F.max("max_score").alias("max_score")).drop("part"))
