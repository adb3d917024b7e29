"""Predict which genes will be linked to a disease next, by diffusion over the known links.

A disease passes its weight on to its genes, they to all their diseases, and these
to their genes.  Genes that gather much weight without a known link are predicted.
The full table of such weights has a cell for each disease and gene, so the
diffusion is first reduced to a few factors for each of them (subspace iteration);
every step is a join of the links with the factors and a sum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixmart.session import cut_lineage

FACTORS = 4
ROUNDS = 2
#: Diseases and genes that are scored at once.
DISEASE_BLOCK = 2_000
GENE_BLOCK = 50_000

_NAMES = [f"f{n}" for n in range(FACTORS)]


def _orthogonal(vectors: DataFrame) -> DataFrame:
    """Turn the factors into an orthonormal basis of what they span; only their products reach the driver."""
    products = vectors.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in _NAMES for b in _NAMES]).first()
    values, basis = np.linalg.eigh(np.array(products).reshape(FACTORS, FACTORS))
    kept = values > 1e-12 * max(values.max(), 1e-300)
    basis = basis * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1.0)), 0.0)

    def combined(weights: np.ndarray) -> Column:
        return sum((F.col(name) * float(w) for name, w in zip(_NAMES, weights, strict=True)), F.lit(0.0))

    return vectors.select("id", *[combined(basis[:, n]).alias(name) for n, name in enumerate(_NAMES)])


def _spread(links: DataFrame, vectors: DataFrame, source: str, to: str) -> DataFrame:
    """Pass factors (id) over the links from ``source`` ids to ``to`` ids."""
    sums = [F.sum(F.col(name) * F.col("weight")).alias(name) for name in _NAMES]
    return cut_lineage(links.join(vectors.withColumnRenamed("id", source), source).groupBy(F.col(to).alias("id")).agg(*sums))


def link_factors(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factors of diseases and genes from distinct ``links`` (disease, gene).

    The product of a disease's and a gene's factors tells how much weight three steps carry from one to the other.
    """
    counts = {kind: links.groupBy(kind).agg(F.count(F.lit(1)).cast("double").alias(f"{kind}s")) for kind in ("disease", "gene")}
    diseases, genes = cut_lineage(counts["disease"]), cut_lineage(counts["gene"])
    links = cut_lineage(links.join(diseases, "disease").join(genes, "gene")
                        .select("disease", "gene", (1 / F.sqrt(F.col("diseases") * F.col("genes"))).alias("weight")))
    noise = [(F.xxhash64("gene", F.lit(n)) / 2.0 ** 63).alias(name) for n, name in enumerate(_NAMES) if n]
    vectors = cut_lineage(genes.select(F.col("gene").alias("id"), F.sqrt("genes").alias(_NAMES[0]), *noise))
    for _ in range(ROUNDS):
        vectors = _spread(links, _spread(links, _orthogonal(vectors), "gene", "disease"), "disease", "gene")
    vectors = cut_lineage(_orthogonal(vectors))
    gathered = _spread(links, vectors, "gene", "disease")
    gathered = _spread(links, _spread(links, gathered, "disease", "gene"), "gene", "disease")
    return (gathered.join(diseases, gathered["id"] == diseases["disease"])
            .select("id", *[(F.col(n) / F.sqrt("diseases")).alias(n) for n in _NAMES]),
            vectors.join(genes, vectors["id"] == genes["gene"]).select("id", *[(F.col(n) * F.sqrt("genes")).alias(n) for n in _NAMES]))


def _packed(rows: DataFrame, size: int, name: str, *columns: str) -> DataFrame:
    """Rows in blocks of about ``size``, each a list in one row."""
    blocks = max(1, -(-rows.count() // size))
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct("id", F.array(*_NAMES).alias("factors"), *columns)).alias(name)).drop("block"))


def best_candidates(diseases: DataFrame, genes: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """For each disease the ``k`` genes with the highest product of factors among those not linked to it.

    All diseases are matched with all genes, block by block; a block hands on only the best of each disease.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch["diseases"], batch["genes"], strict=True):
                others = sorted(others.as_py(), key=lambda g: g["id"])  # equal scores: the smaller id first
                ids, factors = np.array([g["id"] for g in others], object), np.array([g["factors"] for g in others])
                places, rows = {id_: at for at, id_ in enumerate(ids)}, []
                for disease in some.as_py():
                    scores = factors @ np.array(disease["factors"])
                    known = [places[g] for g in disease["known"] if g in places]
                    scores[known] = -np.inf
                    count = min(k, len(ids) - len(known))
                    if count:
                        least = np.partition(scores, len(ids) - count)[len(ids) - count]
                        best = np.flatnonzero(scores >= least)
                        rows += [(disease["id"], ids[at], scores[at]) for at in best[np.argsort(-scores[best], kind="stable")][:count]]
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()), strict=True)],
                                                 names=["disease_id", "target_id", "predicted"])

    known = links.groupBy(F.col("disease").alias("id")).agg(F.collect_list("gene").alias("known"))
    blocks = _packed(diseases.join(known, "id"), DISEASE_BLOCK, "diseases", "known").crossJoin(_packed(genes, GENE_BLOCK, "genes"))
    best = Window.partitionBy("disease_id").orderBy(F.desc("predicted"), "target_id")
    return (blocks.mapInArrow(score, "disease_id string, target_id string, predicted double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def distinct_links(associations: DataFrame) -> DataFrame:
    return (associations.select(F.col("disease.id").alias("disease"), F.col("target.id").alias("gene")).dropna().distinct())


def predict_new_associations(previous: DataFrame, following: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most likely new genes of each disease of the ``previous`` release.

    The ``following`` release is not learned from: it only tells which predictions came true (``added``).
    """
    links = cut_lineage(distinct_links(previous))
    diseases, genes = link_factors(links)
    added = distinct_links(following).select(F.col("disease").alias("disease_id"), F.col("gene").alias("target_id"), F.lit(True).alias("added"))
    return (best_candidates(diseases, genes, links, k).join(added, ["disease_id", "target_id"], "left")
            .select("disease_id", "rank", "target_id", "predicted", F.coalesce("added", F.lit(False)).alias("added")))
