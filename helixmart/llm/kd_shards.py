"""Deal documents into shards of near equal size by a k-d tree over their metadata.

A node is cut across its widest dimension at the weighted median of the bytes in
it, so that neighbours in id, length, language and source stay together.  The
median comes from sums of bytes by bin, taken twice: over the node, then inside
the bin that holds it.  The driver sees these sums only, a fixed number for each
shard; rows are not moved until they get their place in a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.positions import number_rows
from helixmart.session import cut_lineage

SHARDS = 24
#: Bytes that a document takes beside its text.
OVERHEAD_BYTES = 8
#: Bins over the range in which a median is looked for, and how often it is narrowed to one of them.
BINS, NARROWINGS = 1024, 2
#: Steps of a dimension; rows on the same step are ordered by chance, so that it can be cut too.
STEPS = 1024

DIMENSIONS = ("by_id", "by_length", "by_lang", "by_source")


@dataclass
class Node:
    """A cell of the tree that gets ``shards`` shards from ``first`` on; split once it has a ``cut``."""

    first: int
    shards: int
    dimension: str = ""
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def leaves(self) -> list[Node]:
        return self.low.leaves() + self.high.leaves() if self.low else [self]

    def column(self) -> Column:
        """The first shard of the leaf that a row falls into."""
        if not self.low:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.low.column()).otherwise(self.high.column())


def _dimensions(rows: DataFrame) -> DataFrame:
    """Add the metadata as numbers from 0 to 1, no two rows alike."""
    ends = rows.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.max("size").alias("most")).first()
    span = max((ends["high"] or 0) - (ends["low"] or 0), 1)

    def of_name(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(STEPS)) / STEPS

    values = (F.coalesce((F.col("doc_id") - (ends["low"] or 0)) / span, F.lit(0.0)),
              F.log("size") / F.log(F.lit(float((ends["most"] or 0) + 1))), of_name("lang"), of_name("source"))
    row = F.monotonically_increasing_id()
    chance = [F.pmod(F.xxhash64(row, F.lit(i)), F.lit(1 << 40)) / float(1 << 40) for i in range(len(values))]
    return rows.withColumns({name: (F.floor(value * (STEPS - 1)) + extra) / STEPS
                             for name, value, extra in zip(DIMENSIONS, values, chance, strict=True)})


def build_tree(rows: DataFrame, shards: int) -> Node:
    """Split until every leaf is one shard; ``rows`` have the dimensions and a ``size``."""
    root = Node(0, shards)
    while nodes := {leaf.first: leaf for leaf in root.leaves() if leaf.shards > 1}:
        placed = rows.withColumn("node", root.column()).where(F.col("node").isin(list(nodes)))
        extents = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *(
            f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max)))).collect()
        found = {e["node"]: e for e in extents}
        ranges, target = {}, {}
        for first, node in nodes.items():
            e = found.get(first)
            width = {d: e[f"max_{d}"] - e[f"min_{d}"] if e else 0.0 for d in DIMENSIONS}
            node.dimension = max(DIMENSIONS, key=width.get)
            low = e[f"min_{node.dimension}"] if e else 0.0
            ranges[first] = (low, (width[node.dimension] or 1.0) * (1 + 1e-9) / BINS)
            target[first] = (e["bytes"] if e else 0) * (node.shards // 2) / node.shards
        for turn in range(NARROWINGS):
            ranges, target = _narrow(placed, nodes, ranges, target, last=turn == NARROWINGS - 1)
        for first, node in nodes.items():
            node.cut = ranges[first][0]
            half = node.shards // 2
            node.low, node.high = Node(first, half), Node(first + half, node.shards - half)
    return root


def _narrow(placed: DataFrame, nodes: dict[int, Node], ranges: dict, target: dict,
            last: bool) -> tuple[dict, dict]:
    """Sum the bytes in each bin of each node's range; go on in the bin that passes the node's target.

    The last time, go to that end of the bin which is nearer to the target.
    """
    at = F.lit(None).cast("long")
    for first, (low, width) in ranges.items():
        at = F.when(F.col("node") == first, F.floor((F.col(nodes[first].dimension) - low) / width)).otherwise(at)
    sums: dict[int, dict[int, int]] = {first: {} for first in nodes}
    for row in (placed.withColumn("bin", at).where(F.col("bin").between(0, BINS - 1))
                .groupBy("node", "bin").agg(F.sum("size").alias("bytes")).collect()):
        sums[row["node"]][row["bin"]] = row["bytes"]
    new_ranges, new_target = {}, {}
    for first, (low, width) in ranges.items():
        left, into = target[first], 0
        for into, size in sorted(sums[first].items()):
            if size >= left:
                break
            left -= size
        after = left > sums[first].get(into, 0) / 2
        new_ranges[first] = (low + (into + (after and last)) * width, width / BINS)
        new_target[first] = left
    return new_ranges, new_target


def deal_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each of ``docs`` (doc_id, lang, source, text; other columns are ignored).

    Returns doc_id, size, text_crc32, law (``bytes``: sizes are near equal), shard,
    slot (the place there, gapless from 0) and grown_shard (null, as another number
    of shards deals anew).  A null text takes the overhead alone.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), "lang", "source",
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    rows = cut_lineage(_dimensions(rows).drop("lang", "source"))
    placed = rows.withColumn("shard", build_tree(rows, shards).column().cast("int"))
    return number_rows(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards."""
    return deal_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
