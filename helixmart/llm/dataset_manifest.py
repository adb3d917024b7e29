"""A tamper-evident manifest of a dataset: a tree of hashes over all its documents.

The documents of each source, in ascending ``doc_id`` order, are the leaves of
one tree; the roots of these trees are the leaves of a tree over all sources.
Up to ``FAN_OUT`` neighbours share a parent, whose hash covers theirs.

Nodes are kept in append logs.  A builder takes an aligned run of leaves and
appends every node as soon as it is complete, so that a parent follows its
children.  The position of any node then follows from the sizes of the subtrees
before it, and a proof finds its siblings without an index.  Builders share
nothing and run in parallel; the roots they make are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixmart.operators.joins import maybe_broadcast
from helixmart.session import cut_lineage, new_run_folder

FAN_OUT = 16
#: Levels of parents that one builder makes, and the leaves of its segment.
SEGMENT_LEVELS = 3
SEGMENT_LEAVES = FAN_OUT ** SEGMENT_LEVELS
DIGEST_BYTES = 32

#: ``leaves`` is the size of the whole ``tree`` in this tier, ``segment`` counts its runs of leaves.
LOG_DDL = "tree string, leaves long, segment long, nodes binary"
PROOF_DDL = "tree string, leaves long, place long, doc_id long, received binary, leaf binary, proof binary"


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256 of a document's values, each preceded by its length in bytes; a null counts as ``-``."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, (doc_id, source, lang, n_chars, text))), 256))


def parent(children: bytes) -> bytes:
    """The digest above a run of digests, which are hashed as hexadecimal text."""
    return hashlib.sha256(children.hex().encode()).digest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def append_log(leaves: Iterable[bytes], levels: int) -> bytes:
    """The nodes of one segment in the order of their completion, up to ``levels`` above the leaves."""
    log: list[bytes] = []
    runs: list[list[bytes]] = [[] for _ in range(levels)]

    def append(node: bytes, level: int) -> None:
        log.append(node)
        if level < levels:
            runs[level].append(node)
            if len(runs[level]) == FAN_OUT:
                close(level)

    def close(level: int) -> None:
        node = parent(b"".join(runs[level]))
        runs[level].clear()
        append(node, level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if runs[level]:
            close(level)
    return b"".join(log)


def log_position(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a segment with ``leaves`` leaves.

    It comes ``level`` nodes after its last leaf.  Before that leaf stand all
    earlier leaves and the parents that were complete by then.
    """
    last = min((index + 1) * FAN_OUT ** level, leaves) - 1
    position, full = last + level, last // FAN_OUT
    while full:
        position, full = position + full, full // FAN_OUT
    return position


def siblings(nodes: bytes, levels: int, leaves: int, leaf: int) -> Iterator[bytes]:
    """For each level from ``leaf`` to the segment's root: the other digests of the run, in order."""
    index, count = leaf, leaves
    for level in range(levels):
        first = index - index % FAN_OUT
        starts = [DIGEST_BYTES * log_position(level, i, leaves)
                  for i in range(first, min(first + FAN_OUT, count)) if i != index]
        yield b"".join([nodes[at:at + DIGEST_BYTES] for at in starts])
        index, count = index // FAN_OUT, -(-count // FAN_OUT)


def fold(digest: bytes, proof: bytes, places: Iterable[tuple[int, int]]) -> bytes:
    """The root that follows from a leaf's ``digest`` and the siblings in ``proof``.

    ``places`` holds (place, leaves) for the leaf's own tree and for each tree above it.
    """
    at = 0
    for place, count in places:
        while count > 1:
            own = place % FAN_OUT
            others = min(FAN_OUT, count - place + own) - 1
            run = proof[at:at + DIGEST_BYTES * others]
            digest = parent(run[:DIGEST_BYTES * own] + digest + run[DIGEST_BYTES * own:])
            at, place, count = at + len(run), place // FAN_OUT, -(-count // FAN_OUT)
    return digest


def place_leaves(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` (from 0, by ``order``) within its ``tree``, and the tree's ``leaves``.

    Rows are sorted over all tasks, so a tree may hold any share of them; only
    one count for each tree and partition is summed up.
    """
    rows = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
              .select("tree", "part", F.sum("n").over(tree).alias("leaves"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (rows.join(maybe_broadcast(cut_lineage(starts)), ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _segment(place: str = "place") -> Column:
    return F.floor(F.col(place) / SEGMENT_LEAVES).alias("segment")


def _build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One log row for each run of sorted leaves with the same tree and segment."""
    key, held = None, []

    def row() -> pa.RecordBatch:
        tree, leaves, segment = key
        nodes = append_log(held, min(height(leaves), SEGMENT_LEVELS))
        return pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([leaves]), pa.array([segment]),
                                           pa.array([nodes])], names=["tree", "leaves", "segment", "nodes"])

    for batch in batches:
        columns = [batch[name].to_pylist() for name in ("tree", "leaves", "segment", "leaf")]
        for *found, leaf in zip(*columns, strict=True):
            if found != key:
                if held:
                    yield row()
                key, held = found, []
            held.append(leaf)
    if held:
        yield row()


def write_log(placed: DataFrame, folder: str) -> list[DataFrame]:
    """Write the trees over ``placed`` (tree, place, leaves, leaf) to a new ``folder``; return its tiers."""
    spark, tiers = placed.sparkSession, []
    largest = placed.agg(F.max("leaves")).first()[0] or 0
    while True:
        location = f"{folder}/tier={len(tiers)}"
        (placed.select("tree", "leaves", _segment(), "place", "leaf").repartition("tree", "segment")
         .sortWithinPartitions("tree", "segment", "place").drop("place").mapInArrow(_build, LOG_DDL)
         .write.parquet(location))
        tiers.append(spark.read.schema(LOG_DDL).parquet(location))
        if largest <= SEGMENT_LEAVES:
            return tiers
        largest = -(-largest // SEGMENT_LEAVES)
        placed = tiers[-1].where(F.col("leaves") > SEGMENT_LEAVES).select(
            "tree", F.col("segment").alias("place"), _last_node().alias("leaf"),
            F.ceil(F.col("leaves") / SEGMENT_LEAVES).alias("leaves"))


def _last_node() -> Column:
    """A segment's root: it is complete last."""
    return F.substring("nodes", -DIGEST_BYTES, DIGEST_BYTES)


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """The root of each tree in a log: tree, root."""
    roots = [tier.where(F.col("leaves") <= SEGMENT_LEAVES).select("tree", _last_node().alias("root")) for tier in tiers]
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of each wanted leaf of a segment, followed by those of the segment itself."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at].as_py() for name in batch.schema.names}
            nodes, first = row["nodes"], row["segment"] * SEGMENT_LEAVES
            inside = min(SEGMENT_LEAVES, row["leaves"] - first)
            levels = min(height(row["leaves"]), SEGMENT_LEVELS)
            own = [DIGEST_BYTES * log_position(0, w["place"] - first, inside) for w in row["wanted"]]
            columns = [
                [row["tree"]] * len(own), [row["leaves"]] * len(own), [w["place"] for w in row["wanted"]],
                [w["doc_id"] for w in row["wanted"]], [w["received"] for w in row["wanted"]],
                [nodes[x:x + DIGEST_BYTES] for x in own],
                [b"".join([*siblings(nodes, levels, inside, w["place"] - first), row["above"]]) for w in row["wanted"]],
            ]
            kinds = [pa.string()] + [pa.int64()] * 3 + [pa.binary()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=[part.split()[0] for part in PROOF_DDL.split(", ")])


def prove(tiers: list[DataFrame], above: DataFrame, wanted: DataFrame) -> DataFrame:
    """The siblings of ``wanted`` leaves (tree, place, doc_id, received) up to the root of all.

    ``above`` holds what follows each tree's own siblings (tree, above).  Proofs
    are passed down tier by tier, one for each segment; the wanted leaves of a
    segment come as one list, at most ``SEGMENT_LEAVES`` long where no leaf is asked for twice.
    """
    passed = None
    for tier in reversed(tiers):
        tops = tier.where(F.col("leaves") <= SEGMENT_LEAVES).join(above, "tree")
        segments = tops if passed is None else tops.unionByName(tier.join(passed, ["tree", "segment"]))
        if tier is tiers[0]:
            break
        last = F.least(F.col("leaves"), (F.col("segment") + 1) * SEGMENT_LEAVES) - 1
        everyone = F.transform(F.sequence(F.col("segment") * SEGMENT_LEAVES, last), lambda place: F.struct(
            place.alias("place"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("received")))
        passed = segments.withColumn("wanted", everyone).mapInArrow(_prove, PROOF_DDL).select(
            "tree", F.col("place").alias("segment"), F.col("proof").alias("above"))
    lists = (wanted.select("tree", _segment(), F.struct("place", "doc_id", "received").alias("leaf"))
             .groupBy("tree", "segment").agg(F.collect_list("leaf").alias("wanted")))
    return segments.join(lists, ["tree", "segment"]).mapInArrow(_prove, PROOF_DDL)


def fold_proofs(proofs: DataFrame) -> DataFrame:
    """Add ``folded_root`` to proofs: the root that follows from ``received`` and its siblings."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("received", "proof", "place", "leaves", "source_place", "sources")
        for batch in batches:
            roots = [fold(received, proof, ((place, leaves), (source_place, sources)))
                     for received, proof, place, leaves, source_place, sources
                     in zip(*(batch[name].to_pylist() for name in names), strict=True)]
            yield batch.append_column("folded_root", pa.array(roots, pa.binary()))

    return proofs.mapInArrow(add, f"{proofs.schema.toDDL()}, folded_root binary")


def prove_documents(docs: DataFrame, folder: str, received_text: Column | None = None) -> DataFrame:
    """Write the manifest of ``docs`` to a new ``folder`` and check a received copy of each document against it.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are
    ignored.  ``received_text`` is the copy's text (default: unchanged).  One row
    for each document:

    - ``doc_id`` and the digests ``leaf``, ``subroot`` (of its source) and ``root``;
    - ``proof``: the digests beside the way from the leaf up to the root;
    - ``place`` among the ``leaves`` of its source, ``source_place`` among all ``sources``;
    - ``received``: the copy's digest, and ``folded_root``: the root that follows from it
      and the proof.  It equals ``root`` exactly if the copy is unchanged.

    Nulls are values of their own, also as source.  Documents that share an id
    are placed by their digests.  An empty table gives no rows.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    received = F.col("text") if received_text is None else received_text
    # Only digests travel.  The sign before its name keeps an empty source apart from none, which comes first.
    leaves = cut_lineage(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
        document_digest(*columns, F.col("text")).alias("leaf"), document_digest(*columns, received).alias("received")))
    placed = cut_lineage(place_leaves(leaves, "doc_id", "leaf"))
    tiers = write_log(placed, f"{folder}/documents")

    subroots = tree_roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf"))
    sources = cut_lineage(place_leaves(subroots, "name"))
    top = write_log(sources, f"{folder}/sources")
    root = tree_roots(top).first()

    start = docs.sparkSession.createDataFrame([("", b"")], "tree string, above binary")
    wanted = sources.select("tree", "place", F.lit(None).cast("long").alias("doc_id"), F.col("leaf").alias("received"))
    above = cut_lineage(prove(top, start, wanted).select("place", F.col("proof").alias("above")).join(sources, "place")
                        .select(F.col("name").alias("tree"), "above", F.col("place").alias("source_place"),
                                F.col("leaves").alias("sources"), F.col("leaf").alias("subroot")))
    proofs = prove(tiers, above.select("tree", "above"), placed).join(maybe_broadcast(above.drop("above")), "tree")
    return fold_proofs(proofs.drop("tree").withColumn("root", F.lit(bytes(root.root) if root else None).cast("binary")))


def altered_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check copies of all documents, a fifth of them in lower case, against the manifest of the originals."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    checked = prove_documents(docs, new_run_folder(spark, "manifest"), received)

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest)).alias(digest)

    return checked.select("doc_id", text("leaf"), text("subroot"), text("root"),
                          F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), text("folded_root"),
                          (F.col("folded_root") == F.col("root")).alias("verified"))
