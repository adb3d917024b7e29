"""Group documents whose texts are equal or nearly so, by ProbMinHash and verification.

A text is the set of its five-word shingles; all weigh the same, also those that it
repeats, in its signature as in the verification.  Every shingle sends arrivals of a
Poisson process to random places of a signature, and a place keeps the shingle that
came first; a text is done once no later arrival can matter.  Two signatures agree in
a place with the texts' Jaccard similarity.  Texts that agree in a
whole band are compared exactly, and a Jaccard similarity of 0.8 or more links them.

Equal texts are one node from the start.  In a band each node is first compared
with one leader only, the node that shares most bands.  Where this leaves nodes
apart, all of them are compared: pair by pair in small bands, and in large ones
block by block, where only links between groups come out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.shingles import Words, hash_shingles, hash_words, mix, slices
from helixmart.llm.workers import task
from helixmart.operators.graph import connected_components, undirected_edges
from helixmart.operators.joins import maybe_broadcast
from helixmart.session import cut_lineage

MIN_SIMILARITY = 0.8
#: 30 bands of 5: two texts at 0.8 share no band with a probability of 7 in a million.
BANDS, ROWS_A_BAND = 30, 5

#: Bands of up to so many nodes are compared pair by pair, larger ones in blocks of about so many.
PAIRED_NODES, BLOCK_NODES = 8, 256
#: Shingles of a block that are compared at once.
BLOCK_COLUMNS = 4096


def different(shingles: Words) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text: text, shingle; in order of both."""
    text = np.repeat(np.arange(len(shingles.counts)), shingles.counts)
    order = np.lexsort((shingles.hashes, text))
    text, hashes = text[order], shingles.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[:len(text)])
    return text[first], hashes[first]


def signatures(shingles: Words, places: int = BANDS * ROWS_A_BAND) -> np.ndarray:
    """The ProbMinHash signature of each text, one row of shingles for each; zeros where it has none."""
    text, shingle = different(shingles)
    texts = len(shingles.counts)
    earliest = np.full(texts * places, np.inf)
    signature = np.zeros(texts * places, np.uint64)
    arrival = np.zeros(len(text))
    turn = 0
    while len(text):  # each turn is the next arrival of every shingle that can still matter
        turn += 1
        draw = mix(shingle + np.uint64(turn * 0x632BE59BD9B4E019 & (2 ** 64 - 1)))
        arrival = arrival - np.log((draw >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54)
        place = text * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, arrival)
        first = earliest[place] == arrival
        signature[place[first]] = shingle[first]
        live = arrival < earliest.reshape(texts, places).max(axis=1)[text]
        text, shingle, arrival = text[live], shingle[live], arrival[live]
    return signature.reshape(texts, places)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over joint number of two sorted sets of shingles."""
    if not len(a) or not len(b):
        return 0.0
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return common / (len(a) + len(b) - common)


def text_nodes(words: Words) -> np.ndarray:
    """A 63-bit name for each text's sequence of words; -1 where there are none.

    Among 10 billion different texts about three pairs share a name by chance.
    """
    counts = words.counts
    nth = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(nth)), dtype=np.uint64)])
    return np.where(counts > 0, (mix(np.diff(sums[words.first])) >> np.uint64(1)).astype(np.int64), -1)


def describe_texts(docs: DataFrame) -> DataFrame:
    """doc_id, node (null without words) and the hashed bands of each text."""
    @task
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part["text"])
                bands = signatures(hash_shingles(words)).reshape(-1, BANDS, ROWS_A_BAND)
                hashed = np.full(bands.shape[:2], np.arange(BANDS), np.uint64)
                for row in range(ROWS_A_BAND):
                    hashed = mix(hashed * np.uint64(31) + bands[:, :, row])
                node = text_nodes(words)
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(node, mask=node < 0),
                     pa.ListArray.from_arrays(ends, hashed.view(np.int64).ravel())], names=["doc_id", "node", "bands"])

    return docs.mapInArrow(describe, "doc_id long, node long, bands array<long>")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of each of ``nodes`` (node, doc_id): the text, of those with that id, which has that name."""
    @task
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                same = text_nodes(hash_words(part["text"])) == part["node"].to_numpy()
                yield part.select(["node", "text"]).filter(pa.array(same))

    wanted = maybe_broadcast(nodes.select("node", F.col("doc_id").alias("wanted_id")))
    return (docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("node", "text")
            .mapInArrow(keep, "node long, text string").dropDuplicates(["node"]))


def verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Those of ``pairs`` (src, dst: nodes) whose texts are similar enough."""
    @task
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in slices(batch, "src_text"):
                for part in slices(half, "dst_text"):
                    bags = []
                    for side in ("src_text", "dst_text"):
                        text, shingle = different(hash_shingles(hash_words(part[side])))
                        ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                        bags.append([shingle[a:b] for a, b in zip(ends, ends[1:], strict=False)])
                    near = [jaccard(a, b) >= min_similarity for a, b in zip(*bags, strict=True)]
                    yield part.select(["src", "dst"]).filter(pa.array(near, pa.bool_()))

    src = texts.select(F.col("node").alias("src"), F.col("text").alias("src_text"))
    dst = texts.select(F.col("node").alias("dst"), F.col("text").alias("dst_text"))
    return pairs.join(src, "src").join(dst, "dst").mapInArrow(compare, "src long, dst long")


def link_block(label: np.ndarray, texts: pa.Array, min_similarity: float) -> np.ndarray:
    """The smallest ``label`` that a chain of links inside a block of texts joins each label to."""
    text, shingle = different(hash_shingles(hash_words(texts)))
    known, column, often = np.unique(shingle, return_inverse=True, return_counts=True)
    size = np.bincount(text, minlength=len(label))
    common = np.zeros((len(label), len(label)), np.float32)
    wanted = np.cumsum(often > 1) - 1
    shared = often[column] > 1
    row, column = text[shared], wanted[column[shared]]
    for start in range(0, int(wanted[-1]) + 1 if len(known) else 0, BLOCK_COLUMNS):
        here = (column >= start) & (column < start + BLOCK_COLUMNS)
        holds = np.zeros((len(label), BLOCK_COLUMNS), np.float32)
        holds[row[here], column[here] - start] = 1
        common += holds @ holds.T
    near = common >= min_similarity * (size[:, None] + size[None, :] - common)
    near |= label[:, None] == label[None, :]
    while True:
        lower = np.where(near, label[None, :], label.max()).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def linked_in_blocks(members: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links (src, dst) between the labels of similar texts in each band of ``members`` (band, node, label, size).

    A band is cut into blocks; each task compares two of them.
    """
    blocks = F.ceil(F.col("size") / BLOCK_NODES).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs = members.withColumn("own", own).select("band", "node", "label", F.explode(F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least("own", other).alias("a"), F.greatest("own", other).alias("b")))).alias("pair"))

    def link(table: pa.Table) -> pa.Table:
        label = table["label"].to_numpy()
        joined = link_block(label, table["text"].combine_chunks(), min_similarity)
        links = np.unique(np.stack([joined, label])[:, joined != label], axis=1)
        return pa.table({"src": links[0], "dst": links[1]})

    return pairs.join(texts, "node").groupBy("band", "pair").applyInArrow(link, "src long, dst long")


def group_near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The group of each of ``docs`` (doc_id, text; other columns are ignored): doc_id, class_id.

    ``class_id`` is the smallest ``doc_id`` in the group.  Texts are in one group
    if a chain of links joins them; texts with the same words always are.  A null
    text, or one without words, is alone.  A row without ``doc_id`` gets the class
    of its text, null if no row of the class has an id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(describe_texts(docs))
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"))
    in_bands = cut_lineage(nodes.select("node", F.col("first.doc_id").alias("doc_id"),
                                        F.explode("first.bands").alias("band")))
    sizes = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(in_bands.join(sizes, "band"))
    texts = cut_lineage(texts_of(docs, shared.select("node", "doc_id").distinct()))

    popular = shared.groupBy("node").agg(F.sum("size").alias("met"))
    leaders = shared.join(popular, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("leader"))
    tried = cut_lineage(_ordered(shared.join(leaders, "band").select(
        F.col("leader.node").alias("src"), F.col("node").alias("dst"))))
    links = cut_lineage(verified(tried, texts, min_similarity))

    # What is left: nodes that share a band but no group.
    grouped = (shared.select("band", "node", "size").join(_labels(links), "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    mixed = grouped.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    apart = cut_lineage(grouped.join(mixed.select("band"), "band"))
    small = apart.where(F.col("size") <= PAIRED_NODES)
    left = small.select("band", F.col("node").alias("src"), F.col("label").alias("src_label"))
    right = small.select("band", F.col("node").alias("dst"), F.col("label").alias("dst_label"))
    rest = _ordered(left.join(right, "band").where("src < dst and src_label != dst_label").select("src", "dst"))
    paired = verified(rest.join(tried, ["src", "dst"], "left_anti"), texts, min_similarity)
    blocked = linked_in_blocks(apart.where(F.col("size") > PAIRED_NODES), texts, min_similarity)
    label = _labels(cut_lineage(links.unionByName(paired).unionByName(blocked)))

    named = cut_lineage(described.select("doc_id", "node").join(label, "node", "left")
                        .withColumn("label", F.coalesce("label", "node")).select("doc_id", "label"))
    classes = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return named.join(classes, "label", "left").select(
        "doc_id", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of two different nodes once."""
    return (pairs.where("src != dst")
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


def _labels(links: DataFrame) -> DataFrame:
    """node and label of every node that has a link."""
    edges = undirected_edges(links)
    return connected_components(edges.select(F.col("src").alias("id")), edges).withColumnRenamed("id", "node")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without near-duplicates of a document of smaller id.

    Rows that repeat both id and text are kept once; rows without an id are all kept.
    """
    groups = cut_lineage(group_near_duplicates(docs))
    gone = groups.where("doc_id != class_id").select("doc_id").distinct()
    twice = maybe_broadcast(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = docs.join(maybe_broadcast(gone), "doc_id", "left_anti")
    repeated = kept.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(twice, "doc_id", "left_anti").unionByName(repeated).select(docs.columns)
