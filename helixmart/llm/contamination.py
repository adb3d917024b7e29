"""Find benchmark items inside training documents by fingerprints of item-sized windows.

A window of a document is compared with the items of its length, and a document
shorter than an item as a whole.  Both have a SimHash of 256 bits: each word votes
on every bit.  Fingerprints are cut into 32 bytes, each with an index; two
fingerprints at most 63 bits apart have a byte where they differ in one bit at
most, so lookups of each byte and its neighbours miss none of them.  Pairs within
that radius are verified by the exact similarity of their weighted five-word shingles.

At a similarity of 0.8 up to a ninth of the words can differ, all at one end.  Such
fingerprints are 39 bits apart on average, with a standard deviation of 6.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.shingles import SHINGLE_WORDS, Words, hash_shingles, hash_words, mix, slices
from helixmart.llm.workers import task
from helixmart.operators.joins import maybe_broadcast
from helixmart.session import cut_lineage

MIN_SIMILARITY = 0.8
#: Bytes of a fingerprint; the search radius is one bit less than twice as many.
FINGERPRINT_BYTES = 32
#: What turns a byte into itself and into those one bit away.
NEIGHBOURS = np.array([0, *(1 << bit for bit in range(8))], np.uint8)
#: Pairs of fingerprints compared at once, about.
PAIRS_AT_ONCE = 1 << 20
#: Items searched for in one pass over the documents; their index goes to every worker.
ITEMS_A_PASS = 50_000

FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def word_votes(words: np.ndarray) -> np.ndarray:
    """The votes of each hashed word, +1 or -1 on every bit."""
    lanes = np.stack([mix(words + np.uint64(lane)) for lane in range(1, FINGERPRINT_BYTES // 8 + 1)], axis=1)
    bits = np.unpackbits(np.ascontiguousarray(lanes).view(np.uint8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over joint weight of two arrays of shingles, each weighing as often as it occurs."""
    shingles, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(which[:len(a)], minlength=len(shingles))
    in_b = np.bincount(which[len(a):], minlength=len(shingles))
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


@dataclass
class ItemsOfLength:
    """Items of one number of words, with an index of their fingerprints by each byte."""

    ids: list[int]
    shingles: list[np.ndarray]
    prints: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.prints, axis=0, kind="stable")
        values = np.arange(257)
        ordered = np.take_along_axis(self.prints, self.order, axis=0)
        self.starts = np.stack([np.searchsorted(ordered[:, k], values) for k in range(FINGERPRINT_BYTES)])

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs of fingerprints fewer bits apart than twice their bytes."""
        step = max(1, PAIRS_AT_ONCE // (FINGERPRINT_BYTES * len(NEIGHBOURS) + len(self.ids)))
        found = [self._near(prints[at:at + step], at) for at in range(0, len(prints), step)]
        return np.concatenate([window for window, _ in found]), np.concatenate([item for _, item in found])

    def _near(self, prints: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        byte = np.arange(FINGERPRINT_BYTES)[:, None]
        values = (prints[:, :, None] ^ NEIGHBOURS).astype(int)
        start = self.starts[byte, values].ravel()
        size = self.starts[byte, values + 1].ravel() - start
        lookup = np.repeat(np.arange(len(size)), size)  # one for each window, byte and neighbour
        nth = np.arange(len(lookup)) - np.repeat(np.cumsum(size) - size, size)
        window, byte = np.divmod(lookup // len(NEIGHBOURS), FINGERPRINT_BYTES)
        pairs = window * len(self.ids) + self.order[start[lookup] + nth, byte]
        window, item = np.divmod(np.unique(pairs), len(self.ids))
        near = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) < 2 * FINGERPRINT_BYTES
        return first + window[near], item[near]


class BenchmarkIndex:
    """The items to look for, by length.  Items of fewer words than a shingle are found where they stand word for word."""

    def __init__(self, ids: list[int], texts: list[str | None], min_similarity: float):
        self.min_similarity = min_similarity
        words = hash_words(pa.array(texts, pa.string()))
        shingles = hash_shingles(words)
        by_length: dict[int, list[int]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, count in enumerate(words.counts.tolist()):
            if count >= SHINGLE_WORDS:
                by_length.setdefault(count, []).append(i)
            elif count:
                run = int(shingles.hashes[shingles.first[i]])
                self.short.setdefault(count, {}).setdefault(run, []).append(ids[i])
        self.by_length = {
            count: ItemsOfLength(
                [ids[i] for i in of], [shingles.hashes[shingles.first[i]:shingles.first[i + 1]] for i in of],
                np.packbits(np.stack([word_votes(words.hashes[words.first[i]:words.first[i + 1]]).sum(axis=0)
                                      for i in of]) > 0, axis=1))
            for count, of in sorted(by_length.items())}
        known = [s for items in self.by_length.values() for s in items.shingles]
        self.shingles = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles >> np.uint64(42)] = True

    def search(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity) of the best window of each text and item."""
        yield from self._search_short(words)
        shingles = hash_shingles(words)
        known = np.flatnonzero(self.maybe[shingles.hashes >> np.uint64(42)])
        known = known[np.isin(shingles.hashes[known], self.shingles)]
        texts, hits = np.unique(np.searchsorted(shingles.first, known, "right") - 1, return_counts=True)
        # A window this similar to an item has most shingles in common with it.
        least = self.min_similarity * (min(self.by_length, default=0) - SHINGLE_WORDS + 1)
        for text in texts[hits >= least].tolist():
            own = shingles.hashes[shingles.first[text]:shingles.first[text + 1]]
            best = self._search_text(words.hashes[words.first[text]:words.first[text + 1]], own)
            yield from ((text, *found) for found in best)

    def _search_short(self, words: Words) -> Iterator[tuple[int, int, int, int, float]]:
        for count, items in self.short.items():
            runs = hash_shingles(words, count)
            found = np.flatnonzero(np.isin(runs.hashes, np.array(list(items), np.uint64)))
            texts = np.searchsorted(runs.first, found, "right") - 1
            seen = set()
            for at, text in zip(found.tolist(), texts.tolist(), strict=True):
                for item in items[int(runs.hashes[at])]:
                    if (text, item) not in seen:
                        seen.add((text, item))
                        yield text, item, at - int(runs.first[text]), count, 1.0

    def _search_text(self, words: np.ndarray, shingles: np.ndarray) -> list[tuple[int, int, int, float]]:
        known = np.concatenate([[0], np.cumsum(np.isin(shingles, self.shingles))])
        votes = None
        best: dict[int, tuple[int, int, int, float]] = {}
        for count, items in self.by_length.items():
            size = min(count, len(words))  # a shorter text is its own window
            n = size - SHINGLE_WORDS + 1
            starts = np.flatnonzero(known[n:] - known[:-n] >= self.min_similarity * (count - SHINGLE_WORDS + 1))
            if not len(starts):
                continue
            if votes is None:
                votes = np.concatenate([np.zeros((1, FINGERPRINT_BYTES * 8), np.int32),
                                        np.cumsum(word_votes(words), axis=0, dtype=np.int32)])
            prints = np.packbits(votes[starts + size] - votes[starts] > 0, axis=1)
            for window, item in zip(*items.within_radius(prints), strict=True):
                start = int(starts[window])
                similarity = weighted_similarity(shingles[start:start + n], items.shingles[item])
                key = (count, int(item))
                if similarity >= self.min_similarity and (key not in best or similarity > best[key][3]):
                    best[key] = (items.ids[item], start, size, similarity)
        return list(best.values())


def find_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
               items_a_pass: int = ITEMS_A_PASS) -> DataFrame:
    """Where ``docs`` (doc_id, text) hold items of ``benchmark`` (item_id, text); other columns are ignored.

    Returns a row for each document and item found in it: doc_id, item_id,
    first_word and n_words of the most similar window, and its similarity.  A text
    shorter than an item is found if it is similar enough as a whole.  Null
    and empty texts hold nothing; a repeated row is found as often as it comes.
    A benchmark of over ``items_a_pass`` items is searched for in several passes.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // items_a_pass))

    def one_pass(number: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        ids, texts = [r["item_id"] for r in mine], [r["text"] for r in mine]
        sent = docs.sparkSession.sparkContext.broadcast((ids, texts))
        held: list[BenchmarkIndex] = []

        @task
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not held:
                    held.append(BenchmarkIndex(*sent.value, min_similarity))
                for part in slices(batch):
                    rows = [(part["doc_id"][text].as_py(), *found)
                            for text, *found in held[0].search(hash_words(part["text"]))]
                    columns = list(zip(*rows, strict=True)) or [[]] * 5
                    kinds = [pa.int64()] * 4 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)

    return reduce(DataFrame.unionByName, [one_pass(number) for number in range(passes)])


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``.

    Rows without an id, and null or empty texts, are kept.
    """
    found = maybe_broadcast(cut_lineage(find_items(docs, benchmark).select("doc_id").distinct()))
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
