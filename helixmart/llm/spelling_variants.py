"""Group the spelling variants of a corpus's words around their usual forms.

Two words are near if one inserted, deleted or replaced letter tells them apart.
Near words are found by pivotal grams.  Let the letter pairs (grams) of all words
be ordered from rare to common.  Each word is indexed under its rarest grams, its
prefix, and asks under two of these that don't overlap, its pivots.  One edit
spoils at most one pivot; the other one also stands in the near word, shifted by one
at most, and within its prefix if that word's prefix reaches as far into the common grams.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
#: One word in so many, drawn by document, loses a letter: noise that is known, to measure what is found.
NOISE = 31
#: How much more frequent a usual form is than its variant.
TIMES = 10

#: One edit touches at most two grams, so three hold two that don't overlap and a spoilt one more.
PREFIX_GRAMS = 3
#: Words that one task compares with as many others at most, on average.
BLOCK_WORDS = 50_000
#: Different words that a task counts before it hands them on.
HELD_WORDS = 300_000
#: Pairs of words compared at once.
COMPARED = 1 << 20

ENTRY = "gram string, length int, block int, asks boolean, word string, n long, reach int, places array<int>"


def count_words(docs: DataFrame, least: int = 2) -> DataFrame:
    """Words of at least ``LEAST_LETTERS`` letters in all texts with ``n``, their number, from ``least`` up.

    A to Z count as lower case.  Of each document's words, every ``NOISE``-th (by a
    checksum of document and word) has lost one letter.  A null text has no words.
    """
    word = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if not text.is_valid:
                    continue
                seed = zlib.crc32(f"{doc_id.as_py()}:".encode())
                lowered = text.as_buffer().to_pybytes().lower().decode()  # bytes lower A to Z alone
                for found, n in Counter(word.findall(lowered)).items():
                    drawn = zlib.crc32(found.encode(), seed)
                    if drawn % NOISE == 0:
                        at = drawn % len(found)
                        found = found[:at] + found[at + 1:]
                    if len(found) >= LEAST_LETTERS:
                        counts[found] += n
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def count_grams(words: DataFrame) -> dict[str, int]:
    """How often each pair of letters stands in ``words``; there are at most as many as pairs of letters."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for word in batch["word"].to_pylist():
                counts.update(map(add, word, word[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["gram", "n"])

    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {row.gram: row.n for row in grams.collect()}


def choose_pivots(costs: list[int], allowed: list[bool]) -> tuple[int, int]:
    """The places of two allowed grams that don't overlap, with the least sum of ``costs``.

    ``best`` is the cheapest gram that ends before the current one, so one walk finds the pair.
    """
    best, pair, least = None, (0, 0), None
    for place in range(2, len(costs)):
        if allowed[place - 2] and (best is None or costs[place - 2] < costs[best]):
            best = place - 2
        if allowed[place] and best is not None and (least is None or costs[best] + costs[place] < least):
            pair, least = (best, place), costs[best] + costs[place]
    return pair


def index_entries(words: DataFrame, grams: dict[str, int]) -> DataFrame:
    """For each word (word, n) the grams under which it is found, and those under which it ``asks``.

    ``length`` is that of the words to meet, ``reach`` the rank of the prefix's most common
    gram.  Grams with many words are dealt over blocks, so that every word meets every asking one once.
    """
    ranks = {gram: rank for rank, gram in enumerate(sorted(grams, key=lambda g: (grams[g], g)))}

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                own = list(map(add, word, word[1:]))
                order = [ranks[gram] for gram in own]
                reach = sorted(order)[PREFIX_GRAMS - 1]
                allowed = [rank <= reach for rank in order]
                prefix: dict[str, list[int]] = {}
                for place, gram in enumerate(own):
                    if allowed[place]:
                        prefix.setdefault(gram, []).append(place)
                draw = zlib.crc32(word.encode())
                for gram, places in prefix.items():
                    blocks = grams[gram] // BLOCK_WORDS + 1
                    rows += [(gram, len(word), block, False, word, n, reach, places)
                             for block in range(draw % blocks, blocks * blocks, blocks)]
                for place in choose_pivots([grams[gram] for gram in own], allowed):
                    blocks = grams[own[place]] // BLOCK_WORDS + 1
                    first = draw % blocks * blocks
                    rows += [(own[place], length, block, True, word, n, reach, [place])
                             for length in range(len(word) - 1, len(word) + 2) for block in range(first, first + blocks)]
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int32())]
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=[part.split()[0] for part in ENTRY.split(", ")])

    return words.select("word", "n").mapInArrow(entries, ENTRY)


class _Words:
    """Entries whose words have the same length, as a matrix of code points."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.words, self.n, self.length = table["word"], table["n"], length
        self.reach = table["reach"].to_numpy()
        self.points = np.array(table["word"].to_pylist(), f"U{length}").view(np.uint32).reshape(-1, length)
        bits = np.uint64(1) << (self.points % 61).astype(np.uint64)
        self.letters = np.bitwise_or.reduce(bits, axis=1)
        lists = table["places"].combine_chunks()
        self.place = lists.flatten().to_numpy()
        self.row = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two matrices of code points differ by exactly one edit; widths differ by one at most."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    long, short = (a, b) if a.shape[1] > b.shape[1] else (b, a)
    before = np.logical_and.accumulate(long[:, :-1] == short, axis=1).sum(axis=1)
    after = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return before + after >= short.shape[1]


def _sides(words: _Words, rows: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what stands before and after the gram at ``place`` in some of the words."""
    points = words.points[rows].astype(np.uint64)
    factors = np.multiply.accumulate(np.full(words.length, 0x9E3779B97F4A7C15, np.uint64))
    after = points[:, place + 2:]
    return points[:, :place] @ factors[:place], after @ factors[:after.shape[1]]


def _meet(asking: _Words, found: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of near words that share a pivot at the same place, or one apart if a letter is missing before it."""
    step = max(1, COMPARED // asking.length)
    for shift in {0, found.length - asking.length}:
        for place in np.unique(asking.place):
            asks, has = asking.row[asking.place == place], found.row[found.place == place + shift]
            if not len(has):
                continue
            asks_before, asks_after = _sides(asking, asks, place)
            has_before, has_after = _sides(found, has, place + shift)
            size = max(1, COMPARED // len(has))
            for at in range(0, len(asks), size):
                some = asks[at:at + size]
                # One edit changes at most two of the letters that a word has, and leaves one side of the pivot alone.
                close = np.bitwise_count(asking.letters[some][:, None] ^ found.letters[has]) <= 2
                close &= asking.reach[some][:, None] <= found.reach[has]
                a, b = np.nonzero(close)
                same = (asks_before[a + at] == has_before[b]) | (asks_after[a + at] == has_after[b])
                a, b = some[a[same]], has[b[same]]
                for part in range(0, len(a), step):
                    x, y = a[part:part + step], b[part:part + step]
                    near = one_edit(asking.points[x], found.points[y])
                    yield x[near], y[near]


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """All near pairs among the entries of one gram, length and block, each in both directions."""
    length, asks = key[1].as_py(), table["asks"]
    indexed, asking = table.filter(pc.invert(asks)), table.filter(asks)
    sizes = pc.utf8_length(asking["word"])
    parts = []
    if len(indexed):
        found = _Words(indexed, length)
        for size in pc.unique(sizes).to_pylist():
            other = _Words(asking.filter(pc.equal(sizes, size)), size)
            for a, b in _meet(other, found):
                if len(a):
                    left, right = other.words.take(a), found.words.take(b)
                    parts.append(pa.table({"word": left, "near": right, "n": found.n.take(b)}))
                    parts.append(pa.table({"word": right, "near": left, "n": other.n.take(a)}))
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("n", pa.int64())])
    return pa.concat_tables(parts) if parts else schema.empty_table()


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) that has near words: ``n_near``, their number, and ``best``.

    ``best`` is the most frequent of them (``near``, ``n``), the first in code-point order among equals.
    """
    entries = index_entries(words, count_grams(words))
    pairs = entries.groupBy("gram", "length", "block").applyInArrow(_compare, "word string, near string, n long")
    # A pair may be met under both pivots.  Dealt by word once, both steps stay within their task.
    return (pairs.repartition("word").groupBy("word", "near").agg(F.max("n").alias("n")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("order"), "near")).alias("best"))
            .select("word", "n_near", F.struct("best.near", (-F.col("best.order")).alias("n")).alias("best")))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Lead each of ``words`` (word, n; distinct) to its usual form.

    One row for each word: ``form`` is its most frequent near word, if that is at
    least ``times`` as frequent (``form_n``; otherwise null), and ``root`` the last word that is
    reached from form to form, the word itself if it has none.  ``n_near`` counts its near words.
    """
    words = cut_lineage(words)
    usual = F.col("best.n") >= times * F.col("n")
    forms = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.n")).alias("form_n")))
    steps = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    roots = steps
    while True:  # each round doubles the steps taken; words on the way get more frequent, so it ends soon
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(onward, "root", "left"))
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where(F.col("next").isNotNull()).isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The spelling variants among all words that occur at least twice in the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return group_variants(count_words(docs)).select("word", "form", "root", "n", "n_near", "form_n")
