"""Pack tokenized documents into fixed-length training sequences with little padding.

Lengths are packed, not documents.  A histogram of the piece lengths has at
most as many bins as a sequence has tokens, whatever the size of the corpus.
Its lengths are placed longest first, each into the emptiest packs that have
room; a pack is a pattern of lengths with a count of the sequences that follow
it.  Then each piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.llm.encoding import text_encoder
from helixmart.llm.positions import number_rows
from helixmart.llm.workers import task
from helixmart.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 1

PIECES = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long"
PLACES = "length long, from_rank long, to_rank long, each long, from_sequence long, offset long"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                  capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut each into pieces of at most ``capacity`` tokens.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    ``ids`` holds a piece's tokens, the lowest byte first: two bytes for each if the
    vocabulary fits, else four.  ``ids_crc32`` is the checksum of these ids at four bytes each.
    """
    @task
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"], end_id), strict=True):
                wide = ids.astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    checksum = zlib.crc32(wide[start:start + capacity])
                    rows.append((doc_id, start, len(piece), piece.tobytes(), checksum, len(ids)))
            names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if name == "ids" else pa.int64())
                 for name, c in zip(names, columns, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_lengths(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, as (lengths, number of sequences), that hold ``counts`` pieces of each length.

    The work depends on the number of different lengths, not on the counts.
    """
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by the room left
    for length in sorted(counts, reverse=True):
        left, room = counts[length], capacity
        while left and room >= length:
            if not packs[room]:
                room -= 1
                continue
            lengths, count = packs[room].pop()
            used = min(count, left)
            if used < count:
                packs[room].append((lengths, count - used))
            packs[room - length].append(((*lengths, length), used))
            left -= used
        most = capacity // length
        for each, number in ((most, left // most), (left % most, 1)):
            if each and number:
                packs[capacity - each * length].append(((length,) * each, number))
    return [pack for same_room in packs.values() for pack in same_room]


def places_by_rank(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Which ranks of each length go where: (length, from_rank, to_rank, each, from_sequence, offset).

    Of the ranks from ``from_rank`` up to ``to_rank``, ``each`` at a time share a sequence.
    """
    places, rank, sequence = [], Counter(), 0
    for lengths, number in patterns:
        offset = 0
        for length, each in sorted(Counter(lengths).items(), reverse=True):
            places.append((length, rank[length], rank[length] + each * number, each, sequence, offset))
            rank[length] += each * number
            offset += each * length
        sequence += number
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` there to ``pieces`` (with a ``length``).

    Both are gapless from 0.  ``pieces`` must be materialized.  The driver holds
    the histogram of lengths and the patterns; ``capacity`` bounds both.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    rows = places_by_rank(pack_lengths(counts, capacity))
    places = pieces.sparkSession.createDataFrame(rows, PLACES)
    ranked = number_rows(pieces, "length", "rank")
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    nth = F.col("rank") - F.col("from_rank")
    return (ranked.withColumnRenamed("length", "piece_length")
            .join(F.broadcast(places), (F.col("piece_length") == F.col("length")) & inside)
            .withColumn("sequence_id", F.col("from_sequence") + F.floor(nth / F.col("each")))
            .withColumn("offset", F.col("offset") + nth % F.col("each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID,
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all ``docs`` (doc_id, text; other columns are ignored): one row for each piece.

    ``start`` and ``length`` give the piece within its document's ``doc_tokens``
    ids, ``ids`` holds the piece's own (see ``cut_documents``),
    ``sequence_id`` and ``offset`` say where it lies.  Repeated rows are packed as often as they come; a null or empty text
    is its end id alone; an empty table gives no rows.
    """
    return pack_pieces(cut_lineage(cut_documents(docs, tokenizer_path, end_id, capacity)), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, the ids of each piece in the last column."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select(*[c for c in packed.columns if c != "ids"], "ids")
