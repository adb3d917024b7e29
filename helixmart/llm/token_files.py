"""Write the token ids of a corpus to compressed files that can be searched in place.

Documents are written in ascending ``doc_id`` order.  Each file holds one shard:
the wavelet matrix of up to ``SHARD_TOKENS`` ids (more only if one document is
longer) and the documents it covers.  Spark's Parquet writer commits the files,
so a lost executor leaves no half-written shard, and any store that Spark
reaches can hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixmart.llm.encoding import text_encoder
from helixmart.llm.wavelet import WaveletMatrix
from helixmart.llm.workers import task
from helixmart.session import new_run_folder

END_ID = 2
SHARD_TOKENS = 4_000_000

#: ``part`` and ``first_token`` place a shard: its ids follow those of all earlier parts and
#: of the ``first_token`` ids before it in its own.
SHARD = pa.schema([
    ("part", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
])
SHARD_DDL = ("part long, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
             "zeros array<long>, planes array<binary>, ones array<binary>")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids to a new ``folder``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Documents without a ``doc_id`` come first, repeated rows next to each other.
    """
    @task
    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        width = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        encoded: list[np.ndarray] = []
        held = 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(encoded)
            matrix = WaveletMatrix.build(ids, width)
            row = [part, first, len(ids), doc_ids, [len(x) for x in encoded], matrix.zeros,
                   [p.tobytes() for p in matrix.planes], [o.tobytes() for o in matrix.ones]]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARD, strict=True)],
                                              schema=SHARD)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"], end_id), strict=True):
                encoded.append(ids)
                doc_ids.append(doc_id)
                held += len(ids)
                if held >= shard_tokens:
                    yield shard()
                    first, held, doc_ids, encoded = first + held, 0, [], []
        if encoded:
            yield shard()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(shards, SHARD_DDL).write.option("maxRecordsPerFile", 1)
     .option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder, with the ``start`` of each in the whole corpus.

    One row for each part of the writing job goes through a single window; there
    are as many as that job had partitions.
    """
    shards = spark.read.schema(SHARD_DDL).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
              .select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start")))
    return (shards.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("part_start") + F.col("first_token")).drop("part_start"))


def document_checksums(shards: DataFrame) -> DataFrame:
    """Per document of ``read_token_files``: doc_id, start, n_tokens and ids_crc32, from the decoded ids."""
    @task
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                ids = WaveletMatrix.load(row["n_tokens"], row["planes"], row["zeros"], row["ones"]).values().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.select("start", "n_tokens", "doc_ids", "doc_tokens", "zeros", "planes", "ones")
            .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def count_token(shards: DataFrame, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, read off the bit planes: start, n."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [WaveletMatrix.load(*(part.as_py() for part in parts)).rank(token, parts[0].as_py())
                     for parts in zip(*(batch[c] for c in ("n_tokens", "planes", "zeros", "ones")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["start"], pa.array(found, pa.int64())], names=["start", "n"])

    return shards.select("start", "n_tokens", "zeros", "planes", "ones").mapInArrow(count, "start long, n long")


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files, written and read back."""
    folder = new_run_folder(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return document_checksums(read_token_files(spark, folder))
