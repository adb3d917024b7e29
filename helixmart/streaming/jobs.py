"""Streaming maintenance of evidence tables with Structured Streaming.

Every query reads Parquet deliveries as a file stream (files in arrival
order, a number of files or bytes per micro-batch), keeps its progress and state
in a checkpoint under the shared work folder, and can be stopped and
restarted at any point: the checkpoint replays an unfinished batch, and sinks
are idempotent per batch id.  ``run_available`` processes everything present
and stops, which is how a scheduled job drives a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.sources.tables import is_file
from helixmart.streaming.changelog import batch_writer, compact, read_latest


#: Files are read together up to this size, so that many small ones do not cost a micro-batch each.
BATCH_BYTES = 64 * 1024 * 1024


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under the folder ``path`` (or the one file ``path``) as a stream of rows.

    Without ``files_per_batch``, a micro-batch takes files of about ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_file(spark, path):  # a folder may be named like a file
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(query_builder) -> None:
    """Start a stream with an available-now trigger and wait until it has drained its input."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def evidence_summary_stream(events: DataFrame) -> DataFrame:
    """Running per-pair summary: count, best and mean score, distinct sources."""
    return events.groupBy(F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id")).agg(
        F.count(F.lit(1)).alias("evidence_count"),
        F.max("score").alias("max_evidence_score"),
        F.avg("score").alias("avg_evidence_score"),
        F.collect_set("datasourceId").alias("evidence_sources"))


def streaming_evidence_summary(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Maintain the per-pair evidence summary from an evidence stream; return the table."""
    events = file_stream(spark, source, schema, files_per_batch)
    agg = evidence_summary_stream(events.select("targetId", "diseaseId", "datasourceId", "score"))
    run_available(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out)))
    compact(spark, out, ["target_id", "disease_id"])
    latest = read_latest(spark, out, ["target_id", "disease_id"])
    return latest.select("target_id", "disease_id", "evidence_count", "max_evidence_score",
                         "avg_evidence_score", F.array_sort("evidence_sources").alias("evidence_sources"))


def streaming_evidence_dedup(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Append each evidence id once to a Parquet table, across batches and restarts."""
    events = file_stream(spark, source, schema, files_per_batch)
    first = events.select("id", F.col("sourceId").alias("source_id"), F.col("targetId").alias("target_id"),
                          F.col("diseaseId").alias("disease_id"), "score", "date").dropDuplicates(["id"])
    run_available(first.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.parquet(out)


def streaming_delivery_upsert(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Keep, per delivered id, the version with the greatest ``updatedAt`` seen so far."""
    events = file_stream(spark, source, schema, files_per_batch)
    newest = (events.groupBy("ID")
              .agg(F.max_by(F.struct("updatedAt", "Score", "TARGETID", "DiseaseId"), F.col("updatedAt")).alias("v"))
              .select("ID", "v.*"))
    run_available(newest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out)))
    compact(spark, out, ["ID"])
    return read_latest(spark, out, ["ID"]).select("ID", "updatedAt", "Score", "TARGETID", "DiseaseId")


def streaming_daily_delivery_counts(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Delivered rows per UTC day of update and source; late rows correct their own day.

    No watermark: the state holds one count per (day, source), which grows
    with the calendar rather than with the data, so no late row is dropped.
    """
    events = file_stream(spark, source, schema, files_per_batch)
    counts = (events.groupBy(F.window("updatedAt", "1 day").alias("w"), F.col("SOURCEID").alias("source"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.to_date(F.col("w.start")).alias("day"), "source", "rows"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(batch_writer(out)))
    compact(spark, out, ["day", "source"])
    return read_latest(spark, out, ["day", "source"]).select("day", "source", "rows")
