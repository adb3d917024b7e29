"""A keyed table maintained from a streaming query's update output.

Without a transactional table format, each micro-batch's updated keys are
written to their own ``batch=<id>/attempt=<uuid>`` folder, and the table is
the newest version of each key across batch folders.  A batch replayed after
a failure writes a second attempt with the same rows (the checkpoint fixes a
batch's input), so readers see the same newest value per key either way and
nothing is ever deleted.  Together with the
checkpointed streaming state this gives exactly-once keyed results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.sources.tables import path_exists


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch=<batch id>/attempt=<uuid>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def _max_partition(spark: SparkSession, path: str, pattern: str, column: str):
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/{pattern}") \
            .agg(F.max(F.col(column).cast("long"))).first()[0]
    except Exception:  # no folder matches the pattern yet
        return None


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The newest version of every key: the newest snapshot plus the batches after it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema) if schema else None
    base = path.rstrip("/")
    snap = _max_partition(spark, path, "snapshot=*/run=*", "snapshot")
    batches = spark.read.option("basePath", path).parquet(f"{base}/batch=*/attempt=*")
    if snap is not None:
        batches = batches.where(F.col("batch").cast("long") > snap)
        snapshot = (spark.read.option("basePath", path).parquet(f"{base}/snapshot={snap}/run=*")
                    .withColumn("batch", F.lit(snap)).drop("snapshot", "run"))
        batches = batches.drop("attempt").unionByName(snapshot.select(*batches.drop("attempt").columns))
    cols = [c for c in batches.columns if c not in ("batch", "attempt") and c not in keys]
    newest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("batch").cast("long"))
    return (batches.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(newest.alias("_r"))
            .select(*keys, "_r.*"))


def compact(spark: SparkSession, path: str, keys: list[str], min_batches: int = 50) -> bool:
    """Fold the batches after the newest snapshot into a new snapshot, if there are enough.

    Readers then read one snapshot and the few batches after it instead of
    every batch ever written.  Nothing is deleted; old folders can be expired
    by retention.  Returns whether a snapshot was written.
    """
    last_batch = _max_partition(spark, path, "batch=*/attempt=*", "batch")
    if last_batch is None:
        return False
    snap = _max_partition(spark, path, "snapshot=*/run=*", "snapshot")
    if snap is not None and last_batch - snap < min_batches:
        return False
    if snap is None and last_batch + 1 < min_batches:
        return False
    latest = read_latest(spark, path, keys)
    latest.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/snapshot={last_batch}/run={uuid.uuid4().hex}")
    return True
