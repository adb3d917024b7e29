"""Landing a release and taking stock of it.

A release lands as one Parquet folder per dataset under ``<out>/<version>/``,
evidence split into ``sourceId=<name>`` folders, so later jobs prune whole
source folders and every version keeps its own path.  Executors move the
rows; the driver only handles per-dataset status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.sources.tables import DATASETS, dataset_path, path_exists, scan_flat, scan_partitioned

EVIDENCE_FOLDER = "sourceId"


def ingest_release(spark: SparkSession, source_root: str, version: str, out: str,
                   datasets=("all",), sources: dict | None = None) -> DataFrame:
    """Land the chosen datasets (or all) of a release under ``<out>/<version>/<dataset>``.

    ``sources`` maps a landed dataset name to the source dataset it is read
    from when the two differ.  A version path that already exists is never
    overwritten: that dataset fails.  A dataset that fails is reported with
    ``ok`` false and 0 rows; the others still land.  ``rows_written`` is read back
    from the landed files.
    """
    chosen = list(DATASETS) if "all" in datasets else list(datasets)
    report = []
    for name in chosen:
        target = f"{out.rstrip('/')}/{version}/{name}"
        source = (sources or {}).get(name, name)
        try:  # files may have columns and, between evidence folders, types of their own
            df = (scan_partitioned(spark, source_root, source, EVIDENCE_FOLDER) if name == "evidence"
                  else scan_flat(spark, source_root, source))
            if name == "evidence" and EVIDENCE_FOLDER in df.columns:
                # One folder per source, without a shuffle: evidence is wide, and every task writes
                # what it read.  A source with a third of the rows spreads over a third of them or more.
                df.write.mode("errorifexists").partitionBy(EVIDENCE_FOLDER).parquet(target)
            else:
                df.write.mode("errorifexists").parquet(target)
            expected = df.count()
            written = spark.read.parquet(target).count()
            report.append((name, written, written == expected))
        except Exception:
            report.append((name, 0, False))
    return spark.createDataFrame(report, "dataset string, rows_written bigint, ok boolean")


def release_inventory(spark: SparkSession, release_root: str, datasets=DATASETS) -> DataFrame:
    """Rows per dataset, and per evidence source folder; a missing dataset shows NULL counts."""
    parts = []
    for name in datasets:
        path = dataset_path(spark, release_root, name)
        if not path_exists(spark, path):
            parts.append(spark.createDataFrame([(name, None, None)], "dataset string, source string, row_count bigint"))
            continue
        if name == "evidence":
            df = scan_partitioned(spark, release_root, name, EVIDENCE_FOLDER)
            parts.append(df.groupBy(F.col(EVIDENCE_FOLDER).cast("string").alias("source"))
                         .agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("dataset"), "source", "row_count"))
        else:
            parts.append(scan_flat(spark, release_root, name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("dataset"), F.lit(None).cast("string").alias("source"),
                                 "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evidence_by_source_folder(spark: SparkSession, release_root: str, sources) -> DataFrame:
    """Typed evidence of the chosen source folders only, with the folder name as a column.

    The folder filter is a partition filter, so other folders are never listed
    or read (and it is pushed into the scan for a single-file table).
    """
    from helixmart.functions.fields import extract_field
    from helixmart.plans.staging import EVIDENCE_FIELDS

    raw = scan_partitioned(spark, release_root, "evidence", EVIDENCE_FOLDER)
    chosen = raw.where(F.col(EVIDENCE_FOLDER).isin(list(sources)))
    return chosen.select(F.col(EVIDENCE_FOLDER).cast("string").alias("source_folder"),
                         *[extract_field(chosen, src, dtype).alias(name) for name, src, dtype in EVIDENCE_FIELDS])
