"""Keep a table in line with files that are delivered, corrected and withdrawn in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def announced_files(files: DataFrame, manifest: DataFrame, pattern: str = r".*\.parquet") -> DataFrame:
    """Each announced file and round with its ``announced`` and ``delivered`` rows, and whether it is ``complete``.

    A file is complete if all announcements of the round agree with the rows that came.
    """
    key = ["path", "round"]
    rows = files.groupBy(*key).agg(F.count(F.lit(1)).alias("delivered"))
    announced = (manifest.where(F.col("path").rlike(rf"\A(?:{pattern})\z")).groupBy(*key)
                 .agg(F.sort_array(F.collect_set("rowCount")).alias("announced"), F.count_if(F.col("rowCount").isNull()).alias("unknown")))
    delivered = F.coalesce("delivered", F.lit(0))
    complete = (F.col("unknown") == 0) & (F.size("announced") == 1) & (F.get("announced", F.lit(0)) == delivered)
    return announced.join(rows, key, "left").select(*key, "announced", delivered.alias("delivered"), complete.alias("complete"))


def held_rows(files: DataFrame, announced: DataFrame) -> DataFrame:
    """The rows of each file from the last round in which it was complete; none of it if that withdrew it."""
    last = announced.where("complete").groupBy("path").agg(F.max("round").alias("round"))
    return files.join(last, ["path", "round"]).select(
        "path", "round", "id", F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"), "score")
