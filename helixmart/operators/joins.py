"""Joins against dimension tables with a checked broadcast.

Spark broadcasts a side by itself where it estimates it below its own threshold.
Estimates grow with the files behind a side, so a larger one may still be
small: it is broadcast if a distributed count of its rows and encoded bytes
proves it.  Otherwise the join stays a shuffle join and adaptive execution splits
skewed fact partitions.  The count scans only the (pruned, filtered) dimension side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True if ``df`` has at most ``max_rows`` rows of at most ``max_bytes`` JSON-encoded."""
    probe = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))),
                   F.lit(0)).alias("bytes"),
    ).first()
    return probe["n"] <= max_rows and probe["bytes"] <= max_bytes


def estimated_small(df: DataFrame) -> bool:
    """True if Spark's own estimate lets it broadcast ``df`` without a hint."""
    threshold = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    try:
        return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    except ValueError:  # joins multiply estimates, up to more digits than Python reads
        return False


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if it needs one and passes ``fits_broadcast``, else unchanged."""
    return F.broadcast(df) if not estimated_small(df) and fits_broadcast(df, max_rows, max_bytes) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting the dimension only if proven small."""
    return fact.join(maybe_broadcast(dim, max_rows, max_bytes), on, how)
