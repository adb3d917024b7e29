"""Per-pair evidence summary.

One shuffle on the pair key.  Count, max and mean are combined map-side
(partial aggregation), so a hot pair sends one partial row per map task, not
its evidence rows.  The details list is exact and uncapped by design: it holds
one element per evidence row of the pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR = ("target_id", "disease_id")


def sorted_distinct(c: str | Column) -> Column:
    """Sorted distinct non-NULL values; ``[]`` when every value is NULL."""
    return F.array_sort(F.collect_set(c))


def evidence_summary_aggs(details: bool = True) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("evidence_count"),
        F.max("score").alias("max_evidence_score"),
        F.avg("score").alias("avg_evidence_score"),
        sorted_distinct("datasource").alias("evidence_sources"),
    ]
    if details:
        aggs.append(F.sort_array(F.collect_list(F.struct(
            F.col("datasource").cast("string").alias("datasource"),
            F.col("score").cast("double").alias("score"),
            F.col("date").cast("date").alias("date")))).alias("evidence_details"))
    return aggs


def evidence_summary(evidence: DataFrame, keys=PAIR, details: bool = True) -> DataFrame:
    """Summarize staged evidence per key (NULL keys form their own groups).

    ``evidence`` needs ``datasource``, ``score`` and ``date`` besides the keys.
    """
    return evidence.groupBy(*keys).agg(*evidence_summary_aggs(details))
