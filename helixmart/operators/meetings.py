"""Pairs that meet through something else: genes through a publication, drugs and diseases through a gene.

All on one side meet all on the other, which makes far more meetings than there
are links.  So both sides are dealt into blocks, and only lists of members
travel: every meeting of a pair comes about in the one task that sums it up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Meetings that come about in one task, about.
TASK_MEETINGS = 1_000_000


def _block(member: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(member), F.lit(blocks)).cast("int")


def _in_blocks(links: DataFrame, member: str, values: list[str], blocks: int, name: str) -> DataFrame:
    """Per ``via``, its members as a list of blocks, each with the list of ``values`` of its members."""
    listed = F.collect_list(F.struct(*values) if len(values) > 1 else F.col(values[0]))
    return (links.groupBy("via", _block(member, blocks).alias("block")).agg(listed.alias("members"))
            .groupBy("via").agg(F.collect_list(F.struct("block", "members")).alias(name)))


def blocks_needed(left: DataFrame, right: DataFrame, task_meetings: int) -> int:
    """Blocks for each side so that two of them have about ``task_meetings`` meetings."""
    sizes = left.groupBy("via").agg(F.count(F.lit(1)).alias("l")).join(right.groupBy("via").agg(F.count(F.lit(1)).alias("r")), "via")
    meetings = sizes.agg(F.sum(F.col("l") * F.col("r"))).first()[0] or 0
    return max(1, math.ceil(math.sqrt(meetings / task_meetings)))


def member_lists(left: DataFrame, right: DataFrame, blocks: int) -> DataFrame:
    """Who meets through each ``via``, for each two ``blocks``: via, row, column, lefts and rights.

    ``left`` has via and a, ``right`` has via, b and perhaps more, which then goes along with b.
    """
    lefts = _in_blocks(left, "a", ["a"], blocks, "l")
    rights = _in_blocks(right, "b", [c for c in right.columns if c != "via"], blocks, "r")
    return (lefts.join(rights, "via").select("via", "r", F.inline("l").alias("row", "lefts"))
            .select("via", "row", "lefts", F.inline("r").alias("column", "rights")))


def together(lists: DataFrame, blocks: int) -> DataFrame:
    """``lists`` with those of the same two blocks in one task."""
    tasks = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks ** 2)
    return lists.repartition(tasks, "row", "column")


def new_pairs(left: DataFrame, right: DataFrame, known: DataFrame, *results: Column) -> DataFrame:
    """Each a and b that meet and aren't ``known`` (a, b), with ``results``: aggregates over the ``via`` and ``score`` of their meetings.

    ``left`` has via and a, ``right`` has via, b and score; both have each link once.
    """
    blocks = blocks_needed(left, right, TASK_MEETINGS)
    # Known pairs go where their meetings come about; aggregates leave out their empty via and score.
    apart = known.select(F.lit(None).cast("string").alias("via"), _block("a", blocks).alias("row"), F.array("a").alias("lefts"),
                         _block("b", blocks).alias("column"), F.array(F.struct("b", F.lit(None).cast("double").alias("score"))).alias("rights"))
    lists = together(member_lists(left, right, blocks).unionByName(apart), blocks)
    met = lists.select("via", "row", "column", "rights", F.explode("lefts").alias("a")).select("via", "row", "column", "a", F.inline("rights"))
    return (met.groupBy("row", "column", "a", "b").agg(F.count_if(F.col("via").isNull()).alias("known"), *results)
            .where("known = 0").drop("row", "column", "known"))
