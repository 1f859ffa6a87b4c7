"""Gapless numbering of rows inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows that one task sorts at a time.
BLOCK_ROWS = 50_000


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: the row's number inside its group, from 0 without gaps.

    Rows are dealt into blocks by a hash of ``order``, which must be unique in a group. Blocks are
    numbered apart and then shifted by the sizes of the blocks before them, so a group that holds
    most rows is still spread over many tasks. ``df`` is read twice and should be pinned.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(partitions, -(-df.count() // BLOCK_ROWS))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(*groups, "_block").agg(F.count("*").alias("_size"))
    before = W.partitionBy(*groups).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    shifts = sizes.withColumn("_shift", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    place = F.row_number().over(W.partitionBy(*groups, "_block").orderBy(*order))
    placed = dealt.withColumn("_place", place).join(shifts, [*groups, "_block"])
    return placed.select(*df.columns, (F.col("_place") - 1 + F.col("_shift")).cast("bigint").alias(name))
