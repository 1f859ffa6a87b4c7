"""Counting how often two items occur in one group: products in an order, or in a customer's history.

A group of m items has about m² / 2 pairs. Those of a large group are made by several tasks: its items
are dealt into slices, and each slice meets all of the group's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a group that one task pairs with the others.
SLICE_ITEMS = 1_000


def pair_counts(members: DataFrame, group: str, item: str, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """``(a, b, together)``: the number of groups that hold both items, for every pair ``a < b`` that any group holds.

    ``members`` has one row for each item of a group.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_items")).where("_items > 1")
    sized = members.select(group, item).join(sizes, group).withColumn("_slices", F.ceil(F.col("_items") / slice_items))
    dealt = sized.select(group, F.pmod(F.xxhash64(item), "_slices").alias("_slice"), F.col(item).alias("a"))
    repeated = sized.select(group, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slices") - 1)).alias("_slice"), F.col(item).alias("b"))
    pairs = dealt.join(repeated, [group, "_slice"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
