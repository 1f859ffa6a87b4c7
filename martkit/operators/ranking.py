"""Ordering operators: top-k reports and 1-based positions in a total order.

``top_k`` keeps the per-partition k best rows and merges them (Spark's TakeOrderedAndProject), so
it never sorts the whole input. ``with_position`` numbers every row without moving all rows into
one partition: it sorts by range partitioning, pins the sorted partitions with a reliable
checkpoint, counts rows per partition and adds each partition's offset from a table whose size is
bounded by the number of partitions. ``with_running_totals`` and ``with_count_below`` do the same for
sums and for ranks by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import require_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which should be a total order)."""
    return df.orderBy(*order).limit(k)


def _pinned_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``order`` and pinned, with each row's partition and its place in it."""
    require_checkpoint_dir(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    return sorted_rows.checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: each row's 1-based place in ``order`` (which must be total)."""
    pinned = _pinned_in_order(df, order)
    # One row per partition of the sorted data: bounded by the partition count, so the running
    # sum below may use a single-partition window and the offsets may be broadcast.
    per_part = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = pinned.join(F.broadcast(offsets), "_part")
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return numbered.select(position.alias(name), *[F.col(c) for c in df.columns])


def with_running_totals(df: DataFrame, order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """``df`` with, for each name in ``totals``, its value summed over all rows before this one in ``order``.

    ``order`` must be total, and the values exact numbers without NULLs. Each sorted partition is
    summed by itself and then shifted by the sums of those before it, so no task sees more than one
    partition's rows.
    """
    pinned = _pinned_in_order(df, order)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = pinned.groupBy("_part").agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    shifts = per_part.select("_part", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    above = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = pinned.select("*", *[F.coalesce(F.sum(value).over(above), F.lit(0)).alias(name) for name, value in totals.items()])
    shifted = summed.join(F.broadcast(shifts), "_part")
    return shifted.select(*[F.col(c) for c in df.columns], *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])


def with_count_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the number of its rows whose ``value`` is strictly lower. Rows without a ``value`` drop out."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    below = with_running_totals(counts, [F.col(value)], {name: F.col("_n")}).select(value, name)
    return df.join(below, value).select(*df.columns, F.col(name).cast("bigint").alias(name))
