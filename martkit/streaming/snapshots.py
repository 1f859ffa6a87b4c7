"""Tables that a stream keeps current, written as one plain Parquet snapshot for each micro-batch.

A batch is merged with the snapshot of the batch before it and written to ``batch=<id>`` below the
table's folder. Spark's checkpoint alone decides which batch comes next. A batch repeated after a
restart starts from the same earlier snapshot, so it gives the same table again.

Each batch rewrites the table: let batches grow with it, by a longer trigger interval or more files.
Older snapshots stay for readers that still use them, until a retention policy removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.dedup import Order, keep_first
from martkit.sources.sinks import read_current, subfolders, write_snapshot

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/batch={batch_id:012d}"


def replace_rows(keys: Sequence[str]) -> Merge:
    """A merge in which a changed row takes the place of the earlier row with the same ``keys``."""

    def merge(earlier: DataFrame, changed: DataFrame) -> DataFrame:
        both = earlier.withColumn("_changed", F.lit(0)).unionByName(changed.withColumn("_changed", F.lit(1)))
        return keep_first(both, list(keys), [Order("_changed", descending=True)]).select(*changed.columns)

    return merge


def write_batch(changed: DataFrame, batch_id: int, target: str, merge: Merge | None = None) -> DataFrame:
    """Merge one micro-batch into the table at ``target`` and return the table as written.

    Without ``merge`` the rows are the whole new table.
    """
    spark = changed.sparkSession
    table = merge(read_current(spark, _folder(target, batch_id - 1)), changed) if merge and batch_id else changed
    return spark.read.schema(table.schema).parquet(write_snapshot(table, _folder(target, batch_id)))


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The table as of the newest batch that was written whole."""
    for folder in reversed(subfolders(spark, target, "batch=")):
        try:
            return read_current(spark, folder)
        except FileNotFoundError:
            continue  # this batch was stopped half way
    raise FileNotFoundError(f"no finished batch under {target}")
