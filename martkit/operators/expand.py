"""Turning counted rows back into repeated rows.

A row with count n becomes n identical rows. Counts are cut into chunks that are spread over tasks
before they expand, so one hot group of copies does not make a single task produce all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, spread: int | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count of 0 or NULL vanish)."""
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    chunks = df.where(n > 0)
    chunks = chunks.select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_c"))
    spark = df.sparkSession
    # A fixed number of partitions: merging them by their size would gather chunks, which are small until they expand.
    parts = spread or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunks = chunks.repartition(parts, "_c", *cols)
    sizes = F.least(F.col("_n") - F.col("_c") * chunk, F.lit(chunk)).cast("int")
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1), sizes)).alias("_i")).select(*cols)
