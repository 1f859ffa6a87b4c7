"""Database tables over JDBC.

Reads can be split into parallel range scans on a numeric column; without bounds a table is read
by one task, which is only acceptable for small tables. Writes replace a table by truncating it
(keeping its definition) and inserting in batches from every partition. A JDBC overwrite is not
atomic and must never target a table that the same plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` range scans when a column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", fetchsize)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    column_types: str | None = None,
) -> None:
    """Write ``df`` to ``table``; ``mode="overwrite"`` truncates and refills it."""
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batchsize)
        .option("truncate", True)
    )
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc_split(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel range scans on numeric ``column``.

    The bounds come from one ``min``/``max`` query run in the database (a single row), so the
    split follows the data instead of guessed constants. Rows outside the bounds or with a NULL
    ``column`` still land in the first or last range, as Spark's JDBC source guarantees.
    """
    bounds = read_jdbc(
        spark, url, f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds", properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table, properties, fetchsize=fetchsize)
    return read_jdbc(
        spark, url, table, properties, column, int(bounds["lo"]), int(bounds["hi"]) + 1, num_partitions, fetchsize
    )
