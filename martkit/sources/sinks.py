"""Sinks that replace a table without deleting anything.

Every write goes to a fresh ``run=<run id>`` folder under the table's folder and only becomes
visible once its ``_SUCCESS`` file is there; the newest committed run is the current
table. A job that stops half way leaves no visible partial table, a rerun simply commits a newer
run, and readers never see a mix of two runs. Old runs are kept for the operator's retention
policy to expire.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martkit.session import new_run_id, output_root
from martkit.sources.jdbc import read_jdbc, read_jdbc_split, write_jdbc

RUN_PREFIX = "run="


def write_snapshot(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    max_records_per_file: int | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write ``df`` as a new run of the table at ``target`` and return that run's path.

    ``max_records_per_file`` caps rows per output file, so large partitions become several
    files of bounded size instead of one huge file per task. ``check`` gets the rows as written and
    raises an error if they are wrong; such a run stays in its folder but is never committed.
    """
    path = f"{target.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if check:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.save(path)
    if check:
        check(df.sparkSession.read.format(fmt).load(path))
        marker = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        marker.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(marker).close()
    return path


def subfolders(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Paths of the folders in ``target`` whose names start with ``prefix``, sorted by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()] if fs.exists(path) else []
    return [str(p.toString()) for p in sorted(found, key=lambda p: p.getName()) if p.getName().startswith(prefix)]


def committed_runs(spark: SparkSession, target: str) -> list[str]:
    """Paths of the committed runs of ``target``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [run for run in subfolders(spark, target, RUN_PREFIX) if fs.exists(path(run, "_SUCCESS"))]


def read_current(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current (newest committed) run of the table at ``target``."""
    runs = committed_runs(spark, target)
    if not runs:
        raise FileNotFoundError(f"no committed run under {target}")
    return spark.read.format(fmt).load(runs[-1])


def save_report(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    out: str | None = None,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write ``df`` as the new current run of report ``name`` and return it as read back.

    The catalog's view ``name`` then shows this run, so readers find the current report by its name.
    If ``check`` raises an error on the written rows, the report's previous run stays the current one.
    """
    path = write_snapshot(df, f"{output_root(spark, out)}/{name}", partition_by, max_records_per_file=max_records_per_file, check=check)
    written = spark.read.parquet(path)
    # Keep the producer's column order (partition columns come back last otherwise).
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}`")
    return written.select(*df.columns)


@dataclass
class FolderStore:
    """Publishes tables as Parquet runs under a shared folder."""

    root: str

    def replace(self, spark: SparkSession, df: DataFrame, name: str) -> None:
        write_snapshot(df, f"{self.root.rstrip('/')}/{name}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_current(spark, f"{self.root.rstrip('/')}/{name}")

    def exists(self, spark: SparkSession, name: str) -> bool:
        return bool(committed_runs(spark, f"{self.root.rstrip('/')}/{name}"))


@dataclass
class JdbcStore:
    """Publishes tables to a database over JDBC (truncate and refill).

    ``read_partitions`` gives fixed (column, lower, upper, partitions) range reads per table;
    ``split_reads`` gives (column, partitions) for range reads whose bounds are fetched first.
    Tables in neither are read by a single task.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    read_partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)
    split_reads: dict[str, tuple[str, int]] = field(default_factory=dict)

    def replace(self, spark: SparkSession, df: DataFrame, name: str) -> None:
        write_jdbc(df, self.url, name, mode="overwrite", properties=self.properties)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name in self.read_partitions:
            column, lower, upper, parts = self.read_partitions[name]
            return read_jdbc(spark, self.url, name, self.properties, column, lower, upper, parts)
        if name in self.split_reads:
            column, parts = self.split_reads[name]
            return read_jdbc_split(spark, self.url, name, column, parts, self.properties)
        return read_jdbc(spark, self.url, name, self.properties)

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            read_jdbc(spark, self.url, f"(SELECT * FROM {name} WHERE 1 = 0) probe", self.properties).schema
        except Exception:
            return False
        return True


def default_store(spark: SparkSession, out: str | None = None) -> FolderStore:
    """The folder store under the job's output root."""
    return FolderStore(f"{output_root(spark, out)}/published")
