"""Incremental jobs over files that keep arriving in a folder.

Every job reads its source folder as a Structured Streaming file source with the declared
schema, keeps its running state in Spark's state store under ``checkpoint`` (so a restart
resumes exactly where the last committed batch ended), and writes to ``target``:

* keyed totals are merged into a snapshot for each batch (``snapshots.write_batch``), and
  ``snapshots.read_latest`` gives the current table;
* row-level ingestion uses the file sink, whose commit log makes each file land once.

``trigger="available"`` processes everything that has arrived and stops (a scheduled
catch-up run). With a processing-time interval such as ``"1 minute"`` the query keeps running:
the job waits until the files already present are processed and returns the table as committed
so far; read it again later (``snapshots.read_latest`` or the Parquet target) for newer state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.functions.labels import normalise_word
from martkit.functions.numeric import exact
from martkit.operators.joins import join_dimension
from martkit.plans.customers import (
    COUNTED_CURRENCIES,
    COUNTED_METHODS,
    assemble_activity_mart,
    cadence_metrics,
    cadence_totals,
    deduplicated_sessions,
    latest_users,
    payment_totals,
    session_metrics_of,
)
from martkit.sources.csv import READ_NULL_VALUE, TIMESTAMP_FORMAT
from martkit.sources.tables import SCHEMAS, read_table
from martkit.streaming.snapshots import read_latest, replace_rows, write_batch


def _source(spark: SparkSession, folder: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, trigger: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger == "available" else writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger == "available":
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query


def _upsert_stream(
    totals: DataFrame,
    target: str,
    checkpoint: str,
    trigger: str,
    keys: list[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run a streaming aggregation whose changed rows replace the earlier ones with the same ``keys``."""

    def sink(changes: DataFrame, batch_id: int) -> None:
        write_batch(finish(changes) if finish else changes, batch_id, target, replace_rows(keys))

    _run(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink), trigger)
    return read_latest(totals.sparkSession, target)


# --- Daily pieces -------------------------------------------------------------------------------

def stream_daily_units(
    spark: SparkSession, source: str, target: str, checkpoint: str, trigger: str = "available", files_per_batch: int | None = None
) -> DataFrame:
    """Keep per-day pieces and row counts up to date from arriving sale files; late rows included."""
    sales = _source(spark, source, "product_sales", files_per_batch)
    totals = sales.groupBy("date").agg(
        F.sum("num_pieces_sold").alias("total_units_sold"), F.count(F.lit(1)).alias("sale_rows")
    )
    return _upsert_stream(totals, target, checkpoint, trigger, ["date"])


# --- Seller daily revenue ------------------------------------------------------------------------

def stream_seller_daily_revenue(
    spark: SparkSession,
    source: str,
    dimensions: str,
    target: str,
    checkpoint: str,
    trigger: str = "available",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain revenue per seller and day from arriving sale files joined to the catalogues.

    ``dimensions`` is the data folder holding the ``products`` and ``sellers`` tables, which
    are static and re-read for each micro-batch. Each is broadcast only when its row count is
    within bounds, and joined with salted keys otherwise (a busy product or seller would
    otherwise land in one task, as adaptive skew handling does not apply to streams).
    """
    sales = _source(spark, source, "product_sales", files_per_batch)
    products = read_table(spark, dimensions, "products").select("product_id", "price")
    sellers = read_table(spark, dimensions, "sellers").select("seller_id")
    counted = join_dimension(join_dimension(sales, products, ["product_id"]), sellers, ["seller_id"])
    totals = counted.groupBy("seller_id", "date").agg(
        F.sum(exact(F.col("price")) * F.col("num_pieces_sold")).alias("revenue"),
        F.sum("num_pieces_sold").alias("pieces"),
        F.count(F.lit(1)).alias("sale_rows"),
    )

    def finish(changes: DataFrame) -> DataFrame:
        return changes.select("seller_id", "date", F.col("revenue").cast("double").alias("daily_revenue"), "pieces", "sale_rows")

    return _upsert_stream(totals, target, checkpoint, trigger, ["seller_id", "date"], finish)


# --- Payment totals ----------------------------------------------------------------------------

PAYMENT_COLUMNS = ["user_id", "transaction_count", "total_amount", *COUNTED_METHODS, *COUNTED_CURRENCIES]


def stream_payment_totals(
    spark: SparkSession, source: str, target: str, checkpoint: str, trigger: str = "available", files_per_batch: int | None = None
) -> DataFrame:
    """Upsert per-user completed payment counts and totals as payment files arrive."""
    payments = _source(spark, source, "transactions", files_per_batch)
    # The same completed-payment measures as the batch payment mart, kept in the state store.
    totals = payment_totals(payments.where(F.col("user_id").isNotNull()))

    def finish(changes: DataFrame) -> DataFrame:
        return changes.withColumn("total_amount", F.col("total_amount").cast("double")).select(*PAYMENT_COLUMNS)

    return _upsert_stream(totals, target, checkpoint, trigger, ["user_id"], finish)


# --- Session metrics ---------------------------------------------------------------------------

SESSION_KEYS = ["user_id", "timestamp", "device_type"]


def stream_session_metrics(
    spark: SparkSession, source: str, target: str, checkpoint: str, trigger: str = "available", files_per_batch: int | None = None
) -> DataFrame:
    """Maintain per-user session metrics from arriving activity files, deduplicating across files.

    ``<target>/sessions`` keeps each session once, with the longest duration logged for it.
    ``<target>/users`` holds the metrics of every batch's sessions so far.
    """
    sessions, users = f"{target.rstrip('/')}/sessions", f"{target.rstrip('/')}/users"

    def longest(earlier: DataFrame, changed: DataFrame) -> DataFrame:
        return earlier.unionByName(changed).groupBy(*SESSION_KEYS).agg(F.max("session_duration").alias("session_duration"))

    def sink(arrived: DataFrame, batch_id: int) -> None:
        # The same normalisation and longest-duration rule as the batch job.
        kept = write_batch(deduplicated_sessions(arrived), batch_id, sessions, longest)
        write_batch(session_metrics_of(kept), batch_id, users)

    activity = _source(spark, source, "user_activity", files_per_batch)
    _run(activity.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink), trigger)
    return read_latest(spark, users)


# --- Order ingestion ---------------------------------------------------------------------------


def stream_orders_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, trigger: str = "available", files_per_batch: int | None = None
) -> DataFrame:
    """Append every newly landed headerless order CSV file to a Parquet table exactly once."""
    reader = (
        spark.readStream.schema(SCHEMAS["order_headers_csv"])
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", READ_NULL_VALUE)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    orders = reader.csv(source)
    writer = orders.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), trigger)
    return spark.read.parquet(target)


# --- Hourly activity with a lateness allowance ---------------------------------------------------


def stream_hourly_activity_watermarked(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness: str = "2 hours",
    trigger: str = "available",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Hourly session counts per normalised device; each hour closes ``lateness`` after its end.

    Rows arriving after their hour has closed are dropped by the watermark; closed hours are
    appended to the Parquet table at ``target`` once and never change.
    """
    activity = _source(spark, source, "user_activity", files_per_batch)
    hourly = (
        activity.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("hour"), normalise_word(F.col("device_type")).alias("device_type"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.approx_count_distinct("user_id").alias("approx_users"))
        .select(
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "device_type",
            "sessions",
            "approx_users",
        )
    )
    writer = hourly.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), trigger)
    return spark.read.parquet(target)


# --- Purchase cadence and the activity mart ----------------------------------------------------

def stream_purchase_cadence(
    spark: SparkSession, source: str, target: str, checkpoint: str, trigger: str = "available", files_per_batch: int | None = None
) -> DataFrame:
    """Maintain per-user completed purchase count, mean amount and mean gap from arriving payments.

    The state store keeps count, exact amount total and first and last date per user; the mean
    gap telescopes to (last - first) / (n - 1), so no per-purchase history is kept.
    """
    totals = cadence_totals(_source(spark, source, "transactions", files_per_batch))
    return _upsert_stream(totals, target, checkpoint, trigger, ["user_id"], cadence_metrics)


def stream_user_activity_mart(
    spark: SparkSession,
    activity_source: str,
    payment_source: str,
    users_dir: str,
    target: str,
    checkpoint: str,
    trigger: str = "available",
    files_per_batch: int | None = None,
) -> DataFrame:
    """The activity mart kept current from arriving activity and payment files.

    Session metrics and purchase cadence are maintained by their own streaming jobs under
    ``<target>/sessions`` and ``<target>/cadence``; the mart joins their current tables to the
    kept rows of the user export in ``users_dir``, exactly as the batch mart does.
    """
    root, state = target.rstrip("/"), checkpoint.rstrip("/")
    sessions = stream_session_metrics(spark, activity_source, f"{root}/sessions", f"{state}/sessions", trigger, files_per_batch)
    cadence = stream_purchase_cadence(spark, payment_source, f"{root}/cadence", f"{state}/cadence", trigger, files_per_batch)
    latest = latest_users(read_table(spark, users_dir, "users"))
    return assemble_activity_mart(latest, sessions, cadence)
