"""Forecasting pieces sold per seller for the coming days.

The model is a multiplicative level x weekday profile, estimated per seller with aggregations:

* history: pieces per seller and day over known sellers, with every day from the seller's first
  sale to the last day on record filled in (0 when nothing sold);
* level: mean daily pieces over the last ``level_days`` days of history;
* weekday factor: mean pieces on that weekday over the last ``season_weeks`` weeks, divided by
  the mean of all days in those weeks (1 when the seller sold nothing in them);
* forecast for day t = level x factor(weekday of t), for t = 1 .. ``horizon`` days after the end.

The sale rows are read once, into a checkpointed table of pieces per seller and day. All further
work is bounded by sellers x history days, and a busy seller never holds up one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import require_checkpoint_dir
from martkit.sources.tables import read_table


def seller_daily_history(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Pieces per known seller and day, every day from the seller's first sale to the last day on record."""
    require_checkpoint_dir(sales.sparkSession)
    sold = sales.groupBy("seller_id", "date").agg(F.coalesce(F.sum("num_pieces_sold"), F.lit(0)).alias("pieces"))
    sold = sold.checkpoint(eager=True)
    # Sales of unknown sellers count for the last day on record only.
    end = sold.agg(F.max("date")).scalar()
    daily = sold.join(sellers.select("seller_id"), "seller_id", "left_semi")
    spans = daily.groupBy("seller_id").agg(F.min("date").alias("first"))
    calendar = spans.select("seller_id", F.explode(F.sequence(F.col("first"), end)).alias("date"))
    return calendar.join(daily, ["seller_id", "date"], "left").select(
        "seller_id", "date", F.coalesce(F.col("pieces"), F.lit(0)).cast("double").alias("pieces")
    )


def forecast_units(
    history: DataFrame, horizon: int = 28, level_days: int = 28, season_weeks: int = 8
) -> DataFrame:
    """Forecast pieces per seller for each of the ``horizon`` days after the history ends."""
    end = history.agg(F.max("date")).scalar()
    age = F.datediff(F.lit(end), F.col("date"))
    recent = history.where(age < season_weeks * 7)
    weekday = F.dayofweek("date")
    overall = recent.groupBy("seller_id").agg(F.avg("pieces").alias("season_mean"))
    by_weekday = recent.groupBy("seller_id", weekday.alias("weekday")).agg(F.avg("pieces").alias("weekday_mean"))
    factors = by_weekday.join(overall, "seller_id").select(
        "seller_id",
        "weekday",
        F.when(F.col("season_mean") > 0, F.col("weekday_mean") / F.col("season_mean")).otherwise(F.lit(1.0)).alias("factor"),
    )
    levels = history.groupBy("seller_id").agg(
        F.avg(F.when(age < level_days, F.col("pieces"))).alias("level"),
        F.count(F.lit(1)).alias("history_days"),
    )
    days = levels.select(
        "seller_id", "level", "history_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_days")
    ).withColumn("forecast_date", F.date_add(F.lit(end), F.col("horizon_days")))
    joined = days.join(factors, (days["seller_id"] == factors["seller_id"]) & (F.dayofweek(days["forecast_date"]) == factors["weekday"]), "left")
    return joined.select(
        days["seller_id"],
        "forecast_date",
        "horizon_days",
        (F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("factor"), F.lit(1.0))).alias("forecast_units"),
        "history_days",
    )


def daily_units_forecast(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Pieces forecast per known seller for each of the next ``horizon`` days."""
    history = seller_daily_history(read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "sellers"))
    return forecast_units(history, horizon)


def backtest(history: DataFrame, horizon: int = 28, level_days: int = 28, season_weeks: int = 8) -> DataFrame:
    """Held-out accuracy: forecast the last ``horizon`` days from the days before them.

    Per seller with history before the cut-off: the days scored, the mean absolute error of the
    forecast, that of a flat forecast at the recent level (the baseline to beat), and the pieces
    actually sold in the held-out days.
    """
    end = history.agg(F.max("date")).scalar()
    cutoff = F.date_sub(end, horizon)
    train = history.where(F.col("date") <= cutoff)
    held_out = history.where(F.col("date") > cutoff).select(
        "seller_id", F.col("date").alias("forecast_date"), F.col("pieces").alias("actual")
    )
    predicted = forecast_units(train, horizon, level_days, season_weeks)
    levels = train.groupBy("seller_id").agg(
        F.avg(F.when(F.datediff(cutoff, F.col("date")) < level_days, F.col("pieces"))).alias("level")
    )
    scored = predicted.join(held_out, ["seller_id", "forecast_date"]).join(levels, "seller_id")
    return scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("days_scored"),
        F.avg(F.abs(F.col("forecast_units") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.coalesce(F.col("level"), F.lit(0.0)) - F.col("actual"))).alias("baseline_mae"),
        F.sum("actual").alias("actual_units"),
    )


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Held-out accuracy of the seller forecast over the last ``horizon`` days on record."""
    history = seller_daily_history(read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "sellers"))
    return backtest(history, horizon)


def weekday_profile(history: DataFrame) -> DataFrame:
    """Per seller and weekday (1 = Sunday .. 7 = Saturday): days on record and mean pieces."""
    return history.groupBy("seller_id", F.dayofweek("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("pieces").alias("mean_pieces")
    )


def seller_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pieces per known seller and weekday over the gap-filled daily history."""
    history = seller_daily_history(read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "sellers"))
    return weekday_profile(history)


# --- Expected results as DuckDB SQL ----------------------------------------------------------

SELLER_WEEKDAY_PROFILE_SQL = """
WITH daily AS (
  SELECT s.seller_id, s.date, coalesce(sum(s.num_pieces_sold), 0) AS pieces
  FROM product_sales s JOIN sellers se ON se.seller_id = s.seller_id GROUP BY 1, 2),
spans AS (SELECT seller_id, min(date) AS first FROM daily GROUP BY 1),
calendar AS (
  SELECT seller_id, CAST(unnest(generate_series(first, (SELECT max(date) FROM product_sales), INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans),
history AS (
  SELECT c.seller_id, c.date, CAST(coalesce(d.pieces, 0) AS DOUBLE) AS pieces
  FROM calendar c LEFT JOIN daily d ON d.seller_id = c.seller_id AND d.date = c.date)
SELECT seller_id, (dayofweek(date) + 1)::INTEGER AS weekday, count(*)::BIGINT AS days, avg(pieces) AS mean_pieces
FROM history GROUP BY 1, 2
"""
