"""Days on which a seller's revenue was unusual for its weekday and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans.sales import SALES_TABLES, seller_daily_revenue_table
from martkit.sources.tables import read_table

#: Weeks before and after a day in which its peers lie, and the least number of peers for a verdict.
PEER_WEEKS, LEAST_PEERS = 13, 5


def median_of(values: Column) -> Column:
    """The median of an array; of an even number of values, the mean of the central two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def seller_revenue_anomalies_table(days: DataFrame, limit: float = 5.0) -> DataFrame:
    """Each seller's day with the revenue to be expected, and whether it was far from that.

    A day is compared with the same seller's other days on that weekday, up to 13 weeks away. It is an anomaly
    if its level (the logarithm of revenue) is more than ``limit`` times their median deviation from their
    median. Medians keep earlier anomalies from hiding later ones. With fewer than five such days there is no
    verdict. ``days`` has one row for each ``seller_id`` and ``date``; days without a revenue are left out.
    """
    level = F.log(1 + F.greatest(F.col("daily_revenue"), F.lit(0.0)))
    known = days.where(F.col("daily_revenue").isNotNull()).select("seller_id", "date", "daily_revenue", level.alias("level"), F.unix_date("date").alias("day"))
    # A window holds no more than 27 days.
    season = Window.partitionBy("seller_id", F.pmod("day", F.lit(7))).orderBy("day").rangeBetween(-7 * PEER_WEEKS, 7 * PEER_WEEKS)
    near = known.withColumn("near", F.collect_list(F.struct("day", "level")).over(season))
    peers = F.filter("near", lambda peer: peer["day"] != F.col("day"))["level"]
    compared = near.withColumn("peers", peers).withColumn("middle", F.when(F.size("peers") >= LEAST_PEERS, median_of(F.col("peers"))))
    spread = median_of(F.transform("peers", lambda other: F.abs(other - F.col("middle"))))
    return compared.select(
        "seller_id",
        "date",
        "daily_revenue",
        (F.exp("middle") - 1).alias("expected_revenue"),
        F.when(F.col("middle").isNotNull(), F.abs(F.col("level") - F.col("middle")) > limit * spread).alias("is_anomaly"),
    )


def seller_revenue_anomalies(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """Days with unusually high or low revenue for a seller, its weekday and the season."""
    days = seller_daily_revenue_table(*(read_table(spark, data_dir, name) for name in SALES_TABLES))
    return seller_revenue_anomalies_table(days, limit)


SELLER_REVENUE_ANOMALIES_SQL = """
WITH d AS (SELECT s.seller_id, s.date, sum(p.price::DECIMAL(18, 6) * s.num_pieces_sold)::DOUBLE AS daily_revenue
           FROM product_sales s JOIN products p USING (product_id) WHERE s.seller_id IN (SELECT seller_id FROM sellers) GROUP BY ALL),
v AS (SELECT *, ln(1 + greatest(daily_revenue, 0)) AS level FROM d WHERE daily_revenue IS NOT NULL),
m AS (SELECT v.seller_id, v.date, v.daily_revenue, v.level, count(o.level) AS n, median(o.level) AS middle, mad(o.level) AS spread
      FROM v LEFT JOIN v o ON o.seller_id = v.seller_id AND o.date <> v.date AND abs(o.date - v.date) <= 91 AND (o.date - v.date) % 7 = 0
      GROUP BY ALL)
SELECT seller_id, date, daily_revenue, CASE WHEN n >= 5 THEN exp(middle) - 1 END AS expected_revenue,
       CASE WHEN n >= 5 THEN abs(level - middle) > 5 * spread END AS is_anomaly
FROM m
"""
