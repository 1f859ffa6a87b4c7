"""How many pieces of each product to hold, learned from how far sales strayed from their mean.

Past sales are added up in periods of 30 days, counted back from the last day on record. Each
product's period is compared with the mean of its other periods, in multiples of that mean's square
root, as sales stray less in proportion the more is sold. Products that sell about as much share what
is learned: how far up the rarest periods went. Even a product with few sales so gets a margin that
rests on many periods. Periods without sales count too, but take no rows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import require_checkpoint_dir
from martkit.sources.tables import read_table

#: Levels that learn together: this many for each doubling of sales.
BANDS_PER_DOUBLING = 5 / 3


def period_sales(sales: DataFrame, days: int = 30) -> DataFrame:
    """``(product_id, period, pieces)`` for periods with sales; period 0 ends on the last day on record.

    The oldest days that don't fill a period are left out, unless there is no other.
    """
    require_checkpoint_dir(sales.sparkSession)
    daily = sales.groupBy("product_id", "date").agg(F.sum(F.coalesce("num_pieces_sold", F.lit(0))).alias("pieces")).checkpoint()
    ends = daily.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    whole = ends.select(F.greatest(F.floor((F.datediff("last", "first") + 1) / days), F.lit(1))).scalar()
    period = F.floor(F.datediff(ends.select("last").scalar(), F.col("date")) / days).cast("int")
    return daily.groupBy("product_id", period.alias("period")).agg(F.sum("pieces").alias("pieces")).where(F.col("period") < whole)


def _band(mean: Column) -> Column:
    return F.floor(F.log2(mean + 1) * BANDS_PER_DOUBLING)


def learned_targets(products: DataFrame, periods: DataFrame, chance: float = 0.05) -> DataFrame:
    """``(product_id, target)``: pieces that the next period's sales exceed with about this ``chance``.

    ``products`` holds each ``product_id`` once. Without any sales in ``periods`` all targets are 0.
    """
    n = periods.agg(F.coalesce(F.max("period") - F.min("period") + 1, F.lit(1))).scalar()
    others = F.greatest(n - 1, F.lit(1))
    totals = periods.groupBy("product_id").agg(F.sum("pieces").alias("total"), F.count("*").alias("sold"))
    levels = products.select("product_id").join(totals, "product_id", "left").fillna(0, ["total", "sold"])

    def strayed(pieces: Column, times: Column) -> list[Column]:
        mean = (F.col("total") - pieces) / others
        # Rounded, so that a level has a bounded number of values.
        return [_band(mean).alias("band"), F.round((pieces - mean) / F.sqrt(mean + 1), 2).alias("by"), times.alias("times")]

    seen = levels.join(periods, "product_id").select(*strayed(F.col("pieces"), F.lit(1).cast("long")))
    seen = seen.union(levels.select(*strayed(F.lit(0), n - F.col("sold"))).where("times > 0"))
    counted = seen.groupBy("band", "by").agg(F.sum("times").alias("times"))
    margins = counted.groupBy("band").agg(F.percentile("by", F.lit(1 - chance), F.col("times")).alias("margin"))
    mean = F.col("total") / n
    # A level that no period had takes the largest margin. There are about a hundred levels at most.
    margin = F.coalesce("margin", margins.agg(F.max("margin")).scalar(), F.lit(0.0))
    aimed = levels.withColumn("band", _band(mean)).join(F.broadcast(margins), "band", "left")
    return aimed.select("product_id", F.greatest(F.round(mean + margin * F.sqrt(mean + 1)), F.lit(0)).cast("long").alias("target"))


def stock_targets_table(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Each product's stock, its target for the next 30 days, and what to order now.

    ``tested_target`` is what would have been the target 30 days before the end of the record, learned
    from earlier sales only, and ``units_sold`` is what was then sold. Missing stock counts as none.
    """
    periods = period_sales(sales)
    now = learned_targets(products, periods).withColumnRenamed("target", "stock_target")
    tested = learned_targets(products, periods.where("period > 0")).withColumnRenamed("target", "tested_target")
    sold = periods.where("period = 0").select("product_id", F.col("pieces").alias("units_sold"))
    joined = products.select("product_id", "stock_quantity").join(now, "product_id").join(tested, "product_id").join(sold, "product_id", "left")
    short = F.greatest(F.col("stock_target") - F.coalesce("stock_quantity", F.lit(0)), F.lit(0))
    return joined.select(
        "product_id", "stock_quantity", "stock_target", short.alias("to_order"), "tested_target", F.coalesce("units_sold", F.lit(0)).alias("units_sold")
    )


def product_stock_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of each product to hold for the next 30 days and to order now, learned from past sales."""
    return stock_targets_table(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "product_sales"))
