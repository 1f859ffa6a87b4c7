"""Order exports: the denormalised order-line export and single-item nested orders.

Order-line reports group text values exactly as stored (case and blanks matter, NULL is one
group). Nested-order queries filter and order by members of the ``items`` struct; a NULL struct
behaves like NULL members. Ordered listings carry a 1-based ``position`` in a total order (the
order id breaks remaining ties), computed without collecting rows into one partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from martkit.functions.numeric import exact
from martkit.operators.conform import conform
from martkit.operators.metrics import with_share
from martkit.operators.ranking import top_k, with_position
from martkit.session import output_root
from martkit.sources.sinks import write_snapshot
from martkit.sources.tables import read_table

log = logging.getLogger(__name__)

# Declared nested-order schema: every field, the struct and each of its members is required.
ITEM_SCHEMA = StructType(
    [
        StructField("product_name", StringType(), False),
        StructField("quantity", IntegerType(), False),
        StructField("price", DoubleType(), False),
    ]
)
NESTED_ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), False),
        StructField("customer_name", StringType(), False),
        StructField("order_date", DateType(), False),
        StructField("items", ITEM_SCHEMA, False),
    ]
)


# --- Order-line export ------------------------------------------------------------------------


def orders_per_customer_table(lines: DataFrame) -> DataFrame:
    """Per customer name: pieces ordered (named total_orders) and distinct orders."""
    per_order = lines.groupBy("customer_name", "order_id").agg(F.sum("quantity").alias("pieces"))
    return per_order.groupBy("customer_name").agg(
        F.sum("pieces").alias("total_orders"), F.count(F.lit(1)).alias("order_count")
    )


def value_by_category_table(lines: DataFrame) -> DataFrame:
    """Per category: sum of unit prices, and sum of price x quantity."""
    return lines.groupBy("category").agg(
        F.sum(exact(F.col("price"))).cast("double").alias("total_value"),
        F.sum(exact(F.col("price")) * F.col("quantity")).cast("double").alias("weighted_value"),
    )


def average_check_per_day_table(lines: DataFrame) -> DataFrame:
    """Per order day: mean unit price and mean line value (unparsable dates form the NULL day)."""
    value = exact(F.col("price")) * F.col("quantity")
    day = F.when(F.col("order_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col("order_date")))
    per_day = lines.groupBy(day.alias("order_date")).agg(
        F.sum(exact(F.col("price"))).alias("_p"),
        F.count("price").alias("_np"),
        F.sum(value).alias("_v"),
        F.count(value).alias("_nv"),
    )
    return per_day.select(
        "order_date",
        F.when(F.col("_np") > 0, F.col("_p").cast("double") / F.col("_np")).alias("average_check"),
        F.when(F.col("_nv") > 0, F.col("_v").cast("double") / F.col("_nv")).alias("weighted_check"),
    )


def top_product_names_report(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` product names with the most pieces."""
    per_name = lines.groupBy("product_name").agg(F.sum("quantity").alias("total_quantity"))
    return top_k(per_name, [F.col("total_quantity").desc_nulls_last(), F.col("product_name").asc_nulls_first()], k)


def delivery_method_share_table(lines: DataFrame) -> DataFrame:
    """Lines with a quantity per delivery method and their rounded percentage share."""
    per_method = lines.groupBy("delivery_method").agg(F.count("quantity").alias("order_count"))
    return with_share(per_method, "order_count", "percentage").orderBy(F.col("delivery_method").asc_nulls_first())


# --- Nested single-item orders ------------------------------------------------------------------

def item_price() -> Column:
    return F.col("items.price")


def item_quantity() -> Column:
    return F.col("items.quantity")


def orders_after(orders: DataFrame, after: str) -> DataFrame:
    return orders.where(F.col("order_date") > F.lit(after).cast("date"))


def positioned(orders: DataFrame, order: list[Column]) -> DataFrame:
    return with_position(orders, [*order, F.col("order_id").asc()])


def by_date_desc() -> list[Column]:
    return [F.col("order_date").desc_nulls_last()]


def by_item_price() -> list[Column]:
    return [item_price().asc_nulls_first()]


def by_line_value() -> list[Column]:
    return [(item_price() * item_quantity()).desc_nulls_last()]


def by_quantity_then_name() -> list[Column]:
    return [item_quantity().desc_nulls_last(), F.col("customer_name").asc_nulls_first()]


def by_date_then_product() -> list[Column]:
    return [F.col("order_date").desc_nulls_last(), F.col("items.product_name").asc_nulls_first()]


# --- Jobs -----------------------------------------------------------------------------------------


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def _nested(spark, data_dir):
    return read_table(spark, data_dir, "nested_orders")


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces ordered and distinct orders per customer name in the order-line export."""
    return orders_per_customer_table(_lines(spark, data_dir))


def value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per category, plain and weighted by quantity."""
    return value_by_category_table(_lines(spark, data_dir))


def average_check_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average check per order day, plain and weighted by quantity."""
    return average_check_per_day_table(_lines(spark, data_dir))


def top_product_names(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The best-selling product names by pieces."""
    return top_product_names_report(_lines(spark, data_dir), k)


def delivery_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and percentage share per delivery method, sorted by method."""
    return delivery_method_share_table(_lines(spark, data_dir))


def orders_after_date(spark: SparkSession, data_dir: str, after: str = "2023-09-15") -> DataFrame:
    """Single-item orders placed strictly after ``after`` (an ISO date)."""
    return orders_after(_nested(spark, data_dir), after)


def orders_quantity_above(spark: SparkSession, data_dir: str, bound: int = 1) -> DataFrame:
    """Single-item orders whose item quantity is above ``bound``."""
    return _nested(spark, data_dir).where(item_quantity() > bound)


def orders_price_above(spark: SparkSession, data_dir: str, bound: float = 500) -> DataFrame:
    """Single-item orders whose item unit price is above ``bound``."""
    return _nested(spark, data_dir).where(item_price() > bound)


def orders_customer_contains(spark: SparkSession, data_dir: str, text: str = "Ярина") -> DataFrame:
    """Single-item orders whose customer name contains ``text`` (exact, case-sensitive)."""
    return _nested(spark, data_dir).where(F.col("customer_name").contains(text))


def orders_product_contains(spark: SparkSession, data_dir: str, text: str = "widget") -> DataFrame:
    """Single-item orders whose item product name contains ``text`` (case-sensitive)."""
    return _nested(spark, data_dir).where(F.col("items.product_name").contains(text))


def orders_by_date_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-item orders numbered newest first."""
    return positioned(_nested(spark, data_dir), by_date_desc())


def orders_by_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-item orders numbered by item price, cheapest first."""
    return positioned(_nested(spark, data_dir), by_item_price())


def orders_by_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-item orders numbered by price x quantity, largest first."""
    return positioned(_nested(spark, data_dir), by_line_value())


def orders_by_quantity_then_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-item orders numbered by quantity (largest first), then customer name."""
    return positioned(_nested(spark, data_dir), by_quantity_then_name())


def orders_by_date_then_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-item orders numbered newest first, then by item product name."""
    return positioned(_nested(spark, data_dir), by_date_then_product())


def nested_orders_conform(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Conform nested orders to the declared all-required schema; quarantine the other rows.

    Rejected rows, with the names of their NULL fields, are written as a new run of the
    ``nested_orders_quarantine`` table; accepted and rejected counts are logged.
    """
    accepted, rejected = conform(_nested(spark, data_dir), NESTED_ORDER_SCHEMA)
    path = write_snapshot(rejected, f"{output_root(spark, out)}/nested_orders_quarantine")
    counts = accepted.agg(F.count(F.lit(1))).union(spark.read.parquet(path).agg(F.count(F.lit(1)))).collect()
    log.info("nested_orders_conform accepted=%d rejected=%d", counts[0][0], counts[1][0])
    return accepted


# --- Expected results as DuckDB SQL -------------------------------------------------------------------

ORDERS_PER_CUSTOMER_SQL = """
SELECT customer_name, sum(quantity)::BIGINT AS total_orders, count(DISTINCT order_id)::BIGINT AS order_count
FROM order_lines GROUP BY customer_name
"""

VALUE_BY_CATEGORY_SQL = """
SELECT category, sum(price) AS total_value, sum(price * quantity) AS weighted_value
FROM order_lines GROUP BY category
"""

AVERAGE_CHECK_PER_DAY_SQL = """
SELECT TRY_CAST(order_date AS DATE) AS order_date, avg(price) AS average_check, avg(price * quantity) AS weighted_check
FROM order_lines GROUP BY 1
"""

TOP_PRODUCT_NAMES_SQL = """
SELECT product_name, sum(quantity)::BIGINT AS total_quantity FROM order_lines GROUP BY product_name
ORDER BY total_quantity DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 3
"""

DELIVERY_METHOD_SHARE_SQL = """
WITH g AS (SELECT delivery_method, count(quantity) AS order_count FROM order_lines GROUP BY delivery_method),
t AS (SELECT sum(order_count) AS total FROM g)
SELECT delivery_method, order_count::BIGINT AS order_count,
       CASE WHEN t.total > 0 THEN floor((order_count * 20000 + t.total) / (2 * t.total)) / 100.0 END::DOUBLE AS percentage
FROM g, t ORDER BY delivery_method ASC NULLS FIRST
"""

_NESTED = "SELECT order_id, customer_name, order_date, items FROM nested_orders"

ORDERS_AFTER_DATE_SQL = f"{_NESTED} WHERE order_date > DATE '2023-09-15'"
ORDERS_QUANTITY_ABOVE_SQL = f"{_NESTED} WHERE items.quantity > 1"
ORDERS_PRICE_ABOVE_SQL = f"{_NESTED} WHERE items.price > 500"
ORDERS_CUSTOMER_CONTAINS_SQL = f"{_NESTED} WHERE contains(customer_name, 'Ярина')"
ORDERS_PRODUCT_CONTAINS_SQL = f"{_NESTED} WHERE contains(items.product_name, 'widget')"


def _positioned_sql(order: str) -> str:
    return (
        f"SELECT row_number() OVER (ORDER BY {order}, order_id)::BIGINT AS position, "
        "order_id, customer_name, order_date, items FROM nested_orders"
    )


ORDERS_BY_DATE_DESC_SQL = _positioned_sql("order_date DESC NULLS LAST")
ORDERS_BY_ITEM_PRICE_SQL = _positioned_sql("items.price ASC NULLS FIRST")
ORDERS_BY_LINE_VALUE_SQL = _positioned_sql("items.price * items.quantity DESC NULLS LAST")
ORDERS_BY_QUANTITY_THEN_NAME_SQL = _positioned_sql("items.quantity DESC NULLS LAST, customer_name ASC NULLS FIRST")
ORDERS_BY_DATE_THEN_PRODUCT_SQL = _positioned_sql("order_date DESC NULLS LAST, items.product_name ASC NULLS FIRST")

NESTED_ORDERS_CONFORM_SQL = f"""{_NESTED}
WHERE order_id IS NOT NULL AND customer_name IS NOT NULL AND order_date IS NOT NULL AND items IS NOT NULL
  AND items.product_name IS NOT NULL AND items.quantity IS NOT NULL AND items.price IS NOT NULL
"""
