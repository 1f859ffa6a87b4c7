"""Load audits and data-quality reports over the input tables.

Each report is a union of one small aggregate per table, so every table is scanned once per
report and the result has one row per table, column or key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import duplicate_keys, null_counts
from martkit.sources.tables import read_table

# Tables whose rows are counted by the load audit, in report order.
AUDITED_TABLES = [
    "product_sales", "products", "sellers", "shop_orders", "order_items", "customers",
    "order_lines", "nested_orders", "employees", "users", "transactions", "user_activity",
]
# (table, key column) pairs checked for repeated keys.
MAIN_KEYS = [
    ("users", "user_id"),
    ("transactions", "transaction_id"),
    ("product_sales", "order_id"),
    ("shop_orders", "order_id"),
    ("customers", "customer_id"),
    ("products", "product_id"),
]
# Customer-area tables whose every column is checked for NULLs.
CUSTOMER_AREA_TABLES = ["users", "transactions", "user_activity"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table given."""
    return _union([df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()])


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] = AUDITED_TABLES) -> DataFrame:
    """Row count of every input table, repeated rows included."""
    return row_counts({name: read_table(spark, data_dir, name) for name in tables})


def quality_duplicate_keys(spark: SparkSession, data_dir: str, keys: list[tuple[str, str]] = MAIN_KEYS) -> DataFrame:
    """Per (table, key): key values found in more than one row, and surplus rows."""
    return _union([duplicate_keys(read_table(spark, data_dir, t), t, k) for t, k in keys])


def quality_null_counts(spark: SparkSession, data_dir: str, tables: list[str] = CUSTOMER_AREA_TABLES) -> DataFrame:
    """NULLs in every column of the customer-area tables, with each table's row count."""
    return _union([null_counts(read_table(spark, data_dir, t), t) for t in tables])


# --- Expected results as DuckDB SQL -------------------------------------------------------------------

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in AUDITED_TABLES
)

QUALITY_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) >= 2))::BIGINT AS duplicate_keys, "
    f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})))::BIGINT AS surplus_rows"
    for t, k in MAIN_KEYS
)

_NULL_COLUMNS = {
    "users": ["user_id", "email", "phone_number", "registration_date", "last_login_date"],
    "transactions": ["transaction_id", "user_id", "transaction_date", "amount", "status", "payment_method", "currency"],
    "user_activity": ["user_id", "timestamp", "device_type", "session_duration"],
}

QUALITY_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS null_count, "
    f"count(*)::BIGINT AS row_count FROM {t}"
    for t in CUSTOMER_AREA_TABLES
    for c in _NULL_COLUMNS[t]
)
