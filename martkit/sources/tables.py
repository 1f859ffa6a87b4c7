"""Named input tables and their declared schemas.

A data folder holds one dataset per table, ``<root>/<name>.parquet`` by default. The root may be a
local folder, a shared file system or an object-store URI; it is always passed in by the caller.
Raw exports that arrive as CSV are read with the declared schemas below, never by inference, so
phone numbers stay text and a bad field becomes NULL instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw tables, as DDL strings (column order is the file's column order).
SCHEMAS: dict[str, str] = {
    "product_sales": "order_id BIGINT, product_id BIGINT, seller_id BIGINT, date DATE, "
    "num_pieces_sold INT, bill_raw_text STRING",
    "products": "product_id BIGINT, product_name STRING, price DOUBLE, stock_quantity INT",
    "sellers": "seller_id BIGINT, seller_name STRING, daily_target DOUBLE",
    "shop_orders": "order_id BIGINT, order_date TIMESTAMP, order_customer_id BIGINT, "
    "order_status STRING, total_amount DOUBLE",
    "order_items": "order_id BIGINT, product_id BIGINT, quantity INT",
    "customers": "customer_id BIGINT, customer_name STRING, email STRING",
    "order_lines": "order_id BIGINT, customer_name STRING, order_date STRING, product_name STRING, "
    "category STRING, quantity BIGINT, price DOUBLE, delivery_method STRING",
    "nested_orders": "order_id BIGINT, customer_name STRING, order_date DATE, "
    "items STRUCT<product_name: STRING, quantity: INT, price: DOUBLE>",
    "employees": "id BIGINT, full_name STRING, cities STRING, age BIGINT, salary BIGINT, position STRING",
    "users": "user_id BIGINT, email STRING, phone_number STRING, registration_date DATE, "
    "last_login_date DATE",
    "transactions": "transaction_id BIGINT, user_id BIGINT, transaction_date DATE, amount DOUBLE, "
    "status STRING, payment_method STRING, currency STRING",
    "user_activity": "user_id BIGINT, timestamp TIMESTAMP, device_type STRING, session_duration DOUBLE",
    # Raw order headers as they land in CSV files (no amount column).
    "order_headers_csv": "order_id BIGINT, order_date TIMESTAMP, order_customer_id BIGINT, "
    "order_status STRING",
}


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``root``.

    ``fmt="parquet"`` reads ``<root>/<name>.parquet`` (a file or a folder of parts).
    ``fmt="csv"`` reads ``<root>/<name>.csv`` with a header line and the declared schema. Texts may
    hold line breaks, so each file is read by one task.
    """
    if fmt == "parquet":
        return spark.read.parquet(table_path(root, name))
    if fmt == "csv":
        from martkit.sources.csv import read_csv

        return read_csv(spark, table_path(root, name, ".csv"), SCHEMAS[name], header=True, multi_line=True)
    raise ValueError(f"unsupported table format: {fmt}")


def read_dataset(
    spark: SparkSession,
    uri: str,
    fmt: str = "parquet",
    schema: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read any dataset by URI (local, shared file system or ``s3a://`` object store) and format."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(uri)


def read_tables(spark: SparkSession, root: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables from the same root."""
    return {name: read_table(spark, root, name, fmt) for name in names}
