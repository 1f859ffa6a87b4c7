"""Loading raw exports from CSV with declared schemas.

Order headers arrive as headerless CSV (columns by position); the user export arrives as CSV
with a header line. Both are read with declared types, so phone numbers stay text with their
blanks, plus signs and leading zeros, and an unparsable field becomes NULL instead of failing
the load. Each load logs the number of rows read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.csv import csv_writer, read_csv
from martkit.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

ORDER_HEADER_COLUMNS = ["order_id", "order_date", "order_customer_id", "order_status"]


def load_order_headers(spark: SparkSession, path: str, report: bool = True, multi_line: bool = True) -> DataFrame:
    """Order headers from headerless CSV files (a folder, file, glob or object-store URI)."""
    orders = read_csv(spark, path, SCHEMAS["order_headers_csv"], header=False, multi_line=multi_line)
    if report:
        log.info("orders_csv_load rows=%d path=%s", orders.agg(F.count(F.lit(1))).first()[0], path)
    return orders


def load_users(spark: SparkSession, path: str, report: bool = True, multi_line: bool = True) -> DataFrame:
    """The raw user export from CSV with a header line and declared types."""
    users = read_csv(spark, path, SCHEMAS["users"], header=True, multi_line=multi_line)
    if report:
        log.info("users_csv_load rows=%d path=%s", users.agg(F.count(F.lit(1))).first()[0], path)
    return users


def write_order_headers(orders: DataFrame, path: str) -> None:
    """Write order headers as headerless CSV that ``load_order_headers`` reads back exactly."""
    csv_writer(orders.select(*ORDER_HEADER_COLUMNS), header=False).mode("errorifexists").save(path)


def write_table_csv(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as ``<root>/<name>.csv`` (CSV with a header) in the layout ``read_table`` reads."""
    path = f"{root.rstrip('/')}/{name}.csv"
    csv_writer(df, header=True).mode("errorifexists").save(path)
    return path


def write_users(users: DataFrame, path: str) -> None:
    """Write a user export as CSV with a header that ``load_users`` reads back exactly."""
    csv_writer(users, header=True).mode("errorifexists").save(path)


ORDERS_CSV_LOAD_SQL = "SELECT order_id, order_date, order_customer_id, order_status FROM shop_orders"
USERS_CSV_LOAD_SQL = "SELECT user_id, email, phone_number, registration_date, last_login_date FROM users"
