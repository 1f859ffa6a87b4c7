"""Stock targets over made-up sales whose rates are known, and over the given tables."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from martkit.plans.stock import product_stock_targets, stock_targets_table
from martkit.sources.tables import read_table

SALES = "product_id long, date date, num_pieces_sold int"
END = dt.date(2024, 12, 31)


def test_targets_are_seldom_exceeded_and_ignore_the_tested_days(spark):
    rng = np.random.default_rng(5)
    rates = {p: float(2 ** (p % 7)) for p in range(300)}
    sales = [(p, END - dt.timedelta(30 * k + int(rng.integers(1, 30))), int(n)) for p, rate in rates.items() for k, n in enumerate(rng.poisson(rate, 12)) if n]
    sales += [(0, END, None), (999, END - dt.timedelta(359), 5)]
    products = spark.createDataFrame([*((p, 10) for p in rates), (300, None)], "product_id long, stock_quantity int")
    rows = {r["product_id"]: r for r in stock_targets_table(products, spark.createDataFrame(sales, SALES)).collect()}
    assert len(rows) == 301 and rows[300]["units_sold"] == 0
    assert 0.01 < np.mean([r["units_sold"] > r["tested_target"] for r in rows.values()]) < 0.1
    assert all(rates[p] <= rows[p]["stock_target"] <= rates[p] + 4 * rates[p] ** 0.5 + 2 for p in rates)
    assert all(r["to_order"] == max(0, r["stock_target"] - (r["stock_quantity"] or 0)) for r in rows.values())
    more = spark.createDataFrame([*sales, *((p, END, 500) for p in range(100))], SALES)
    again = {r["product_id"]: r["tested_target"] for r in stock_targets_table(products, more).collect()}
    assert again == {p: r["tested_target"] for p, r in rows.items()}


def test_short_and_empty_records(spark):
    products = spark.createDataFrame([(1, 3), (2, None)], "product_id long, stock_quantity int")
    none = stock_targets_table(products, spark.createDataFrame([], SALES)).orderBy("product_id").collect()
    assert [tuple(r) for r in none] == [(1, 3, 0, 0, 0, 0), (2, None, 0, 0, 0, 0)]
    short = stock_targets_table(products, spark.createDataFrame([(1, END, 8)], SALES)).orderBy("product_id").collect()
    assert [(r["tested_target"], r["units_sold"]) for r in short] == [(0, 8), (0, 0)]


def test_targets_cost_less_than_each_products_largest_month(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sales = read_table(spark, folder, "product_sales")
    period = F.floor(F.datediff(sales.agg(F.max("date")).scalar(), "date") / 30)
    largest = sales.groupBy("product_id", period.alias("period")).agg(F.sum("num_pieces_sold").alias("n")).where("period > 0")
    largest = largest.groupBy("product_id").agg(F.max("n").alias("largest"))
    rows = product_stock_targets(spark, folder).join(largest, "product_id", "left").fillna(0).collect()

    def cost(column: str) -> int:
        return sum(19 * max(0, r["units_sold"] - r[column]) + max(0, r[column] - r["units_sold"]) for r in rows)

    assert len(rows) == read_table(spark, folder, "products").count() and cost("tested_target") < 0.9 * cost("largest")
