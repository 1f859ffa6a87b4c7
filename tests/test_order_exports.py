import datetime as dt

import pytest

from martkit.operators.conform import conform
from martkit.plans import order_exports as ox
from oracle import assert_matches_sql

UNORDERED = [
    (ox.orders_per_customer, ox.ORDERS_PER_CUSTOMER_SQL),
    (ox.value_by_category, ox.VALUE_BY_CATEGORY_SQL),
    (ox.average_check_per_day, ox.AVERAGE_CHECK_PER_DAY_SQL),
    (ox.orders_after_date, ox.ORDERS_AFTER_DATE_SQL),
    (ox.orders_quantity_above, ox.ORDERS_QUANTITY_ABOVE_SQL),
    (ox.orders_price_above, ox.ORDERS_PRICE_ABOVE_SQL),
    (ox.orders_customer_contains, ox.ORDERS_CUSTOMER_CONTAINS_SQL),
    (ox.orders_product_contains, ox.ORDERS_PRODUCT_CONTAINS_SQL),
    (ox.orders_by_date_desc, ox.ORDERS_BY_DATE_DESC_SQL),
    (ox.orders_by_item_price, ox.ORDERS_BY_ITEM_PRICE_SQL),
    (ox.orders_by_line_value, ox.ORDERS_BY_LINE_VALUE_SQL),
    (ox.orders_by_quantity_then_name, ox.ORDERS_BY_QUANTITY_THEN_NAME_SQL),
    (ox.orders_by_date_then_product, ox.ORDERS_BY_DATE_THEN_PRODUCT_SQL),
    (ox.nested_orders_conform, ox.NESTED_ORDERS_CONFORM_SQL),
]
ORDERED = [
    (ox.top_product_names, ox.TOP_PRODUCT_NAMES_SQL),
    (ox.delivery_method_share, ox.DELIVERY_METHOD_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", ORDERED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_ordered_results_match_expected_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, ordered=True)


def test_odd_rows_match_expected_sql(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, sql in UNORDERED:
        assert_matches_sql(job(spark, odd), sql, odd)


NESTED = "order_id bigint, customer_name string, order_date date, items struct<product_name:string,quantity:int,price:double>"


def test_positions_are_dense_and_follow_the_order(spark):
    rows = [(i, f"c{i % 3}", dt.date(2024, 1, 1 + i % 5), (f"p{i}", i % 4, float(i % 7))) for i in range(200)]
    rows.append((500, None, dt.date(2024, 1, 1), None))
    df = spark.createDataFrame(rows, NESTED).repartition(7)
    got = ox.positioned(df, ox.by_item_price()).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 202))
    assert got[0].order_id == 500
    keys = [(r.items.price, r.order_id) for r in got[1:]]
    assert keys == sorted(keys)


def test_conform_names_null_fields(spark):
    df = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1), ("p", 1, 1.0)), (2, None, dt.date(2024, 1, 1), ("p", None, 1.0)),
         (3, "c", dt.date(2024, 1, 1), None)],
        NESTED,
    )
    accepted, rejected = conform(df, ox.NESTED_ORDER_SCHEMA)
    assert [r.order_id for r in accepted.collect()] == [1]
    names = {r.order_id: r.null_fields for r in rejected.collect()}
    assert names == {2: ["customer_name", "items.quantity"], 3: ["items", "items.product_name", "items.quantity", "items.price"]}


def test_product_filter_is_case_sensitive_and_not_on_customer(spark):
    df = spark.createDataFrame(
        [(1, "widget fan", dt.date(2024, 1, 1), ("WIDGET", 1, 1.0)), (2, "x", dt.date(2024, 1, 1), ("blue widget", 1, 1.0))],
        NESTED,
    )
    assert [r.order_id for r in df.where(ox.F.col("items.product_name").contains("widget")).collect()] == [2]
