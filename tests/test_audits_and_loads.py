import os

import pytest

from martkit.plans import audits, loads
from martkit.sources.tables import read_table
from oracle import assert_matches_sql, spark_rows

CASES = [
    (audits.table_row_counts, audits.TABLE_ROW_COUNTS_SQL),
    (audits.quality_duplicate_keys, audits.QUALITY_DUPLICATE_KEYS_SQL),
    (audits.quality_null_counts, audits.QUALITY_NULL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_duplicate_keys_count_keys_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    row = audits.duplicate_keys(df, "t", "k").first()
    assert (row.duplicate_keys, row.surplus_rows) == (2, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trips_are_exact(spark, folder, out_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    users = read_table(spark, path, "users")
    loads.write_users(users, out_dir + "/users")
    back = loads.load_users(spark, out_dir + "/users")
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(users), key=str)
    orders = read_table(spark, path, "shop_orders").select(*loads.ORDER_HEADER_COLUMNS)
    loads.write_order_headers(orders, out_dir + "/orders")
    back = loads.load_order_headers(spark, out_dir + "/orders")
    assert sorted(spark_rows(back), key=str) == sorted(spark_rows(orders), key=str)


def test_csv_keeps_blanks_and_tells_empty_from_null(spark, out_dir):
    # Made-up user rows with awkward text for the test.
    rows = [(1, " a@b.c\t", "+7 (900) 000", None, None), (2, "", "007", None, None), (3, None, 'x,"y"\nz', None, None)]
    users = spark.createDataFrame(rows, "user_id bigint, email string, phone_number string, registration_date date, last_login_date date")
    loads.write_users(users, out_dir + "/u")
    back = {r.user_id: r for r in loads.load_users(spark, out_dir + "/u").collect()}
    assert back[1].email == " a@b.c\t" and back[2].email == "" and back[3].email is None
    assert back[2].phone_number == "007" and back[3].phone_number == 'x,"y"\nz'


def test_header_line_in_headerless_orders_becomes_null_row(spark, out_dir):
    with open(os.path.join(out_dir, "orders.csv"), "w") as f:
        f.write("order_id,order_date,order_customer_id,order_status\n1,2024-01-01T00:00:00.000000Z,5,complete\n")
    rows = loads.load_order_headers(spark, out_dir + "/orders.csv").collect()
    assert len(rows) == 2
    assert any(r.order_id is None and r.order_status == "order_status" for r in rows)


def test_single_line_mode_reads_the_same_plain_export(spark, sf001, out_dir):
    users = read_table(spark, sf001, "users")
    loads.write_users(users, out_dir + "/users")
    one = sorted(spark_rows(loads.load_users(spark, out_dir + "/users", multi_line=False)), key=str)
    assert one == sorted(spark_rows(users), key=str)


def test_null_counts_do_not_count_empty_blank_or_nan(spark):
    from martkit.operators.quality import null_counts

    df = spark.createDataFrame([("", float("nan")), (" ", None), (None, 1.0)], "s string, d double")
    got = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df, "t").collect()}
    assert got == {"s": (1, 3), "d": (1, 3)}
