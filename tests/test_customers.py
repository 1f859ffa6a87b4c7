import datetime as dt
import os

import pytest

from martkit.plans import customers as cu
from oracle import assert_matches_sql, duck

CASES = [
    (cu.clean_emails, cu.CLEAN_EMAILS_SQL),
    (cu.clean_phones, cu.CLEAN_PHONES_SQL),
    (cu.latest_user_records, cu.LATEST_USER_RECORDS_SQL),
    (cu.contact_validation, cu.CONTACT_VALIDATION_SQL),
    (cu.quality_rule_violations, cu.QUALITY_RULE_VIOLATIONS_SQL),
    (cu.user_payment_mart, cu.USER_PAYMENT_MART_SQL),
    (cu.activity_sessions_deduplicated, cu.ACTIVITY_SESSIONS_DEDUPLICATED_SQL),
    (cu.session_metrics, cu.SESSION_METRICS_SQL),
    (cu.purchase_cadence, cu.PURCHASE_CADENCE_SQL),
    (cu.previous_purchase_gap, cu.PREVIOUS_PURCHASE_GAP_SQL),
    (cu.user_activity_mart, cu.USER_ACTIVITY_MART_SQL),
    (cu.customer_360, cu.CUSTOMER_360_SQL),
    (cu.payment_method_groups, cu.PAYMENT_METHOD_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path)


USERS = "user_id bigint, email string, phone_number string, registration_date date, last_login_date date"


def test_email_and_phone_cleaning_cases(spark):
    # Made-up contact details for the test.
    rows = [
        (1, " A.B@Example.COM ", "8 (900) 000-00-01", None, None),
        (2, "a@b", "+7 900 000 00 01", None, None),
        (3, "\ta@b.com", "9000000001", None, None),
        (4, None, "+1 555 000 0001", None, None),
        (5, "x@y.io", "12345", None, None),
        (6, "x@y.io", "none", None, None),
        (7, "x@y.io", None, None, None),
    ]
    got = {r.user_id: r for r in cu.contacts_of(spark.createDataFrame(rows, USERS)).collect()}
    assert (got[1].clean_email, got[1].is_valid_email) == ("a.b@example.com", True)
    assert got[2].is_valid_email is False and got[3].is_valid_email is False
    assert got[4].clean_email is None and got[4].is_valid_email is None
    assert {got[i].clean_phone for i in (1, 2, 3)} == {"+79000000001"}
    assert (got[4].clean_phone, got[4].is_valid_phone) == ("+75550000001", True)
    assert (got[5].clean_phone, got[5].is_valid_phone) == ("+712345", False)
    assert (got[6].clean_phone, got[6].is_valid_phone) == ("+7", False)
    assert got[7].clean_phone is None and got[7].is_valid_phone is None
    assert got[4].is_valid_contact is None and got[5].is_valid_contact is False


def test_latest_user_row_wins(spark):
    # Made-up accounts for the test.
    rows = [
        (1, "b@x.io", "1", dt.date(2020, 1, 1), dt.date(2024, 1, 2)),
        (1, "a@x.io", "2", dt.date(2020, 1, 1), dt.date(2024, 1, 1)),
        (1, "a@x.io", "3", dt.date(2020, 1, 1), None),
        (2, None, "5", dt.date(2020, 1, 1), None),
        (2, "c@x.io", "4", dt.date(2020, 1, 1), None),
    ]
    got = {r.user_id: r for r in cu.latest_users(spark.createDataFrame(rows, USERS)).collect()}
    assert got[1].email == "b@x.io" and got[2].email is None


TX = "transaction_id bigint, user_id bigint, transaction_date date, amount double, status string, payment_method string, currency string"


def test_cadence_and_gaps(spark):
    d = dt.date
    rows = [
        (1, 7, d(2024, 1, 1), 10.0, "completed", "card", "USD"),
        (2, 7, d(2024, 1, 1), None, "completed", " card", "usd"),
        (3, 7, d(2024, 1, 11), 20.0, "completed", "Card ", "eur"),
        (3, 7, d(2024, 1, 11), 20.0, "completed", "Card ", "eur"),
        (4, 7, d(2024, 1, 5), 99.0, "Completed", "card", "usd"),
        (5, 8, d(2024, 1, 1), 1.005, "completed", "paypal", None),
    ]
    tx = spark.createDataFrame(rows, TX)
    cadence = {r.user_id: r for r in cu.purchase_cadence_table(tx).collect()}
    assert cadence[7].total_transactions == 4
    assert cadence[7].avg_transaction_amount == 12.5
    assert cadence[7].avg_days_between_purchases == 3.33
    assert cadence[8].avg_days_between_purchases is None
    gaps = sorted((r.transaction_id, r.days_since_previous) for r in cu.previous_purchase_table(tx).collect())
    assert gaps == [(1, None), (2, 0), (3, 0), (3, 10), (5, None)]
    totals = {r.user_id: r for r in cu.payment_totals(tx).collect()}
    assert totals[7].card_payments_count == 1 and totals[7].usd_payments_count == 2


def test_repeated_copies_expand_back_to_rows(spark):
    rows = [(1, 1, dt.date(2024, 1, 2), 1.0, "completed", None, None)] * 5 + [(0, 1, dt.date(2024, 1, 1), 1.0, "completed", None, None)]
    got = sorted((r.transaction_id, r.days_since_previous) for r in cu.previous_purchase_table(spark.createDataFrame(rows, TX)).collect())
    assert got == [(0, None), (1, 0), (1, 0), (1, 0), (1, 0), (1, 1)]


ACT = "user_id bigint, timestamp timestamp, device_type string, session_duration double"


def test_session_dedup_keeps_longest(spark):
    t = dt.datetime(2024, 1, 1, 10)
    rows = [(1, t, "Mobile ", 10.0), (1, t, "mobile", 30.0), (1, t, None, None), (2, t, "tablet", 1.0)]
    got = {r.user_id: r for r in cu.session_metrics_table(spark.createDataFrame(rows, ACT)).collect()}
    assert (got[1].total_sessions, got[1].avg_session_duration, got[1].unique_devices) == (2, 15.0, 1)


def test_activity_mart_fills_zero(spark):
    users = spark.createDataFrame([(1, None, None, dt.date(2020, 1, 1), None)], USERS)
    tx = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), 5.0, "completed", "card", "usd")], TX)
    act = spark.createDataFrame([(2, dt.datetime(2024, 1, 1), "mobile", 1.0)], ACT)
    row = cu.user_activity_mart_table(users, tx, act).first()
    assert (row.avg_days_between_purchases, row.total_sessions, row.is_active, row.total_transactions) == (0.0, 0, 0, 1)


def test_approximate_daily_users_within_bound(spark, sf001):
    approx = {r.activity_date: r.approx_users for r in cu.approx_daily_active_users(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(timezone('UTC', timestamp) AS DATE), count(DISTINCT user_id) FROM user_activity GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    con = duck(sf001)
    for r in cu.approx_amount_quantiles(spark, sf001).collect():
        where = "currency IS NULL" if r.currency is None else f"lower(trim(currency, ' ')) = '{r.currency}'"
        amounts = sorted(a for (a,) in con.execute(
            f"SELECT amount FROM transactions WHERE status = 'completed' AND amount IS NOT NULL AND {where}").fetchall())
        n = len(amounts)
        assert r.completed_rows == n
        for q, value in ((0.5, r.p50_amount), (0.9, r.p90_amount)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, *_ in rows:
        parent.setdefault(uid, uid)
    by_contact = {}
    for uid, email, valid_e, phone, valid_p in rows:
        for key, ok in ((("e", email), valid_e), (("p", phone), valid_p)):
            if ok:
                by_contact.setdefault(key, []).append(uid)
    for ids in by_contact.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for uid in parent:
        groups.setdefault(find(uid), set()).add(uid)
    return {uid: (min(g), len(g)) for g in groups.values() for uid in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    users = cu._read(spark, path, "users")
    cleaned = cu.with_clean_phone(cu.with_clean_email(users))
    rows = [(r.user_id, r.clean_email, r.is_valid_email, r.clean_phone, r.is_valid_phone) for r in cleaned.collect()]
    expected = _brute_clusters(rows)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in cu.user_contact_clusters(spark, path).collect()}
    assert got == expected


def test_clusters_follow_chains(spark):
    # Made-up contacts: 1-2 share an e-mail, 2-3 a phone, 3-4 an e-mail; 5 is alone.
    rows = [
        (4, "c@x.io", "1", None, None), (3, "c@x.io", "+79000000003", None, None),
        (2, "a@x.io", "+79000000003", None, None), (1, "A@x.io ", None, None, None),
        (5, "bad", "+79000000003x", None, None), (1, "a@x.io", None, None, None),
    ]
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in cu.contact_clusters_table(spark.createDataFrame(rows, USERS)).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohort_retention_matches_expected_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(cu.customer_cohort_retention(spark, path), cu.CUSTOMER_COHORT_RETENTION_SQL, path)


def test_quality_rules_fire_on_corrupted_contacts(spark):
    from martkit.operators.quality import QualityCheckError, enforce

    # Deliberately corrupted contact rows, made up for the test: flags that contradict the values.
    rows = [
        (1, "A@B.COM", "+79000000001", True, "+79000000001", True, True),
        (2, "a@b.com", "+7900", True, "+7900", True, True),
        (3, "a@b.com", None, True, None, None, True),
        (4, "a@b.com", "+79000000001", True, "+79000000001", True, True),
    ]
    df = spark.createDataFrame(
        rows, "user_id bigint, clean_email string, phone_number string, is_valid_email boolean, "
        "clean_phone string, is_valid_phone boolean, is_valid_contact boolean")
    report = {r.rule: r.violations for r in cu.contact_rule_violations(df).collect()}
    assert report == {"wrong_email_format": 1, "wrong_phone_format": 1, "invalid_contact_flag": 1}
    with pytest.raises(QualityCheckError, match="wrong_email_format=1"):
        enforce(cu.contact_rule_violations(df))


def test_strict_phone_rule_rejects_foreign_numbers(spark):
    from martkit.functions.contacts import with_clean_phone

    # Made-up phone numbers for the test.
    rows = [(1, "+1 555 000 0001"), (2, "8 900 000 00 01"), (3, "9000000001"), (4, "7900000000")]
    df = spark.createDataFrame(rows, "user_id bigint, phone_number string")
    loose = {r.user_id: r.is_valid_phone for r in with_clean_phone(df).collect()}
    strict = {r.user_id: r.is_valid_phone for r in with_clean_phone(df, strict=True).collect()}
    assert loose == {1: True, 2: True, 3: True, 4: True}
    assert strict == {1: False, 2: True, 3: True, 4: False}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_exports_give_the_same_marts(spark, folder, out_dir):
    from martkit.plans.loads import write_table_csv

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    for table in ("users", "transactions", "user_activity"):
        write_table_csv(cu._read(spark, path, table), out_dir, table)
    assert_matches_sql(cu.contact_validation(spark, out_dir, fmt="csv"), cu.CONTACT_VALIDATION_SQL, path)
    assert_matches_sql(cu.user_payment_mart(spark, out_dir, fmt="csv"), cu.USER_PAYMENT_MART_SQL, path)
    assert_matches_sql(cu.user_activity_mart(spark, out_dir, fmt="csv"), cu.USER_ACTIVITY_MART_SQL, path)


def test_csv_exports_keep_texts_with_line_breaks_whole(spark, out_dir):
    """A line break in an e-mail or a payment method must not tear its row in two."""
    from martkit.plans.loads import write_table_csv

    day = dt.date(2024, 1, 2)
    # Made-up accounts and payments.
    tables = {
        "users": ([(1, "ann@x.example\nbob@x.example", "+7 900 123-45-67", day, day), (2, 'quoted ", text\r\n', None, None, day)],
                  "user_id long, email string, phone_number string, registration_date date, last_login_date date"),
        "transactions": ([(1, 1, day, 5.0, "completed", "card\n", "USD")],
                         "transaction_id long, user_id long, transaction_date date, amount double, status string, payment_method string, currency string"),
        "user_activity": ([(2, dt.datetime(2024, 1, 2, 3), "mob\nile", 4.0)], "user_id long, timestamp timestamp, device_type string, session_duration double"),
    }
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        write_table_csv(table, out_dir, name)
        table.write.parquet(f"{out_dir}/{name}.parquet")
    for job in (cu.contact_validation, cu.user_payment_mart, cu.user_activity_mart):
        from_csv, from_parquet = job(spark, out_dir, fmt="csv").collect(), job(spark, out_dir).collect()
        assert sorted(from_csv) == sorted(from_parquet) and [r["user_id"] for r in sorted(from_csv)] == [1, 2]
