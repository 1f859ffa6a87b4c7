"""Property tests of the exact-arithmetic helpers and of the row-level operators."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.functions.numeric import percent_half_up, round_half_up_ratio
from martkit.operators.expand import repeat_rows
from martkit.operators.ranking import with_position
from martkit.plans import customers

FEW = settings(max_examples=15, deadline=None)


@FEW
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_rounding_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"))).collect()]
    want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


@FEW
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=20), st.integers(0, 10**9))
def test_percentages_are_exact_half_up(spark, parts, extra):
    whole = sum(parts) + extra
    df = spark.createDataFrame([(p,) for p in parts], "p long")
    got = [r[0] for r in df.select(percent_half_up(F.col("p"), F.lit(whole))).collect()]
    if whole == 0:
        assert got == [None] * len(parts)
    else:
        want = [float((Decimal(p * 100) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for p in parts]
        assert got == want


@FEW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 30)), max_size=40), st.integers(1, 6))
def test_positions_are_dense_and_sorted(spark, rows, parts):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id long, a long, b long").repartition(parts)
    got = with_position(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    keys = [(-r.a, r.b, r.id) for r in got]
    assert keys == sorted(keys)


@FEW
@given(st.lists(st.integers(0, 40), max_size=15), st.integers(1, 7))
def test_repeat_rows_is_exact(spark, counts, chunk):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k long, n long")
    got = sorted(r.k for r in repeat_rows(df, "n", chunk=chunk, spread=3).collect())
    assert got == sorted(k for k, c in enumerate(counts) for _ in range(c))


TX = "transaction_id bigint, user_id bigint, transaction_date date, amount double, status string, payment_method string, currency string"


@FEW
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 60)), min_size=1, max_size=25))
def test_mean_gap_telescopes(spark, rows):
    start = dt.date(2024, 1, 1)
    tx = spark.createDataFrame(
        [(i, u, start + dt.timedelta(days=d), 1.0, "completed", None, None) for i, (u, d) in enumerate(rows)], TX
    )
    got = {r.user_id: r.avg_days_between_purchases for r in customers.purchase_cadence_table(tx).collect()}
    for user in {u for u, _ in rows}:
        days = sorted(d for u, d in rows if u == user)
        gaps = [b - a for a, b in zip(days, days[1:])]
        want = None if not gaps else float((Decimal(sum(gaps)) / len(gaps)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[user] == want


USERS = "user_id bigint, email string, phone_number string, registration_date date, last_login_date date"
maybe_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "ä"]))
maybe_day = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)))


@FEW
@given(st.lists(st.tuples(st.integers(1, 4), maybe_text, maybe_text, maybe_day, maybe_day), min_size=1, max_size=30))
def test_latest_user_rows_match_a_brute_force_sort(spark, rows):
    got = {r.user_id: tuple(r) for r in customers.latest_users(spark.createDataFrame(rows, USERS)).collect()}

    def rank(row):
        _, email, phone, reg, login = row
        # Latest login first (NULL oldest), then smallest email, phone, registration, NULL first.
        return (
            login is None, -(login.toordinal() if login else 0),
            email is not None, email or "", phone is not None, phone or "", reg is not None, reg or dt.date.min,
        )

    for user in {r[0] for r in rows}:
        assert got[user] == min((r for r in rows if r[0] == user), key=rank)
