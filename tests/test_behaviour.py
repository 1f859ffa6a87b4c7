import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.plans import behaviour
from oracle import assert_matches_sql

JOBS = [
    (behaviour.payment_session_attribution, behaviour.PAYMENT_SESSION_ATTRIBUTION_SQL),
    (behaviour.customer_rfm_scores, behaviour.CUSTOMER_RFM_SCORES_SQL),
    (behaviour.repurchase_survival, behaviour.REPURCHASE_SURVIVAL_SQL),
]
PAYMENTS = "transaction_id long, user_id long, transaction_date date, amount double, status string"
DAY = dt.date(2024, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, folder, job, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_sessions_of_the_same_time_are_told_apart(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)
    sessions = [
        (1, at(1, 23), "tablet", 5.0), (1, at(1, 23), "Mobile ", 9.0), (1, at(1, 23), "desktop", 9.0), (1, at(1, 23), None, 9.0),
        (1, at(1, 8), "tablet", 99.0), (1, at(3, 0), "tablet", 1.0), (2, at(5, 0), "tablet", 1.0),
    ]
    payments = [(1, 1, DAY, 1.0), (1, 1, DAY, 1.0), (2, 1, dt.date(2024, 5, 2), None), (3, 1, dt.date(2024, 5, 3), 1.0), (4, 2, DAY, 1.0), (5, None, DAY, 1.0)]
    found = behaviour.payment_session_attribution_table(
        spark.createDataFrame([(*p, "completed") for p in payments] + [(6, 1, DAY, 1.0, "failed")], PAYMENTS),
        spark.createDataFrame(sessions, "user_id long, timestamp timestamp, device_type string, session_duration double"),
    ).collect()
    assert sorted((r["transaction_id"], r["device_type"], r["days_since_session"]) for r in found) == [
        (1, "desktop", 0), (2, "desktop", 1), (3, "tablet", 0), (4, None, None),
    ]


def test_survival_of_a_worked_example(spark):
    """Waits of 1, 2 (still waiting), 3 and 3 days, and one user who bought twice on the first day."""
    after = lambda days: DAY + dt.timedelta(days)
    rows = [(1, 1, after(0)), (2, 1, after(1)), (3, 2, after(8)), (4, 3, after(0)), (5, 3, after(3)), (6, 4, after(2)), (7, 4, after(5)), (8, 5, after(4)), (9, 5, after(4)), (9, 5, after(4))]
    payments = spark.createDataFrame([(t, u, d, 1.0, "completed") for t, u, d in rows] + [(10, 6, after(10), 1.0, "failed")], PAYMENTS)
    found = [tuple(r) for r in behaviour.repurchase_survival_table(payments).orderBy("days").collect()]
    assert [r[:4] for r in found] == [(0, 5, 1, 0), (1, 4, 1, 0), (2, 3, 0, 1), (3, 2, 2, 0)]
    assert [r[4] for r in found] == pytest.approx([4 / 5, 3 / 5, 3 / 5, 0])


def ranking_quality(truth, score) -> float:
    """The chance that a buyer scores above another user, ties counting half."""
    true, false = np.sort(score[truth]), np.sort(score[~truth])
    below = (np.searchsorted(false, true, "left") + np.searchsorted(false, true, "right")) / 2
    return below.mean() / len(false)


def test_likely_buyers_are_told_from_others(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = behaviour.purchase_propensity(spark, folder).toPandas()
    payments = spark.read.parquet(f"{folder}/transactions.parquet")
    as_of = payments.agg(F.date_sub(F.max("transaction_date"), 90)).first()[0]
    before = payments.where((F.col("status") == "completed") & (F.col("transaction_date") <= F.lit(as_of))).groupBy("user_id").count().toPandas()
    counted = scored.merge(before, "left", "user_id")["count"].fillna(0).to_numpy()
    truth, score = scored["purchased"].to_numpy(), scored["score"].to_numpy()
    assert truth.sum() >= 50 and (~truth).sum() >= 50 and scored["user_id"].is_unique
    assert ranking_quality(truth, score) > ranking_quality(truth, counted) - 0.01
    assert 0.67 < score.sum() / truth.sum() < 1.5


def test_later_records_do_not_move_scores(spark, sf001):
    users, payments, sessions = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("users", "transactions", "user_activity"))
    end = payments.agg(F.max("transaction_date")).first()[0]
    as_of = F.lit(end - dt.timedelta(90))
    later = F.col("transaction_date") > as_of
    changed = payments.where(~later | (F.col("transaction_date") == F.lit(end))).withColumn("status", F.when(later, "failed").otherwise(F.col("status")))
    fewer = sessions.where(F.to_date("timestamp") <= as_of)
    moved = users.withColumn("last_login_date", F.lit(None).cast("date")).withColumn("registration_date", F.when(F.col("registration_date") <= as_of, F.col("registration_date")).otherwise(F.lit(end)))
    first = {r["user_id"]: r["score"] for r in behaviour.purchase_propensity_table(users, payments, sessions).collect()}
    second = behaviour.purchase_propensity_table(moved, changed, fewer).collect()
    assert not any(r["purchased"] for r in second) and {r["user_id"]: r["score"] for r in second} == pytest.approx(first, abs=1e-6)


def test_scores_without_payments_or_buyers(spark):
    users = spark.createDataFrame([(1, None), (1, DAY), (2, None)], "user_id long, registration_date date")
    sessions = spark.createDataFrame([], "user_id long, timestamp timestamp, device_type string, session_duration double")
    for rows in ([], [(1, 1, DAY, 1.0, "completed")]):
        found = behaviour.purchase_propensity_table(users, spark.createDataFrame(rows, PAYMENTS), sessions).collect()
        assert sorted((r["user_id"], r["score"], r["purchased"]) for r in found) == [(1, 0.0, bool(rows)), (2, 0.0, False)]
