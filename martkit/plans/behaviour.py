"""How customers behave over time: sessions behind payments, purchase scores and waits, and likely buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import exact
from martkit.operators.dedup import Order, keep_first
from martkit.operators.ranking import with_count_below
from martkit.plans.customers import completed_payments, deduplicated_sessions
from martkit.session import require_checkpoint_dir
from martkit.sources.tables import read_table

#: Scores run from 1 to this.
SCORES = 5
#: Days ahead for which purchases are predicted, and how many such spans of the past are learned from.
HORIZON, SNAPSHOTS = 90, 2


def utc_day(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def distinct_payments(transactions: DataFrame) -> DataFrame:
    """Completed payments with a user, one row for each transaction id."""
    known = completed_payments(transactions).where(F.col("user_id").isNotNull())
    return keep_first(known.select("transaction_id", "user_id", "transaction_date", "amount"), ["transaction_id"], [])


# --- Sessions behind payments -------------------------------------------------------------------------


def payment_session_attribution_table(transactions: DataFrame, activity: DataFrame) -> DataFrame:
    """Every completed payment with the user's latest session up to that day, however long ago.

    Of sessions that began at the same time the longest counts, then the smallest device name. Sessions are
    first reduced to the last one of each user's day, and payments to the days on which a user paid, so the
    search for the latest session runs over days, however many sessions or payments a user has.
    """
    sessions = deduplicated_sessions(activity).withColumn("day", utc_day(F.col("timestamp")))
    last = keep_first(
        sessions,
        ["user_id", "day"],
        [Order("timestamp", descending=True), Order("session_duration", descending=True), Order("device_type", nulls_last=True)],
    )
    session = F.struct(F.col("timestamp").alias("session_at"), "device_type", F.col("day").alias("session_day"))
    payments = distinct_payments(transactions)
    paid_days = payments.select("user_id", F.col("transaction_date").alias("day")).distinct().withColumn("session", F.lit(None).cast("struct<session_at: timestamp, device_type: string, session_day: date>"))
    days = last.select("user_id", "day", session.alias("session")).union(paid_days).groupBy("user_id", "day").agg(F.max("session").alias("session"))
    so_far = Window.partitionBy("user_id").orderBy("day")
    latest = days.select("user_id", F.col("day").alias("transaction_date"), F.last("session", ignorenulls=True).over(so_far).alias("session"))
    # Every payment's day is among the days, so this inner join loses none, and Spark can split a busy user's day.
    return payments.join(latest, ["user_id", "transaction_date"]).select(
        "transaction_id",
        "user_id",
        "transaction_date",
        "amount",
        "session.session_at",
        "session.device_type",
        F.datediff("transaction_date", "session.session_day").alias("days_since_session"),
    )


# --- Recency, frequency and money ------------------------------------------------------------------------


def customer_rfm_scores_table(transactions: DataFrame) -> DataFrame:
    """Every paying user scored from 1 to 5 by last purchase date, number of purchases and total amount.

    A score tells how many fifths of the users have a strictly lower figure, so equal figures score alike.
    """
    users = completed_payments(transactions).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum(exact(F.coalesce(F.col("amount"), F.lit(0.0)))).alias("total_amount"),
    )
    require_checkpoint_dir(users.sparkSession)
    users = users.checkpoint(eager=True)
    total = users.agg(F.count(F.lit(1))).scalar()
    figures = {"recency_score": "last_purchase_date", "frequency_score": "purchase_count", "monetary_score": "total_amount"}
    scored = users
    for name, figure in figures.items():
        scored = with_count_below(scored, figure, name)
    scores = [(F.floor(F.col(name) * SCORES / total) + 1).cast("int").alias(name) for name in figures]
    return scored.select("user_id", "last_purchase_date", "purchase_count", F.col("total_amount").cast("double"), *scores)


# --- Time to the next purchase -------------------------------------------------------------------------------


def repurchase_survival_table(transactions: DataFrame) -> DataFrame:
    """The estimated share of customers who haven't bought again, for every number of days since the first purchase.

    Customers who have bought once are counted for as long as the record watches them, and then leave the
    estimate (Kaplan-Meier), instead of counting as customers who never return.
    """
    per_day = distinct_payments(transactions).groupBy("user_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    # A user has no more entries here than the record has days.
    days = F.array_sort(F.collect_list(F.struct("transaction_date", "n"))).alias("days")
    users = per_day.groupBy("user_id").agg(days)
    first, later = F.col("days")[0], F.get("days", F.lit(1))["transaction_date"]
    second = F.when(first["n"] > 1, first["transaction_date"]).otherwise(later)
    end = transactions.agg(F.max("transaction_date")).scalar()
    waits = users.select(F.datediff(F.coalesce(second, end), first["transaction_date"]).alias("days"), second.isNotNull().alias("again"))
    counts = waits.groupBy("days").agg(F.count_if("again").alias("repurchased"), F.count_if(~F.col("again")).alias("censored"))
    # One row for each number of days: bounded by the record's length, so these windows need no partitions.
    onward = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("repurchased") + F.col("censored")).over(onward))
    stays = 1 - F.col("repurchased") / F.col("at_risk")
    survival = F.product(stays).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("days", "at_risk", "repurchased", "censored", survival.alias("survival"))


# --- Likely buyers ---------------------------------------------------------------------------------------------

FEATURES = ["bought", "bought_90", "bought_30", "since_purchase", "rate", "spent", "sessions_90", "since_session", "registered"]


def behaviour_until(cutoff: dt.date, users: DataFrame, payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each user's ``FEATURES`` as they were known at the end of ``cutoff``.

    ``users`` has ``user_id`` and ``registrations`` (dates), ``payments`` and ``sessions`` have a row for each
    user and ``day``. What happened later is never looked at.
    """
    day = F.lit(cutoff)
    age = F.datediff(day, F.col("day"))
    paid = payments.where(F.col("day") <= day).groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(age < 90, F.col("n")).otherwise(0)).alias("n_90"),
        F.sum(F.when(age < 30, F.col("n")).otherwise(0)).alias("n_30"),
        F.min(age).alias("last"),
        F.max(age).alias("first"),
        F.sum("amount").alias("amount"),
    )
    seen = sessions.where((F.col("day") <= day)).groupBy("user_id").agg(F.sum(F.when(age < 90, F.col("n")).otherwise(0)).alias("s_90"), F.min(age).alias("s_last"))
    joined = users.join(paid, "user_id", "left").join(seen, "user_id", "left")
    n, far = F.coalesce(F.col("n"), F.lit(0)), F.lit(1000)
    known = F.exists("registrations", lambda date: date <= day)
    return joined.select(
        "user_id",
        F.log1p(n).alias("bought"),
        F.log1p(F.coalesce("n_90", F.lit(0))).alias("bought_90"),
        F.log1p(F.coalesce("n_30", F.lit(0))).alias("bought_30"),
        F.log1p(F.coalesce("last", far)).alias("since_purchase"),
        F.log1p(HORIZON * n / (F.coalesce("first", far) + 30)).alias("rate"),
        F.log1p(F.greatest(F.coalesce("amount", F.lit(0.0)), F.lit(0.0))).alias("spent"),
        F.log1p(F.coalesce("s_90", F.lit(0))).alias("sessions_90"),
        F.log1p(F.coalesce("s_last", far)).alias("since_session"),
        F.coalesce(known, F.lit(False)).cast("double").alias("registered"),
    )


def purchase_propensity_table(users: DataFrame, transactions: DataFrame, activity: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """How likely each user was to buy in the last ``horizon`` days on record, and whether they did.

    A logistic regression learns from the spans of ``horizon`` days before that: from what was known when each
    began, and who bought in it. The scores then rest on what was known when the last span began.
    """
    require_checkpoint_dir(users.sparkSession)
    accounts = users.groupBy("user_id").agg(F.collect_set("registration_date").alias("registrations")).checkpoint(eager=True)
    bought = completed_payments(transactions).where(F.col("user_id").isNotNull())
    payments = bought.groupBy("user_id", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("amount"))).cast("double").alias("amount")).checkpoint(eager=True)
    sessions = deduplicated_sessions(activity).groupBy("user_id", utc_day(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    last = transactions.agg(F.max("transaction_date")).first()[0]
    if last is None:
        return accounts.select("user_id", F.lit(0.0).alias("score"), F.lit(False).alias("purchased"))

    def span(start: dt.date) -> DataFrame:
        within = (F.col("day") > F.lit(start)) & (F.col("day") <= F.lit(start + dt.timedelta(horizon)))
        buyers = payments.where(within).select("user_id").distinct().withColumn("purchased", F.lit(True))
        return behaviour_until(start, accounts, payments, sessions).join(buyers, "user_id", "left").withColumn("purchased", F.coalesce("purchased", F.lit(False)))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    as_of = last - dt.timedelta(horizon)
    past = [span(as_of - dt.timedelta(horizon * k)) for k in range(1, SNAPSHOTS + 1)]
    examples = past[0]
    for more in past[1:]:
        examples = examples.union(more)
    examples = assembler.transform(examples).select("features", F.col("purchased").cast("double").alias("label")).checkpoint(eager=True)
    current = span(as_of)
    outcomes = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bought")).first()
    if not outcomes["n"] or outcomes["bought"] in (0, outcomes["n"]):
        # Nothing tells buyers from others; all get the share of buyers so far.
        share = outcomes["bought"] / outcomes["n"] if outcomes["n"] else 0.0
        return current.select("user_id", F.lit(share).alias("score"), "purchased")
    model = LogisticRegression(regParam=0.001, maxIter=100).fit(examples)
    scored = model.transform(assembler.transform(current))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"), "purchased")


# --- Jobs --------------------------------------------------------------------------------------------------------


def payment_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed payment credited to the app session that preceded it."""
    return payment_session_attribution_table(read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "user_activity"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying user scored by how recently, how often and how much they bought."""
    return customer_rfm_scores_table(read_table(spark, data_dir, "transactions"))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to buy again after their first purchase."""
    return repurchase_survival_table(read_table(spark, data_dir, "transactions"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user is to buy within 90 days, beside what then happened."""
    return purchase_propensity_table(*(read_table(spark, data_dir, name) for name in ("users", "transactions", "user_activity")))


# --- Expected results as DuckDB SQL ----------------------------------------------------------------------------------

PAYMENT_SESSION_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, transaction_date, amount FROM transactions
           WHERE status = 'completed' AND user_id IS NOT NULL),
s AS (SELECT user_id, timestamp, lower(trim(device_type, ' ')) AS device_type, max(coalesce(session_duration, 0)) AS duration
      FROM user_activity GROUP BY ALL),
r AS (SELECT p.*, s.timestamp AS session_at, s.device_type, row_number() OVER (PARTITION BY transaction_id
             ORDER BY s.timestamp DESC NULLS LAST, s.duration DESC, s.device_type NULLS LAST) AS place
      FROM p LEFT JOIN s ON s.user_id = p.user_id AND (s.timestamp AT TIME ZONE 'UTC')::DATE <= p.transaction_date)
SELECT transaction_id, user_id, transaction_date, amount, session_at, device_type,
       date_diff('day', (session_at AT TIME ZONE 'UTC')::DATE, transaction_date)::INT AS days_since_session
FROM r WHERE place = 1
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH u AS (SELECT user_id, max(transaction_date) AS last_purchase_date, count(*) AS purchase_count,
                  sum(coalesce(amount, 0)::DECIMAL(18, 6)) AS total_amount
           FROM transactions WHERE status = 'completed' AND user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_purchase_date) - 1 AS recency,
             rank() OVER (ORDER BY purchase_count) - 1 AS frequency, rank() OVER (ORDER BY total_amount) - 1 AS money FROM u)
SELECT user_id, last_purchase_date, purchase_count, total_amount::DOUBLE AS total_amount, (1 + 5 * recency // n)::INT AS recency_score,
       (1 + 5 * frequency // n)::INT AS frequency_score, (1 + 5 * money // n)::INT AS monetary_score
FROM r
"""

REPURCHASE_SURVIVAL_SQL = """
WITH p AS (SELECT DISTINCT transaction_id, user_id, transaction_date FROM transactions WHERE status = 'completed' AND user_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS place, lead(transaction_date) OVER w AS second FROM p WINDOW w AS (PARTITION BY user_id ORDER BY transaction_date, transaction_id)),
w AS (SELECT date_diff('day', transaction_date, coalesce(second, (SELECT max(transaction_date) FROM transactions)))::INT AS days, second FROM o WHERE place = 1),
c AS (SELECT days, count(second) AS repurchased, count(*) - count(second) AS censored FROM w GROUP BY days),
r AS (SELECT *, (sum(repurchased + censored) OVER (ORDER BY days DESC))::BIGINT AS at_risk FROM c)
SELECT days, at_risk, repurchased, censored, product(1 - repurchased / at_risk) OVER (ORDER BY days) AS survival FROM r
"""
