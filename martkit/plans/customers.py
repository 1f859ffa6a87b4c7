"""Customer area: validated contacts, payment and activity marts, and identity clusters.

Inputs are raw exports: users (accounts, possibly listed more than once), transactions (payment
attempts) and user_activity (app sessions). Every mart has exactly one row per user id on file;
the user row kept for an id is the one with the latest login (see ``latest_users``).

Per-user metrics are computed with aggregations only. Duplicates collapse in map-side partial
aggregates, so a user that holds a large share of all rows is spread over many tasks until its
rows have been reduced to a handful. Means that are reported rounded are computed exactly
(decimal sums, integer half-up rounding).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.contacts import (
    LOWER_EMAIL_PATTERN,
    PHONE_DIGITS,
    PHONE_PREFIX,
    with_clean_email,
    with_clean_phone,
)
from martkit.functions.labels import normalise_word
from martkit.functions.numeric import exact, percent_half_up, round_half_up_mean, round_half_up_ratio
from martkit.operators.components import connected_components, group_edges, join_spread
from martkit.operators.dedup import Order, keep_first
from martkit.operators.expand import repeat_rows
from martkit.operators.joins import join_inline_lookup
from martkit.operators.metrics import attach_metrics, conditional_counts
from martkit.operators.quality import enforce, rule_violations
from martkit.sources.sinks import save_report
from martkit.sources.tables import read_table

log = logging.getLogger(__name__)

COMPLETED = "completed"
# Lower-cased payment methods and currencies that get their own count column in the payment mart.
COUNTED_METHODS = {"card_payments_count": "card", "paypal_payments_count": "paypal"}
COUNTED_CURRENCIES = {"usd_payments_count": "usd", "eur_payments_count": "eur"}
# Default payment-method groups: (method, method_group).
DEFAULT_METHOD_GROUPS = [("card", "card"), ("paypal", "wallet"), ("bank_transfer", "bank"), ("cash", "cash")]
# Largest inline lookup that is broadcast to every task.
MAX_BROADCAST_LOOKUP_ROWS = 100_000


# --- Users and contacts ---------------------------------------------------------------------


def latest_users(users: DataFrame) -> DataFrame:
    """One row per user id: the latest login (NULL oldest), then smallest email, phone, registration."""
    return keep_first(
        users,
        ["user_id"],
        [
            Order("last_login_date", descending=True, nulls_last=True),
            Order("email"),
            Order("phone_number"),
            Order("registration_date"),
        ],
    )


def clean_emails_table(users: DataFrame) -> DataFrame:
    return with_clean_email(users)


def clean_phones_table(users: DataFrame) -> DataFrame:
    return with_clean_phone(users)


def contacts_of(latest: DataFrame) -> DataFrame:
    cleaned = with_clean_phone(with_clean_email(latest))
    return cleaned.withColumn("is_valid_contact", F.col("is_valid_email") & F.col("is_valid_phone"))


def contact_validation_table(users: DataFrame) -> DataFrame:
    """One row per user with cleaned e-mail and phone and three validity flags."""
    return contacts_of(latest_users(users))


def contact_rules(contacts: DataFrame) -> dict[str, Column]:
    """The consistency rules of a validated contact list: each test is TRUE on a broken row."""
    email, phone = F.col("clean_email"), F.col("clean_phone")
    return {
        "wrong_email_format": F.col("is_valid_email") & ~email.rlike(LOWER_EMAIL_PATTERN),
        "wrong_phone_format": F.col("is_valid_phone")
        & (~phone.startswith(PHONE_PREFIX) | (F.length(phone) != len(PHONE_PREFIX) + PHONE_DIGITS)),
        "invalid_contact_flag": F.col("is_valid_contact")
        & (~F.coalesce(F.col("is_valid_email"), F.lit(False)) | ~F.coalesce(F.col("is_valid_phone"), F.lit(False))),
    }


def contact_rule_violations(contacts: DataFrame) -> DataFrame:
    return rule_violations(contacts, contact_rules(contacts))


# --- Payments ------------------------------------------------------------------------------------


def completed_payments(transactions: DataFrame) -> DataFrame:
    """Payment attempts whose status is exactly 'completed' (case-sensitive, untrimmed)."""
    return transactions.where(F.col("status") == COMPLETED)


def payment_totals(transactions: DataFrame) -> DataFrame:
    """Per user id: completed-payment count, total (NULL as 0) and per-method/currency counts."""
    method, currency = F.lower(F.col("payment_method")), F.lower(F.col("currency"))
    counts = conditional_counts(method, COUNTED_METHODS) + conditional_counts(currency, COUNTED_CURRENCIES)
    return completed_payments(transactions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(exact(F.coalesce(F.col("amount"), F.lit(0.0)))).alias("total_amount"),
        *counts,
    )


PAYMENT_MEASURES = ["transaction_count", "total_amount", *COUNTED_METHODS, *COUNTED_CURRENCIES]


def payment_mart_of(latest: DataFrame, transactions: DataFrame) -> DataFrame:
    joined = latest.select("user_id", "email", "registration_date").join(payment_totals(transactions), "user_id", "left")
    filled = [
        F.coalesce(F.col(m), F.lit(0)).cast("double" if m == "total_amount" else "bigint").alias(m)
        for m in PAYMENT_MEASURES
    ]
    return joined.select("user_id", "email", "registration_date", *filled)


def user_payment_mart_table(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user on file: completed-payment count, total and counts by card, PayPal, USD and EUR."""
    return payment_mart_of(latest_users(users), transactions)


def payment_mart_checks(mart: DataFrame) -> DataFrame:
    """User ids listed more than once, and NULL totals, in a payment mart (both must be 0)."""
    checks = mart.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("duplicate_user_ids"),
        F.count_if(F.col("total_amount").isNull()).alias("null_total_amount"),
    )
    return checks.unpivot([], ["duplicate_user_ids", "null_total_amount"], "rule", "violations")


def method_groups_table(transactions: DataFrame, lookup: list[tuple[str, str]] = DEFAULT_METHOD_GROUPS) -> DataFrame:
    """Every payment with its normalised method and the method group from an inline lookup."""
    keyed = transactions.withColumn("method_key", normalise_word(F.col("payment_method")))
    joined = join_inline_lookup(
        keyed, lookup, "method string, method_group string", "method_key", "method",
        max_broadcast_rows=MAX_BROADCAST_LOOKUP_ROWS,
    )
    return joined.select(*transactions.columns, "method_key", "method_group")


def amount_quantiles_table(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed amounts per normalised currency."""
    rows = completed_payments(transactions).where(F.col("amount").isNotNull())
    quantiles = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    grouped = rows.groupBy(normalise_word(F.col("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("completed_rows"), quantiles.alias("q")
    )
    return grouped.select(
        "currency", "completed_rows", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p90_amount")
    )


# --- Purchases over time ----------------------------------------------------------------------------


def purchase_cadence_table(transactions: DataFrame) -> DataFrame:
    """Per user id: completed purchases, mean amount and mean days between consecutive purchases.

    The mean gap between consecutive purchases telescopes to (last - first) / (n - 1), so it
    needs only the first and last date and the count, not an ordered window over the user's rows.
    """
    return cadence_metrics(cadence_totals(transactions))


def cadence_totals(transactions: DataFrame) -> DataFrame:
    """Per user id: completed purchases ``n``, exact amount ``total``, ``first`` and ``last`` date.

    Every column merges across partial results, so the same totals can be kept incrementally.
    """
    return completed_payments(transactions).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact(F.coalesce(F.col("amount"), F.lit(0.0)))).alias("total"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )


def cadence_metrics(per_user: DataFrame, *keep: str) -> DataFrame:
    """Purchase count, rounded mean amount and rounded mean gap from ``cadence_totals`` rows.

    Columns named in ``keep`` are carried through unchanged.
    """
    span = F.datediff(F.col("last"), F.col("first"))
    return per_user.select(
        "user_id",
        *keep,
        F.col("n").alias("total_transactions"),
        round_half_up_mean(F.col("total"), F.col("n")).alias("avg_transaction_amount"),
        F.when(F.col("n") > 1, round_half_up_ratio(span, F.col("n") - 1)).alias("avg_days_between_purchases"),
    )


def previous_purchase_table(transactions: DataFrame) -> DataFrame:
    """Every completed purchase with the date of the user's previous one and the days since it.

    Rows are ordered by date, then id. Only the first purchase of a user's day can follow an
    earlier day; every other purchase follows one on the same day. So the ordered window runs over
    distinct (user, day) pairs only - at most one row per day per user - and copies of a purchase
    are counted instead of carried, then expanded back to rows in spread-out chunks.
    """
    rows = completed_payments(transactions).where(F.col("user_id").isNotNull())
    copies = rows.groupBy("user_id", "transaction_date", "transaction_id").agg(F.count(F.lit(1)).alias("k"))
    days = copies.groupBy("user_id", "transaction_date").agg(F.min("transaction_id").alias("first_id"))
    by_day = Window.partitionBy("user_id").orderBy("transaction_date")
    days = days.withColumn("day_before", F.lag("transaction_date").over(by_day))
    # Joined by the purchase's id as well, so a user's busy day is spread over tasks.
    firsts = days.select("user_id", "transaction_date", F.col("first_id").alias("transaction_id"), "day_before", F.lit(True).alias("first"))
    joined = copies.where(F.col("transaction_date").isNotNull()).join(firsts, ["user_id", "transaction_date", "transaction_id"], "left")
    # The first copy of a day's first purchase follows the previous day; every other row follows
    # a purchase on the same day. Each (previous date, count) pair becomes counted rows in one pass.
    def pair(prev: Column, n: Column) -> Column:
        return F.struct(prev.alias("previous_date"), n.cast("long").alias("n"))

    same_day = F.col("transaction_date")
    pairs = F.when(
        F.col("first"),
        F.array(pair(F.col("day_before"), F.lit(1)), pair(same_day, F.col("k") - 1)),
    ).otherwise(F.array(pair(same_day, F.col("k"))))
    cols = ["transaction_id", "user_id", "transaction_date"]
    counted = joined.select(*cols, F.explode(pairs).alias("p")).select(*cols, "p.previous_date", "p.n")
    expanded = repeat_rows(counted, "n")
    return expanded.select(
        *cols, "previous_date", F.datediff("transaction_date", "previous_date").alias("days_since_previous")
    )


# --- Sessions --------------------------------------------------------------------------------------


def deduplicated_sessions(activity: DataFrame) -> DataFrame:
    """Sessions with a normalised device and NULL durations as 0, one per (user, time, device).

    Among repeats of a session the longest duration is kept; a NULL device is one value.
    """
    normalised = activity.select(
        "user_id",
        "timestamp",
        normalise_word(F.col("device_type")).alias("device_type"),
        F.coalesce(F.col("session_duration"), F.lit(0.0)).alias("session_duration"),
    )
    return normalised.groupBy("user_id", "timestamp", "device_type").agg(
        F.max("session_duration").alias("session_duration")
    )


def session_metrics_of(sessions: DataFrame) -> DataFrame:
    """Per user: sessions, mean duration (half up, 2 places) and distinct non-NULL devices."""
    per_device = sessions.groupBy("user_id", "device_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact(F.col("session_duration"))).alias("total")
    )
    per_user = per_device.groupBy("user_id").agg(
        F.sum("n").alias("total_sessions"),
        F.sum("total").alias("total"),
        F.count("device_type").alias("unique_devices"),
    )
    return per_user.select(
        "user_id",
        F.col("total_sessions").cast("bigint").alias("total_sessions"),
        round_half_up_mean(F.col("total"), F.col("total_sessions")).alias("avg_session_duration"),
        "unique_devices",
    )


def session_metrics_table(activity: DataFrame) -> DataFrame:
    return session_metrics_of(deduplicated_sessions(activity))


def daily_active_users_table(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++, relative standard deviation ``rsd``)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("timestamp")) / F.lit(86_400_000_000)).cast("int"))
    return activity.groupBy(day.alias("activity_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


# --- Marts -------------------------------------------------------------------------------------------

ACTIVITY_METRICS = {
    "total_sessions": "bigint",
    "avg_session_duration": "double",
    "unique_devices": "bigint",
    "total_transactions": "bigint",
    "avg_transaction_amount": "double",
    "avg_days_between_purchases": "double",
}


def activity_mart_of(latest: DataFrame, transactions: DataFrame, activity: DataFrame) -> DataFrame:
    return assemble_activity_mart(latest, session_metrics_table(activity), purchase_cadence_table(transactions))


def assemble_activity_mart(latest: DataFrame, sessions: DataFrame, cadence: DataFrame) -> DataFrame:
    """The activity mart from kept user rows, per-user session metrics and purchase cadence."""
    users = latest.select("user_id", "registration_date", "last_login_date")
    joined = attach_metrics(
        users,
        [sessions.withColumn("is_active", F.lit(1)), cadence],
        "user_id",
        fill={**{m: 0 for m in ACTIVITY_METRICS}, "is_active": 0},
    )
    typed = [F.col(m).cast(t).alias(m) for m, t in ACTIVITY_METRICS.items()]
    return joined.select("user_id", "registration_date", "last_login_date", *typed, F.col("is_active").cast("int"))


def user_activity_mart_table(users: DataFrame, transactions: DataFrame, activity: DataFrame) -> DataFrame:
    """Every user with session metrics, purchase metrics and an activity flag (gaps filled with 0)."""
    return activity_mart_of(latest_users(users), transactions, activity)


def activity_mart_checks(mart: DataFrame) -> DataFrame:
    """NULL user ids and NULL metric values in an activity mart (all must be 0)."""
    checks = {"null_user_id": F.count_if(F.col("user_id").isNull())}
    checks.update({f"null_{m}": F.count_if(F.col(m).isNull()) for m in ACTIVITY_METRICS})
    row = mart.agg(*[v.alias(k) for k, v in checks.items()])
    return row.unpivot([], list(checks), "rule", "violations")


def customer_360_table(users: DataFrame, transactions: DataFrame, activity: DataFrame) -> DataFrame:
    """One wide row per user: validated contacts, payment mart and activity mart columns.

    Each input is aggregated once: the user export is deduplicated once (contacts are a
    projection of the kept rows), completed payments are grouped once per user for both the
    payment and the cadence measures, and sessions once; the three per-user tables are joined.
    """
    contacts = contacts_of(latest_users(users)).select("user_id", "clean_email", "clean_phone", "is_valid_contact")
    cadence = cadence_metrics(cadence_totals(transactions), "total")
    sessions = session_metrics_table(activity).withColumn("is_active", F.lit(1))
    joined = attach_metrics(
        contacts,
        [cadence, sessions],
        "user_id",
        fill={"total_transactions": 0, "total": 0, "total_sessions": 0, "avg_session_duration": 0.0,
              "avg_days_between_purchases": 0.0, "is_active": 0},
    )
    return joined.select(
        "user_id",
        "clean_email",
        "clean_phone",
        "is_valid_contact",
        F.col("total_transactions").cast("bigint").alias("transaction_count"),
        F.col("total").cast("double").alias("total_amount"),
        F.col("total_sessions").cast("bigint"),
        F.col("avg_session_duration").cast("double"),
        F.col("total_transactions").cast("bigint"),
        F.col("avg_days_between_purchases").cast("double"),
        F.col("is_active").cast("int"),
    )


# --- Cohorts ---------------------------------------------------------------------------------------------


def cohort_retention_table(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of each registration-month cohort with a completed payment in each month since.

    Every month up to the last one with a completed payment has a row, also when nobody paid.

    Cohorts come from the kept user rows (users without a registration date have none); a
    user counts once per month however many payments it made. Months before registration are
    left out.
    """
    cohorts = latest_users(users).where(F.col("registration_date").isNotNull()).select(
        "user_id", F.trunc("registration_date", "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    months = completed_payments(transactions).select(
        "user_id", F.trunc("transaction_date", "month").alias("activity_month")
    ).distinct()
    active = months.join(cohorts, "user_id").select(
        "cohort_month", F.months_between("activity_month", "cohort_month").cast("int").alias("months_since")
    ).where(F.col("months_since") >= 0)
    counts = active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    last = months.agg(F.max("activity_month")).scalar()
    span = F.months_between(last, "cohort_month").cast("int")
    grid = sizes.where(span >= 0).withColumn("months_since", F.explode(F.sequence(F.lit(0), span)))
    return grid.join(counts, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        percent_half_up(F.coalesce("active_users", F.lit(0)), F.col("cohort_users")).alias("retention_pct"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of registration cohorts by completed payments."""
    return cohort_retention_table(_read(spark, data_dir, "users"), _read(spark, data_dir, "transactions"))


# --- Identity clusters ---------------------------------------------------------------------------------


def contact_clusters_table(users: DataFrame) -> DataFrame:
    """Clusters of user ids that share a valid cleaned e-mail or phone (transitively)."""
    cleaned = with_clean_phone(with_clean_email(users))
    # Both kinds of contact in one pass: an e-mail and a phone never share a key.
    contacts = F.array(
        F.when(F.col("is_valid_email"), F.concat(F.lit("e:"), F.col("clean_email"))),
        F.when(F.col("is_valid_phone"), F.concat(F.lit("p:"), F.col("clean_phone"))),
    )
    members = (
        cleaned.select("user_id", F.explode(contacts).alias("contact"))
        .where(F.col("contact").isNotNull())
        .distinct()
    )
    edges = group_edges(members, "user_id", "contact")
    nodes = users.select("user_id").distinct()
    labels = connected_components(nodes, edges, node="user_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_spread(labels, sizes, "component", "user_id").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# --- Jobs ------------------------------------------------------------------------------------------------


def _read(spark, data_dir, name, fmt="parquet"):
    return read_table(spark, data_dir, name, fmt)


def _unbroken(checks: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], None]:
    """A check of written rows that fails if any count of ``checks`` is above 0."""

    def check(written: DataFrame) -> None:
        for name, count in enforce(checks(written)):
            log.info("check %s=%d", name, count)

    return check


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row with a cleaned e-mail and its validity flag."""
    return clean_emails_table(_read(spark, data_dir, "users"))


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row with a cleaned +7 phone number and its validity flag."""
    return clean_phones_table(_read(spark, data_dir, "users"))


def latest_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user export reduced to one row per user id, keeping the latest login."""
    return latest_users(_read(spark, data_dir, "users"))


def contact_validation(spark: SparkSession, data_dir: str, fmt: str = "parquet", out: str | None = None) -> DataFrame:
    """Validate contacts, fail on any broken consistency rule, and write the list as a table.

    ``fmt="csv"`` reads ``users.csv`` with a header and the declared schema (phones as text).
    """
    contacts = contact_validation_table(_read(spark, data_dir, "users", fmt))
    return save_report(spark, contacts, "contact_validation", out, check=_unbroken(contact_rule_violations))


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of validated contact rows breaking each rule; fails when any count is above 0."""
    report = contact_rule_violations(contact_validation_table(_read(spark, data_dir, "users")))
    rows = enforce(report)
    return spark.createDataFrame(rows, "rule string, violations bigint")


def user_payment_mart(spark: SparkSession, data_dir: str, fmt: str = "parquet", out: str | None = None) -> DataFrame:
    """Build the payment mart, check it (no repeated user ids, no NULL totals) and write it."""
    users, transactions = _read(spark, data_dir, "users", fmt), _read(spark, data_dir, "transactions", fmt)
    mart = user_payment_mart_table(users, transactions)
    return save_report(spark, mart, "user_payment_mart", out, check=_unbroken(payment_mart_checks))


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user session counts, mean duration and distinct devices."""
    return session_metrics_table(_read(spark, data_dir, "user_activity"))


def activity_sessions_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app activity log with normalised devices and durations, repeated sessions removed."""
    return deduplicated_sessions(_read(spark, data_dir, "user_activity"))


def purchase_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user completed purchases, mean amount and mean days between purchases."""
    return purchase_cadence_table(_read(spark, data_dir, "transactions"))


def previous_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed purchase with the previous purchase date of the same user."""
    return previous_purchase_table(_read(spark, data_dir, "transactions"))


def user_activity_mart(spark: SparkSession, data_dir: str, fmt: str = "parquet", out: str | None = None) -> DataFrame:
    """Build the activity mart, check it (no NULL ids or metrics) and write it."""
    users, transactions, activity = (_read(spark, data_dir, n, fmt) for n in ("users", "transactions", "user_activity"))
    mart = user_activity_mart_table(users, transactions, activity)
    return save_report(spark, mart, "user_activity_mart", out, check=_unbroken(activity_mart_checks))


def customer_360(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the one-row-per-user customer view and return it as written."""
    users, transactions, activity = (_read(spark, data_dir, n) for n in ("users", "transactions", "user_activity"))
    return save_report(spark, customer_360_table(users, transactions, activity), "customer_360", out)


def payment_method_groups(spark: SparkSession, data_dir: str, lookup: list[tuple[str, str]] = DEFAULT_METHOD_GROUPS) -> DataFrame:
    """Every payment with a method group from an inline lookup table."""
    return method_groups_table(_read(spark, data_dir, "transactions"), lookup)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of completed amounts per currency."""
    return amount_quantiles_table(_read(spark, data_dir, "transactions"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per day."""
    return daily_active_users_table(_read(spark, data_dir, "user_activity"))


def user_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity clusters of users sharing a valid e-mail or phone."""
    return contact_clusters_table(_read(spark, data_dir, "users"))


# --- Expected results as DuckDB SQL, row by row as the jobs are defined. --------------------------------

_USER_COLUMNS = "user_id, email, phone_number, registration_date, last_login_date"
_EMAIL_SQL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_CLEAN_EMAIL = "lower(trim(email, ' '))"
_IS_VALID_EMAIL = f"regexp_full_match({_CLEAN_EMAIL}, '{_EMAIL_SQL_PATTERN}')"
_DIGITS = "regexp_replace(phone_number, '[^0-9]', '', 'g')"
_CLEAN_PHONE = f"'+7' || CASE WHEN length({_DIGITS}) > 10 THEN right({_DIGITS}, 10) ELSE {_DIGITS} END"
_IS_VALID_PHONE = f"length({_DIGITS}) >= 10"


def _half_up_mean_sql(values: str, count: str) -> str:
    cents = f"CAST(round(sum(CAST({values} AS DECIMAL(38,2))) * 100) AS HUGEINT)"
    return f"((({cents}) * 2 + {count}) // (2 * {count})) / 100.0"


_LATEST_CTE = f"""latest AS (
  SELECT {_USER_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login_date DESC NULLS LAST,
      email ASC NULLS FIRST, phone_number ASC NULLS FIRST, registration_date ASC NULLS FIRST) AS rn
    FROM users) WHERE rn = 1)"""

_CONTACTS_CTE = f"""contacts AS (
  SELECT *, is_valid_email AND is_valid_phone AS is_valid_contact FROM (
    SELECT {_USER_COLUMNS}, {_CLEAN_EMAIL} AS clean_email, {_IS_VALID_EMAIL} AS is_valid_email,
           {_CLEAN_PHONE} AS clean_phone, {_IS_VALID_PHONE} AS is_valid_phone
    FROM latest))"""

_PAYMENTS_CTE = """payments AS (
  SELECT user_id, count(*) AS transaction_count, sum(coalesce(amount, 0)) AS total_amount,
         count(*) FILTER (WHERE lower(payment_method) = 'card') AS card_payments_count,
         count(*) FILTER (WHERE lower(payment_method) = 'paypal') AS paypal_payments_count,
         count(*) FILTER (WHERE lower(currency) = 'usd') AS usd_payments_count,
         count(*) FILTER (WHERE lower(currency) = 'eur') AS eur_payments_count
  FROM transactions WHERE status = 'completed' GROUP BY user_id)"""

_SESSIONS_CTE = """sessions AS (
  SELECT user_id, timestamp, lower(trim(device_type, ' ')) AS device_type,
         max(coalesce(session_duration, 0)) AS session_duration
  FROM user_activity GROUP BY 1, 2, 3)"""

_SESSION_METRICS_CTE = f"""session_metrics AS (
  SELECT user_id, count(*)::BIGINT AS total_sessions,
         {_half_up_mean_sql('session_duration', 'count(*)')}::DOUBLE AS avg_session_duration,
         count(DISTINCT device_type)::BIGINT AS unique_devices
  FROM sessions GROUP BY user_id)"""

_CADENCE_CTE = f"""cadence AS (
  SELECT user_id, count(*)::BIGINT AS total_transactions,
         {_half_up_mean_sql('amount', 'count(*)')}::DOUBLE AS avg_transaction_amount,
         (CASE WHEN count(gap) > 0 THEN ((sum(gap) * 200 + count(gap)) // (2 * count(gap))) / 100.0 END)::DOUBLE
           AS avg_days_between_purchases
  FROM (SELECT user_id, coalesce(amount, 0) AS amount,
               transaction_date - lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap
        FROM transactions WHERE status = 'completed')
  GROUP BY user_id)"""

_ACTIVITY_MART_CTE = """activity_mart AS (
  SELECT l.user_id, l.registration_date, l.last_login_date,
         coalesce(s.total_sessions, 0)::BIGINT AS total_sessions,
         coalesce(s.avg_session_duration, 0)::DOUBLE AS avg_session_duration,
         coalesce(s.unique_devices, 0)::BIGINT AS unique_devices,
         coalesce(c.total_transactions, 0)::BIGINT AS total_transactions,
         coalesce(c.avg_transaction_amount, 0)::DOUBLE AS avg_transaction_amount,
         coalesce(c.avg_days_between_purchases, 0)::DOUBLE AS avg_days_between_purchases,
         (CASE WHEN s.user_id IS NOT NULL THEN 1 ELSE 0 END)::INTEGER AS is_active
  FROM latest l LEFT JOIN session_metrics s ON s.user_id = l.user_id LEFT JOIN cadence c ON c.user_id = l.user_id)"""

_PAYMENT_MART_CTE = """payment_mart AS (
  SELECT l.user_id, l.email, l.registration_date,
         coalesce(p.transaction_count, 0)::BIGINT AS transaction_count,
         coalesce(p.total_amount, 0)::DOUBLE AS total_amount,
         coalesce(p.card_payments_count, 0)::BIGINT AS card_payments_count,
         coalesce(p.paypal_payments_count, 0)::BIGINT AS paypal_payments_count,
         coalesce(p.usd_payments_count, 0)::BIGINT AS usd_payments_count,
         coalesce(p.eur_payments_count, 0)::BIGINT AS eur_payments_count
  FROM latest l LEFT JOIN payments p ON p.user_id = l.user_id)"""

CLEAN_EMAILS_SQL = f"SELECT {_USER_COLUMNS}, {_CLEAN_EMAIL} AS clean_email, {_IS_VALID_EMAIL} AS is_valid_email FROM users"

CLEAN_PHONES_SQL = f"SELECT {_USER_COLUMNS}, {_CLEAN_PHONE} AS clean_phone, {_IS_VALID_PHONE} AS is_valid_phone FROM users"

LATEST_USER_RECORDS_SQL = f"WITH {_LATEST_CTE} SELECT * FROM latest"

CONTACT_VALIDATION_SQL = f"WITH {_LATEST_CTE}, {_CONTACTS_CTE} SELECT * FROM contacts"

QUALITY_RULE_VIOLATIONS_SQL = f"""
WITH {_LATEST_CTE}, {_CONTACTS_CTE},
counts AS (
  SELECT count(*) FILTER (WHERE is_valid_email AND NOT regexp_full_match(clean_email, '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{{2,}}')) AS e,
         count(*) FILTER (WHERE is_valid_phone AND (NOT starts_with(clean_phone, '+7') OR length(clean_phone) <> 12)) AS p,
         count(*) FILTER (WHERE is_valid_contact AND (is_valid_email IS NOT TRUE OR is_valid_phone IS NOT TRUE)) AS c
  FROM contacts)
SELECT 'wrong_email_format' AS rule, e::BIGINT AS violations FROM counts
UNION ALL SELECT 'wrong_phone_format', p::BIGINT FROM counts
UNION ALL SELECT 'invalid_contact_flag', c::BIGINT FROM counts
"""

USER_PAYMENT_MART_SQL = f"WITH {_LATEST_CTE}, {_PAYMENTS_CTE}, {_PAYMENT_MART_CTE} SELECT * FROM payment_mart"

ACTIVITY_SESSIONS_DEDUPLICATED_SQL = f"WITH {_SESSIONS_CTE} SELECT * FROM sessions"

SESSION_METRICS_SQL = f"WITH {_SESSIONS_CTE}, {_SESSION_METRICS_CTE} SELECT * FROM session_metrics"

PURCHASE_CADENCE_SQL = f"WITH {_CADENCE_CTE} SELECT * FROM cadence"

PREVIOUS_PURCHASE_GAP_SQL = """
SELECT transaction_id, user_id, transaction_date,
       lag(transaction_date) OVER w AS previous_date,
       CAST(transaction_date - lag(transaction_date) OVER w AS INTEGER) AS days_since_previous
FROM transactions WHERE status = 'completed' AND user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY transaction_date, transaction_id)
"""

USER_ACTIVITY_MART_SQL = (
    f"WITH {_LATEST_CTE}, {_SESSIONS_CTE}, {_SESSION_METRICS_CTE}, {_CADENCE_CTE}, {_ACTIVITY_MART_CTE} "
    "SELECT * FROM activity_mart"
)

CUSTOMER_360_SQL = f"""
WITH {_LATEST_CTE}, {_CONTACTS_CTE}, {_PAYMENTS_CTE}, {_PAYMENT_MART_CTE}, {_SESSIONS_CTE}, {_SESSION_METRICS_CTE},
     {_CADENCE_CTE}, {_ACTIVITY_MART_CTE}
SELECT c.user_id, c.clean_email, c.clean_phone, c.is_valid_contact, p.transaction_count, p.total_amount,
       a.total_sessions, a.avg_session_duration, a.total_transactions, a.avg_days_between_purchases, a.is_active
FROM contacts c JOIN payment_mart p ON p.user_id = c.user_id JOIN activity_mart a ON a.user_id = c.user_id
"""

PAYMENT_METHOD_GROUPS_SQL = """
SELECT t.transaction_id, t.user_id, t.transaction_date, t.amount, t.status, t.payment_method, t.currency,
       lower(trim(t.payment_method, ' ')) AS method_key, g.method_group
FROM transactions t
LEFT JOIN (VALUES ('card', 'card'), ('paypal', 'wallet'), ('bank_transfer', 'bank'), ('cash', 'cash')) AS g(method, method_group)
  ON g.method = lower(trim(t.payment_method, ' '))
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_LATEST_CTE},
cohorts AS (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month FROM latest
            WHERE registration_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1),
months AS (SELECT DISTINCT user_id, date_trunc('month', transaction_date)::DATE AS activity_month
           FROM transactions WHERE status = 'completed'),
active AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.activity_month) AS INTEGER) AS months_since
  FROM months m JOIN cohorts c ON c.user_id = m.user_id),
counts AS (SELECT cohort_month, months_since, count(*) AS active_users FROM active WHERE months_since >= 0 GROUP BY 1, 2),
grid AS (
  SELECT cohort_month, cohort_users,
         CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(activity_month) FROM months)) + 1)) AS INTEGER) AS months_since
  FROM sizes)
SELECT g.cohort_month, g.months_since, g.cohort_users::BIGINT AS cohort_users, coalesce(k.active_users, 0)::BIGINT AS active_users,
       (floor((coalesce(k.active_users, 0) * 20000 + g.cohort_users) / (2 * g.cohort_users)) / 100.0)::DOUBLE AS retention_pct
FROM grid g LEFT JOIN counts k ON k.cohort_month = g.cohort_month AND k.months_since = g.months_since
"""
