"""Physical-plan properties that matter at scale."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from martkit.operators.components import join_spread


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


# Jobs that number or rank rows, or look along a customer's or seller's days; every other job runs without a window.
WINDOWED = {
    "orders_by_date_desc", "orders_by_date_then_product", "orders_by_item_price",
    "orders_by_line_value", "orders_by_quantity_then_name", "previous_purchase_gap",
    "customer_product_recommendations", "customer_rfm_scores", "payment_session_attribution", "product_abc_classes",
    "product_companions", "repurchase_survival", "seller_revenue_anomalies",
}


def test_no_job_plans_a_cartesian_product_or_python(spark, sf001):
    from martkit.__main__ import JOBS

    for name, job in sorted(JOBS.items()):
        plan = plan_of(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "EvalPython" not in plan, name
        assert ("Window" in plan) <= (name in WINDOWED), name


def test_a_hot_key_is_joined_by_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_spread(rows, sizes, "key", "id")
        assert joined.count() == 20_000 and joined.where("key = 0").agg(F.min("size"), F.max("size")).first()[:] == (18_001, 18_001)
        tasks = joined.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert tasks.max() < 10_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
