import datetime as dt
import os

import numpy as np
import pytest

from martkit.plans import anomalies
from oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_anomalies_match_expected_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(anomalies.seller_revenue_anomalies(spark, path), anomalies.SELLER_REVENUE_ANOMALIES_SQL, path)


def test_spikes_are_found_and_weekends_left_alone(spark):
    """Made-up revenue: high at weekends, up and down by the week, with one spike, one slump and one day returned."""
    start = dt.date(2024, 1, 1)
    steady = [(1, start + dt.timedelta(k), 1000.0 * (3 if k % 7 > 4 else 1) * [0.9, 1.0, 1.1][k // 7 % 3]) for k in range(300)]
    for day, factor in ((100, 20.0), (180, 0.01), (220, -1.0)):
        steady[day] = (1, steady[day][1], steady[day][2] * factor)
    weekly = [(2, start + dt.timedelta(k), [5.0, 0.0, 7.0, 7.0, 1.0, 90.0, 80.0][k % 7]) for k in range(100)]
    few = [(3, start, 1.0), (3, start + dt.timedelta(7), 900.0), (3, start + dt.timedelta(8), None)]
    found = anomalies.seller_revenue_anomalies_table(spark.createDataFrame([*steady, *weekly, *few], "seller_id long, date date, daily_revenue double")).collect()
    assert {(r["seller_id"], (r["date"] - start).days) for r in found if r["is_anomaly"]} == {(1, 100), (1, 180), (1, 220)}
    assert [(r["expected_revenue"], r["is_anomaly"]) for r in found if r["seller_id"] == 3] == [(None, None)] * 2
