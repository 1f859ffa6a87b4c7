import datetime as dt

import pandas as pd

from martkit.plans import forecast

SALES = "order_id bigint, product_id bigint, seller_id bigint, date date, num_pieces_sold int"


def _brute(rows, sellers, horizon, level_days, season_weeks):
    df = pd.DataFrame(rows, columns=["order_id", "product_id", "seller_id", "date", "pieces"])
    end = df["date"].max()
    out = {}
    for s in sellers:
        mine = df[df.seller_id == s]
        if mine.empty:
            continue
        days = pd.date_range(mine["date"].min(), end).date
        per_day = mine.groupby("date")["pieces"].apply(lambda x: x.dropna().sum())
        hist = {d: float(per_day.get(d, 0)) for d in days}
        level_vals = [v for d, v in hist.items() if (end - d).days < level_days]
        level = sum(level_vals) / len(level_vals)
        season = {d: v for d, v in hist.items() if (end - d).days < season_weeks * 7}
        mean = sum(season.values()) / len(season)
        for h in range(1, horizon + 1):
            day = end + dt.timedelta(days=h)
            same = [v for d, v in season.items() if d.weekday() == day.weekday()]
            factor = (sum(same) / len(same) / mean) if (mean > 0 and same) else 1.0
            out[(s, day)] = level * factor
    return out


def test_forecast_matches_brute_force(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(90):
        day = start + dt.timedelta(days=i)
        if i % 3:
            rows.append((i, 1, 1, day, (i % 7) + 1))
        if i > 60:
            rows.append((1000 + i, 1, 2, day, 2 if day.weekday() < 5 else None))
    rows.append((5000, 1, 99, start, 50))  # unknown seller: ignored
    sales = spark.createDataFrame(rows, SALES)
    sellers = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0), (3, "c", 1.0)], "seller_id bigint, seller_name string, daily_target double")
    got = forecast.forecast_units(forecast.seller_daily_history(sales, sellers), horizon=10, level_days=14, season_weeks=4).collect()
    expected = _brute([r if r[4] is not None else (*r[:4], None) for r in rows if r[2] != 99], [1, 2, 3], 10, 14, 4)
    assert len(got) == len(expected) == 20
    for r in got:
        assert abs(r.forecast_units - expected[(r.seller_id, r.forecast_date)]) < 1e-9


def test_forecast_on_table_is_complete(spark, sf001):
    rows = forecast.daily_units_forecast(spark, sf001).collect()
    sellers = {r.seller_id for r in rows}
    assert rows and all(r.forecast_units >= 0 for r in rows)
    assert len(rows) == 28 * len(sellers)


def test_backtest_scores_the_held_out_days(spark):
    start = dt.date(2024, 1, 1)
    rows = [(i, 1, 1, start + dt.timedelta(days=i), 10 if (start + dt.timedelta(days=i)).weekday() < 5 else 2) for i in range(84)]
    sales = spark.createDataFrame(rows, SALES)
    sellers = spark.createDataFrame([(1, "a", 1.0)], "seller_id bigint, seller_name string, daily_target double")
    history = forecast.seller_daily_history(sales, sellers)
    row = forecast.backtest(history, horizon=14, level_days=28, season_weeks=4).first()
    # A perfectly weekly pattern is forecast exactly, while the flat level misses every day.
    assert row.days_scored == 14 and row.actual_units == 10 * 10 + 2 * 4
    assert row.mae < 1e-9 < row.baseline_mae


def test_backtest_on_table(spark, sf001):
    rows = forecast.forecast_backtest(spark, sf001).collect()
    assert rows and all(r.days_scored == 28 and r.mae >= 0 for r in rows)


def test_weekday_profile_matches_expected_sql(spark, sf001):
    from oracle import assert_matches_sql

    assert_matches_sql(forecast.seller_weekday_profile(spark, sf001), forecast.SELLER_WEEKDAY_PROFILE_SQL, sf001)
