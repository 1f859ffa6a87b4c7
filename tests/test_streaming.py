"""Streaming jobs over small files the tests write themselves, including restarts."""

import datetime as dt
import os
import time

from martkit.streaming import jobs
from martkit.streaming.snapshots import read_latest, replace_rows, write_batch

SALES = "order_id bigint, product_id bigint, seller_id bigint, date date, num_pieces_sold int, bill_raw_text string"
ACT = "user_id bigint, timestamp timestamp, device_type string, session_duration double"


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_units_restart_neither_loses_nor_doubles(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    _drop(spark, [(1, 1, 1, d1, 2, None), (1, 1, 1, d1, 2, None)], SALES, src)
    first = {r.date: (r.total_units_sold, r.sale_rows) for r in jobs.stream_daily_units(spark, src, tgt, cp).collect()}
    assert first == {d1: (4, 2)}
    # A restart with nothing new changes nothing; a late file with an early date updates that day.
    jobs.stream_daily_units(spark, src, tgt, cp)
    _drop(spark, [(2, 1, 1, d2, None, None), (3, 1, 1, d1, 1, None)], SALES, src)
    final = {r.date: (r.total_units_sold, r.sale_rows) for r in jobs.stream_daily_units(spark, src, tgt, cp).collect()}
    assert final == {d1: (5, 3), d2: (None, 1)}


def test_session_metrics_dedupe_across_files(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    t = dt.datetime(2024, 1, 1, 10)
    _drop(spark, [(1, t, "Mobile ", 10.0), (2, t, "tablet", 4.0)], ACT, src)
    _drop(spark, [(1, t, "mobile", 30.0), (1, t, None, None)], ACT, src)
    got = {r.user_id: (r.total_sessions, r.avg_session_duration, r.unique_devices) for r in jobs.stream_session_metrics(spark, src, tgt, cp).collect()}
    assert got == {1: (2, 15.0, 1), 2: (1, 4.0, 1)}
    _drop(spark, [(1, t, " MOBILE", 5.0)], ACT, src)
    got = {r.user_id: r.total_sessions for r in jobs.stream_session_metrics(spark, src, tgt, cp).collect()}
    assert got == {1: 2, 2: 1}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeated_batch_gives_the_same_table(spark, out_dir):
    schema = "k bigint, v bigint"
    merge = replace_rows(["k"])
    first = spark.createDataFrame([(1, 5), (None, 2)], schema)
    for _ in range(2):
        write_batch(first, 0, out_dir, merge)
    assert _rows(read_latest(spark, out_dir)) == [(1, 5), (None, 2)]
    second = spark.createDataFrame([(1, 7), (2, 1), (None, None)], schema)
    for _ in range(2):
        write_batch(second, 1, out_dir, merge)
        assert _rows(read_latest(spark, out_dir)) == [(1, 7), (2, 1), (None, None)]


def test_batch_stopped_half_way_is_not_read(spark, out_dir):
    write_batch(spark.createDataFrame([(1, 5)], "k bigint, v bigint"), 0, out_dir, replace_rows(["k"]))
    os.makedirs(os.path.join(out_dir, "batch=000000000001", "run=stopped"))
    assert _rows(read_latest(spark, out_dir)) == [(1, 5)]


def test_orders_ingest_takes_each_file_once(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("1,2024-01-01T00:00:00.000000Z,5,complete\n1,2024-01-01T00:00:00.000000Z,5,complete\n")
    assert jobs.stream_orders_ingest(spark, src, tgt, cp).count() == 2
    with open(os.path.join(src, "b.csv"), "w") as f:
        f.write("2,bad-date,,\"\"\n")
    rows = sorted(jobs.stream_orders_ingest(spark, src, tgt, cp).collect(), key=lambda r: r.order_id)
    assert len(rows) == 3 and rows[-1].order_date is None and rows[-1].order_customer_id is None
    assert rows[-1].order_status == ""


def test_watermark_drops_rows_after_their_hour_closed(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    base = dt.datetime(2024, 1, 1, 0, 30)
    arrivals = [
        [(1, base, "mobile", 1.0), (2, base + dt.timedelta(hours=5), "mobile", 1.0)],
        [(4, base + dt.timedelta(hours=6), "tablet", 1.0)],
        [(3, base, "Mobile", 1.0), (5, base + dt.timedelta(hours=9), "tablet", 1.0)],
    ]
    for rows in arrivals:
        _drop(spark, rows, ACT, src)
        time.sleep(0.2)  # files are taken in modification-time order
    rows = jobs.stream_hourly_activity_watermarked(spark, src, tgt, cp, lateness="1 hour").collect()
    closed = {(r.hour_start, r.device_type): r.sessions for r in rows}
    # Spark drops a row once it is older than the previous batch's watermark: user 3 arrives
    # two batches after hour 0 closed, so hour 0 keeps one session.
    assert closed[(dt.datetime(2024, 1, 1, 0, 0), "mobile")] == 1
    assert (dt.datetime(2024, 1, 1, 9, 0), "tablet") not in closed


def test_salted_dimension_join_matches_plain_join(spark):
    from martkit.operators.joins import join_dimension

    facts = spark.createDataFrame([(i % 3, i) for i in range(300)] + [(9, 1)], "k bigint, v bigint")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (2, None)], "k bigint, name string")
    plain = sorted(tuple(r) for r in facts.join(dim, "k").collect())
    salted = sorted(tuple(r) for r in join_dimension(facts, dim, ["k"], max_broadcast_rows=0, salts=4).collect())
    broadcast = sorted(tuple(r) for r in join_dimension(facts, dim, ["k"]).collect())
    assert plain == salted == broadcast and len(plain) == 300
    left = join_dimension(facts, dim, ["k"], how="left", max_broadcast_rows=0, salts=4)
    assert left.count() == 301


def test_session_stream_keeps_the_longest_over_many_batches(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    t = dt.datetime(2024, 1, 1, 10)
    for rows in ([(1, t, "mobile", 10.0)], [(1, t, "Mobile", 30.0), (2, t, "tablet", 1.0)], [(1, t, "MOBILE ", 20.0)]):
        _drop(spark, rows, ACT, src)
        time.sleep(0.2)
    got = {r.user_id: (r.total_sessions, r.avg_session_duration) for r in jobs.stream_session_metrics(spark, src, tgt, cp, files_per_batch=1).collect()}
    assert got == {1: (1, 30.0), 2: (1, 1.0)}


def test_running_stream_returns_state_so_far(spark, out_dir):
    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    _drop(spark, [(1, 1, 1, dt.date(2024, 1, 1), 2, None)], SALES, src)
    first = jobs.stream_daily_units(spark, src, tgt, cp, trigger="1 second")
    assert [(r.total_units_sold, r.sale_rows) for r in first.collect()] == [(2, 1)]
    for query in spark.streams.active:
        query.stop()


TX = "transaction_id bigint, user_id bigint, transaction_date date, amount double, status string, payment_method string, currency string"


def test_purchase_cadence_stream_matches_batch(spark, out_dir):
    from martkit.plans.customers import purchase_cadence_table

    src, tgt, cp = (os.path.join(out_dir, p) for p in ("src", "tgt", "cp"))
    d = dt.date
    arrivals = [
        [(1, 7, d(2024, 1, 11), 20.0, "completed", "card", "usd"), (2, 8, d(2024, 1, 1), None, "completed", None, None)],
        [(3, 7, d(2024, 1, 1), 10.0, "completed", "card", "usd"), (4, 7, d(2024, 1, 1), None, "Completed", None, None)],
        [(3, 7, d(2024, 1, 1), 10.0, "completed", "card", "usd"), (5, None, d(2024, 1, 1), 1.0, "completed", None, None)],
    ]
    everything = []
    for rows in arrivals:
        _drop(spark, rows, TX, src)
        everything += rows
        time.sleep(0.2)
    got = sorted((tuple(r) for r in jobs.stream_purchase_cadence(spark, src, tgt, cp).collect()), key=str)
    want = sorted((tuple(r) for r in purchase_cadence_table(spark.createDataFrame(everything, TX)).collect()), key=str)
    assert got == want
