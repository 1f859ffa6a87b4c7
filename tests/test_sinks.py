import os

import pytest

from martkit.session import output_root, shared_dir
from martkit.sources.sinks import FolderStore, committed_runs, read_current, save_report, write_snapshot


def test_rewrites_add_runs_and_delete_nothing(spark, out_dir):
    first = write_snapshot(spark.createDataFrame([(1,)], "x int"), out_dir + "/t")
    second = write_snapshot(spark.createDataFrame([(2,)], "x int"), out_dir + "/t")
    assert os.path.isdir(first.replace("file:", "")) and first != second
    assert [r.x for r in read_current(spark, out_dir + "/t").collect()] == [2]
    assert len(committed_runs(spark, out_dir + "/t")) == 2


def test_uncommitted_runs_are_invisible(spark, out_dir):
    os.makedirs(os.path.join(out_dir, "t", "run=99999999T999999999999Z-partial"))
    write_snapshot(spark.createDataFrame([(1,)], "x int"), out_dir + "/t")
    assert [r.x for r in read_current(spark, out_dir + "/t").collect()] == [1]


def test_reports_keep_column_order_and_default_under_shared_folder(spark, out_dir):
    df = spark.createDataFrame([(1, "a", 2.0)], "d int, s string, v double")
    back = save_report(spark, df, "r", out_dir, partition_by=["d"])
    assert back.columns == ["d", "s", "v"]
    assert output_root(spark).startswith(shared_dir(spark))


def test_a_run_that_fails_its_check_never_becomes_current(spark, out_dir):
    def check(written):
        if written.where("x < 0").count():
            raise ValueError("negative")

    save_report(spark, spark.createDataFrame([(1,)], "x int"), "checked_report", out_dir, check=check)
    with pytest.raises(ValueError, match="negative"):
        save_report(spark, spark.createDataFrame([(-1,)], "x int"), "checked_report", out_dir, check=check)
    assert [r.x for r in spark.table("checked_report").collect()] == [1]
    assert [r.x for r in read_current(spark, out_dir + "/checked_report").collect()] == [1]
    assert len(os.listdir(out_dir + "/checked_report")) == 2


def test_folder_store_replaces(spark, out_dir):
    store = FolderStore(out_dir)
    assert not store.exists(spark, "p")
    store.replace(spark, spark.createDataFrame([(1,)], "x int"), "p")
    store.replace(spark, spark.createDataFrame([(3,)], "x int"), "p")
    assert [r.x for r in store.read(spark, "p").collect()] == [3]


def test_rows_per_file_are_capped(spark, out_dir):
    path = write_snapshot(spark.range(100).coalesce(1), out_dir + "/c", max_records_per_file=30)
    files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) == 4 and spark.read.parquet(path).count() == 100


def test_a_report_read_by_name_is_its_newest_run(spark, out_dir):
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        save_report(spark, spark.createDataFrame(rows, "x int, day string"), "named_report", out_dir, partition_by=["day"])
    assert [tuple(r) for r in spark.table("named_report").collect()] == [(3, "c")]
