import os
from martkit.sources.objectstore import object_store_conf
from martkit.sources.tables import read_table


def test_tables_read_from_file_uris(spark, sf001):
    uri = "file://" + os.path.abspath(sf001)
    assert read_table(spark, uri, "sellers").count() == read_table(spark, sf001, "sellers").count()


def test_object_store_settings_take_credentials_from_the_caller():
    # Made-up endpoint and keys for the test.
    conf = object_store_conf("https://store.example:9000", "made-up-key", "made-up-secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "https://store.example:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "made-up-key"
    assert "spark.hadoop.fs.s3a.access.key" not in object_store_conf("https://store.example")


def test_read_dataset_by_uri_and_format(spark, sf001):
    from martkit.sources.tables import read_dataset

    df = read_dataset(spark, "file://" + os.path.abspath(sf001) + "/sellers.parquet", "parquet")
    assert df.columns == ["seller_id", "seller_name", "daily_target"]


def test_attach_metrics_fills_metrics_but_not_keys(spark):
    import pytest

    from martkit.operators.metrics import attach_metrics

    people = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    m1 = spark.createDataFrame([(1, 5, None)], "k bigint, a bigint, b double")
    m2 = spark.createDataFrame([(2, 7.5)], "k bigint, c double")
    got = sorted(
        (tuple(r) for r in attach_metrics(people, [m1, m2], "k", {"a": 0, "b": 0.0, "c": 0.0}).collect()),
        key=lambda r: (r[0] is None, r[0] or 0),
    )
    assert got == [(1, 5, 0.0, 0.0), (2, 0, 0.0, 7.5), (None, 0, 0.0, 0.0)]
    with pytest.raises(ValueError):
        attach_metrics(people, [m1], "k", {"k": 0})
