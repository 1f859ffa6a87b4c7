import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions.numeric import exact


def _star(spark, rows, products, sellers):
    s = spark.createDataFrame(rows, "order_id bigint, product_id bigint, seller_id bigint, date date, num_pieces_sold int")
    p = spark.createDataFrame(products, "product_id bigint, product_name string, price double, stock_quantity int")
    se = spark.createDataFrame(sellers, "seller_id bigint, seller_name string, daily_target double")
    return s, p, se


@pytest.mark.parametrize("value", [float("nan"), float("inf"), 0.12345678])
def test_values_without_an_exact_form_fail_by_name(spark, value):
    df = spark.createDataFrame([(1.25,), (None,), (value,)], "v double")
    assert df.where("v = 1.25 OR v IS NULL").agg(F.sum(exact(F.col("v"))).cast("double")).first()[0] == 1.25
    with pytest.raises(Exception, match="no exact value with 6 decimals"):
        df.agg(F.sum(exact(F.col("v")))).collect()
