"""What to stock, promote and offer together: revenue classes, companions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.numeric import exact
from martkit.operators.cooccurrence import pair_counts
from martkit.operators.ranking import with_running_totals
from martkit.session import require_checkpoint_dir
from martkit.sources.tables import read_table

#: Percent of all revenue below which a product is still of class A, and of class B.
CLASS_LIMITS = {"A": 80, "B": 95}
#: Products most like a bought one that it speaks for.
NEIGHBOURS = 50
#: Shared customers that a pair is given besides those it has, so rare pairs don't look strongly related.
PRIOR_CUSTOMERS = 5.0


def _pinned(df: DataFrame) -> DataFrame:
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --- Revenue classes -----------------------------------------------------------------------------


def product_abc_classes_table(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product's revenue, its rank by revenue, and its class by the revenue of all products ahead of it.

    A product is of class A while those ahead have less than 80 % of all revenue, of class B below 95 %,
    and else of class C.
    """
    pieces = sales.groupBy("product_id").agg(F.sum("num_pieces_sold").alias("pieces"))
    earned = products.select("product_id", "price").join(pieces, "product_id", "left").select(
        "product_id", F.coalesce(exact(F.col("price")) * F.col("pieces"), F.lit(0)).alias("revenue")
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    ranked = with_running_totals(earned, order, {"ahead": F.col("revenue"), "products_ahead": F.lit(1)})
    total = earned.agg(F.sum("revenue")).scalar()
    abc_class = F.when(F.col("ahead") * 100 < total * CLASS_LIMITS["A"], "A").when(F.col("ahead") * 100 < total * CLASS_LIMITS["B"], "B").otherwise("C")
    rank = (F.col("products_ahead") + 1).cast("bigint")
    return ranked.select("product_id", F.col("revenue").cast("double").alias("revenue"), rank.alias("revenue_rank"), abc_class.alias("abc_class"))


# --- Products bought together ----------------------------------------------------------------------


def product_companions_table(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that most orders hold together with each product, with confidence and lift.

    Ties go to the companion in fewer orders, then to the smaller id. Products outside the catalogue don't count.
    """
    held = _pinned(items.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi").distinct())
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("order_id")).scalar()
    pairs = pair_counts(held, "order_id", "product_id")
    pairs = pairs.join(orders.toDF("a", "orders_a"), "a").join(orders.toDF("b", "orders_b"), "b")
    either = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id"), "together", F.col("orders_a").alias("own"), F.col("orders_b").alias("other")),
                F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"), "together", F.col("orders_b").alias("own"), F.col("orders_a").alias("other")),
            )
        )
    )
    # Spark keeps each task's best k before it brings a product's rows together, so common products stay small.
    best = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "other", "companion_id")
    ranked = either.withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= k)
    together = F.col("together").cast("double")
    return ranked.select(
        "product_id",
        "companion_id",
        "companion_rank",
        F.col("together").alias("orders_together"),
        (together / F.col("own")).alias("confidence"),
        # Multiplied first, so that both directions of a pair give the same number.
        (together * total / (F.col("own").cast("double") * F.col("other"))).alias("lift"),
    )


# --- Recommendations ---------------------------------------------------------------------------------


def bought_products(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, product_id)``: what each customer on file has ordered of the catalogue."""
    of_customer = orders.select("order_id", F.col("order_customer_id").alias("customer_id")).distinct()
    known = of_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    sold = items.select("order_id", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    return known.join(sold, "order_id").select("customer_id", "product_id").distinct()


def related_products(bought: DataFrame, total: int, neighbours: int) -> DataFrame:
    """``(product_id, related)``: the products that speak for each other most, with weight and number of buyers.

    Histories are sent to the tasks that count their products, once to each, so that pairs of products
    are counted where they are made. There are far more pairs than history rows.
    """
    blocks = int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    product = F.struct("product_id", "buyers")
    owned = bought.groupBy("customer_id", F.pmod(F.xxhash64("product_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(product).alias("own"))
    histories = bought.groupBy("customer_id").agg(F.collect_list(product).alias("history")).where(F.size("history") > 1)
    sent = owned.join(histories, "customer_id").repartition(blocks, "block")
    made = sent.select("block", F.explode("own").alias("a"), "history").select("block", "a", F.explode("history").alias("b")).where("a.product_id <> b.product_id")
    pairs = made.groupBy("block", F.col("a.product_id").alias("a"), F.col("a.buyers").alias("buyers_a"), F.col("b.product_id").alias("b"), F.col("b.buyers").alias("buyers_b")).agg(F.count(F.lit(1)).alias("together"))
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b") / total
    weighed = pairs.withColumn("weight", F.log((F.col("together") + PRIOR_CUSTOMERS) / (expected + PRIOR_CUSTOMERS))).where("weight > 0")
    nearest = Window.partitionBy("block", "a").orderBy(F.col("weight").desc(), "b")
    kept = weighed.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)
    return kept.groupBy("block", F.col("a").alias("product_id")).agg(F.collect_list(F.struct(F.col("b").alias("product_id"), F.col("buyers_b").alias("buyers"), "weight")).alias("related")).drop("block")


def recommendations_table(customers: DataFrame, bought: DataFrame, k: int = 5, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``(customer_id, recommendation_rank, product_id, score)``: ``k`` products that each customer hasn't bought yet.

    A product's score starts from the share of customers who bought it, and is raised or lowered by each product
    of the customer's own history: by how many customers bought both, against what chance would give. Scores are
    logarithms. Customers without a history get the most popular products. ``bought`` is as from ``bought_products``.
    """
    bought = _pinned(bought)
    buyers = _pinned(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")))
    total = bought.agg(F.count_distinct("customer_id")).scalar()
    known = _pinned(bought.join(buyers, "product_id"))
    related = related_products(known, total, neighbours)
    suggested = known.join(related, "product_id").select("customer_id", "related")

    # Of the most popular products, k at least are new to a customer who has bought no more than the rest of the list.
    popular = buyers.orderBy(F.col("buyers").desc(), "product_id").limit(k + neighbours)
    everyone = popular.agg(F.collect_list(F.struct("product_id", "buyers", F.lit(0.0).alias("weight"))).alias("listed")).scalar()
    offered = customers.select("customer_id").distinct().select("customer_id", everyone.alias("related"))
    # A product of the customer's own has no weight, so it drops out where the suggestions are added up.
    own = known.select("customer_id", F.array(F.struct("product_id", "buyers", F.lit(None).cast("double").alias("weight"))).alias("related"))
    lists = suggested.union(offered).union(own).repartition("customer_id")
    candidates = lists.select("customer_id", F.inline("related")).groupBy("customer_id", "product_id", "buyers")
    new = candidates.agg(F.sum("weight").alias("weight"), F.bool_or(F.col("weight").isNull()).alias("owned")).where("NOT owned")
    scored = new.withColumn("score", F.log(F.col("buyers") / total) + F.col("weight"))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product_id")
    ranked = scored.withColumn("recommendation_rank", F.row_number().over(best)).where(F.col("recommendation_rank") <= k)
    return ranked.select("customer_id", "recommendation_rank", "product_id", "score")


# --- Jobs ------------------------------------------------------------------------------------------------


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product classed A, B or C by its part in total revenue."""
    return product_abc_classes_table(read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "products"))


def product_companions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, the products most often ordered together with it."""
    return product_companions_table(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"), k)


def customer_product_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Products that each customer hasn't bought yet, learned from what all customers have ordered."""
    customers = read_table(spark, data_dir, "customers")
    bought = bought_products(*(read_table(spark, data_dir, name) for name in ("shop_orders", "order_items", "products")), customers)
    return recommendations_table(customers, bought, k)


# --- Expected results as DuckDB SQL ----------------------------------------------------------------------

PRODUCT_ABC_CLASSES_SQL = """
WITH s AS (SELECT product_id, sum(num_pieces_sold) AS pieces FROM product_sales GROUP BY product_id),
r AS (SELECT p.product_id, coalesce(p.price::DECIMAL(18, 6) * s.pieces, 0) AS revenue FROM products p LEFT JOIN s USING (product_id)),
a AS (SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER () AS total,
             coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue::DOUBLE AS revenue, revenue_rank,
       CASE WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM a
"""

PRODUCT_COMPANIONS_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY product_id),
t AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT t.*, own.orders AS own, other.orders AS other,
             row_number() OVER (PARTITION BY t.product_id ORDER BY together DESC, other.orders, companion_id) AS companion_rank
      FROM t JOIN n own ON own.product_id = t.product_id JOIN n other ON other.product_id = companion_id)
SELECT product_id, companion_id, companion_rank::INT AS companion_rank, together AS orders_together, together / own AS confidence,
       together * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (own * other) AS lift
FROM r WHERE companion_rank <= 5
"""
