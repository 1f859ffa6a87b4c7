import os
from collections import Counter

import numpy as np
import pytest

from martkit.operators.cooccurrence import pair_counts
from martkit.plans import assortment
from oracle import assert_matches_sql

JOBS = [
    (assortment.product_abc_classes, assortment.PRODUCT_ABC_CLASSES_SQL),
    (assortment.product_companions, assortment.PRODUCT_COMPANIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_expected_sql(spark, folder, job, sql):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), sql, path)


def test_pairs_of_a_large_group_match_brute_force(spark):
    groups = {0: range(300), 1: range(0, 300, 7), 2: [5, 7], 3: [9], 4: []}
    rows = [(g, i) for g, items in groups.items() for i in items]
    expected = Counter((a, b) for items in groups.values() for a in items for b in items if a < b)
    found = pair_counts(spark.createDataFrame(rows, "basket long, item long"), "basket", "item", slice_items=40).collect()
    assert {(r["a"], r["b"]): r["together"] for r in found} == expected and len(found) == len(expected)


def test_lift_is_the_same_in_both_directions(spark, sf001):
    found = {(r["product_id"], r["companion_id"]): r["lift"] for r in assortment.product_companions(spark, sf001).collect()}
    both = [pair for pair in found if pair[::-1] in found]
    assert both and all(found[pair] == found[pair[::-1]] for pair in both)


def test_recommendations_find_what_customers_go_on_to_buy(spark):
    """Made-up customers of two tastes, one item of each held back: suggestions must beat the most popular products."""
    rng = np.random.default_rng(2)
    bought, held = [], {}
    for customer in range(600):
        own = np.arange(60) * 2 + customer % 2
        weights = 1 / np.arange(3, 63)
        items = rng.choice(own, 8, replace=False, p=weights / weights.sum()).tolist()
        held[customer] = items.pop()
        bought += [(customer, item) for item in [*items, 1000]]
    history = spark.createDataFrame(bought, "customer_id long, product_id long")
    customers = spark.createDataFrame([(c,) for c in [*held, 9999]], "customer_id long")
    found = assortment.recommendations_table(customers, history).collect()
    suggested, own, popular = {}, {}, [p for p, _ in Counter(p for _, p in bought).most_common()]
    for row in sorted(found, key=lambda r: r["recommendation_rank"]):
        suggested.setdefault(row["customer_id"], []).append(row["product_id"])
    for customer, product in bought:
        own.setdefault(customer, set()).add(product)
    assert len(suggested) == 601 and all(len(s) == 5 and not own.get(c, set()) & set(s) for c, s in suggested.items())
    hits = np.mean([held[c] in suggested[c] for c in held])
    baseline = np.mean([held[c] in [p for p in popular if p not in own[c]][:5] for c in held])
    assert hits > baseline + 0.05
    assert suggested[9999][0] == 1000


def test_pairs_of_bought_products_are_counted_where_they_are_made(spark, capsys):
    """Made-up histories, one of them long: its pairs are right, and none is sent to another task."""
    histories = {0: range(300), 1: range(0, 300, 7), 2: [7, 14], 3: [9]}
    buyers = Counter(p for items in histories.values() for p in items)
    rows = [(c, p, buyers[p]) for c, items in histories.items() for p in items]
    related = assortment.related_products(spark.createDataFrame(rows, "customer_id long, product_id long, buyers long"), 4, 400)
    together = Counter((a, b) for items in histories.values() for a in items for b in items if a != b)
    weights = {(a, b): np.log((n + 5) / (buyers[a] * buyers[b] / 4 + 5)) for (a, b), n in together.items()}
    found = {(r["product_id"], b["product_id"]): b["weight"] for r in related.collect() for b in r["related"]}
    assert found == pytest.approx({pair: weight for pair, weight in weights.items() if weight > 0})
    capsys.readouterr()
    related.explain()
    after_pairs = capsys.readouterr().out.split("Initial Plan")[-1].split("Generate explode(history")[0]
    assert "Window" in after_pairs and "Exchange" not in after_pairs


def test_recommendations_on_given_orders(spark, sf001):
    rows = assortment.customer_product_recommendations(spark, sf001)
    customers = spark.read.parquet(f"{sf001}/customers.parquet").count()
    assert rows.select("customer_id").distinct().count() == customers
    assert rows.where("score IS NULL OR recommendation_rank NOT BETWEEN 1 AND 5").count() == 0
