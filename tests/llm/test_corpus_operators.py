"""Operators that compare texts, pages or whole tables, over small made-up rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import graph, lm_scoring, minhash, sharding, url_filter

ODD = [None, "", " . ", "one", "one", "One!", "two words"]


def prose(seed: int, n: int) -> list[str]:
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n)]


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(60)]
    star = [(1000, 1000 + k) for k in range(1, 80)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert found == {**{k: 0 for k in range(61)}, **{k: 1000 for k in range(1000, 1080)}}


def test_few_links_are_contracted_in_one_step(spark, monkeypatch):
    """Links in every order, over numbers and texts, with few jobs; both ways give the same components."""
    ends = np.random.default_rng(3).integers(0, 900, (500, 2)).tolist() + [[k, k - 1] for k in range(2000, 1900, -1)]
    links = spark.createDataFrame(ends, "a long, b long")
    pins = []
    monkeypatch.setattr(graph, "pinned", lambda df, pin=graph.pinned: pins.append(df) or pin(df))
    few = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert len(pins) == 2
    texts = graph.components(links.select(F.format_string("n%04d", "a").alias("a"), F.format_string("n%04d", "b").alias("b")))
    assert {int(r["node"][1:]): int(r["component"][1:]) for r in texts.collect()} == few
    monkeypatch.setattr(graph, "FEW_LINKS", 400)  # so the first rounds are shuffled
    assert {r["node"]: r["component"] for r in graph.components(links).collect()} == few


def test_near_copies_share_a_class(spark):
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 300)
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words[:150], "changed", *words[151:]]), " ".join(words[:100] + prose(seed + 50, 200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(docs).collect()}
    expected = {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3, 6: 6}
    for k in range(len(ODD), len(texts), 4):
        expected |= {k: k, k + 1: k, k + 2: k, k + 3: k + 3}
    assert found == expected
    assert minhash.keep_one_of_each(docs).count() == len(set(expected.values()))


def test_near_copies_in_a_large_group_match_brute_force(spark):
    """All texts share a form; each resembles one other enough, and none the first."""
    form, texts = prose(1, 176), [" ".join(prose(1, 176) + prose(2, 28))]
    for k in range(250):
        own = prose(100 + k, 28)
        texts += [" ".join(form + own), " ".join(form + own[:8] + prose(1000 + k, 20))]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                expected = [expected[a] if c == expected[b] else c for c in expected]
    assert len(set(expected)) == 251
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(expected))


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rows = [(k, f"{k % 900} " + "x" * (k % 97 + 1), None if k % 7 == 0 else "en", f"s{k % 5}") for k in range(3000)]
    # Each common text has about half a shard's bytes.
    rows += [(3000 + k, f"common text {k % 4} " * 3, "en", "s1") for k in range(1000)]
    docs = spark.createDataFrame([*rows, (5000, None, None, None), (5000, "", None, None), (None, None, "de", None)], "doc_id long, text string, lang string, source string")
    placed = sharding.shard_documents(docs).toPandas()
    size = placed.groupby("shard")["size"].sum()
    assert len(placed) == 4003 and len(size) == 8 and size.max() < 1.05 * size.min()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in placed.groupby("shard"))
    assert (placed.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_a_text_heavier_than_a_shard_is_dealt_over_several(spark):
    rows = [(k, "a text that most rows repeat" if k % 3 else f"text {k}", "en", "web") for k in range(6000)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).toPandas()
    size = placed.groupby("shard")["size"].sum()
    assert len(placed) == 6000 and size.max() < 1.05 * size.min()


def test_decisions_follow_redirects(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://a.net/x", link.format("http://b.com/de/9")), (2, "http://B.com/de/9", ""), (3, "https://www.a.net/x/?utm_source=1", None),
        (4, None, None), (5, "no address", ""), (6, "http://c.net/1", link.format("http://b.com/de/9")), (7, "http://d.net/", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    judged = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(frame).collect()}
    assert judged == {
        1: ("a.net", None, "block"), 2: ("b.com", "com/de/", "block"), 3: ("www.a.net", None, "block"), 4: ("", None, "allow"),
        5: ("", None, "allow"), 6: ("c.net", None, "block"), 7: ("d.net", None, "allow"),
    }
    allowed = spark.createDataFrame([("http://a.net/x", "http://x.org/")], "source string, target string")
    more = frame.union(spark.createDataFrame([(8, "http://x.org/", "")], frame.schema))
    judged = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(more, redirects=allowed).collect()}
    assert judged[1] == judged[6] == "allow" and judged[2] == "block"


def test_each_link_of_a_page_counts_in_every_spelling(spark):
    refresh = '<link rel="canonical" href="{}"><meta http-equiv="refresh" content="0; url={}">'
    targets = ["http://b.com/de/9", "//b.com/de/9", "/de/9", "9", "./x/../9", "?a=1&amp;b=2", "#top", "mailto:someone"]
    pages = [(i, f"http://{'b.com/de' if i > 1 else 'a.net'}/p{i}", refresh.format(f"/p{i}", t)) for i, t in enumerate(targets)]
    frame = spark.createDataFrame([*pages, (100, "http://b.com/de/9", None)], "page_id long, url string, html string")
    judged = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(frame, (("b.com/de/9", "block"),)).collect()}
    # The third target leads to /de/9 of the page's own host.
    assert judged == {0: "block", 1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 100: "block"}


def test_rules_as_a_table_and_as_pairs_agree_with_trying_each(spark):
    rng = np.random.default_rng(3)

    def some(parts: list[str], low: int, high: int, between: str) -> str:
        return between.join(rng.choice(parts, rng.integers(low, high)).tolist())

    rules = sorted({(some(["a", "b", "com"], 1, 4, ".") + "/" + some(["x", "y", "xy"], 0, 3, "/"), "block") for _ in range(60)})
    rules += [(rule, "allow") for rule, _ in rules[::3]]
    urls = [f"http://{some(['a', 'b', 'com'], 1, 5, '.')}/{some(['x', 'y', 'xy', 'xyz'], 0, 5, '/')}" for _ in range(200)] + ["", "a/x", "http://", "http://com"]
    frame = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")

    def tried(url: str) -> tuple | None:
        host, slash, rest = url.partition("://")[2].partition("/")
        fitting = []
        for rule, verdict in rules:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and (slash + rest).startswith("/" + start):
                fitting.append((len(rule), verdict == "allow", rule, verdict))
        return max(fitting)[2:] if fitting else None

    expected = {i: found for i, url in enumerate(urls) if (found := tried(url))}
    for given in (rules, spark.createDataFrame(rules, "rule string, verdict string")):
        judged = url_filter.filter_urls(frame, given).where("rule IS NOT NULL").collect()
        assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged} == expected


def test_texts_like_the_target_score_higher(spark):
    def text(k: int) -> str:
        rng, step = np.random.default_rng(k), 1 if k % 2 else 7
        words = [int(rng.integers(0, 200))]
        while len(words) < 80:
            words.append((words[-1] + step) % 200 if rng.random() < 0.8 else int(rng.integers(0, 200)))
        return " ".join(f"w{w}" for w in words)

    rows = [(k, text(k), k % 2 == 1 if k < 200 else None) for k in range(300)]
    docs = spark.createDataFrame([*rows, *((1000 + k, t, True) for k, t in enumerate(ODD))], "doc_id long, text string, target boolean")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.cross_entropy_difference(docs).collect()}
    assert len(scores) == 307 and all(scores[1000 + k] == 0 for k in range(6))
    fresh = [scores[k] for k in range(200, 300)]
    assert min(fresh[1::2]) > max(fresh[::2])
    assert lm_scoring.cross_entropy_difference(docs.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("most", [2_000_000, 5])
def test_target_scores_match_brute_force_with_common_words_and_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(lm_scoring, "MAX_COMMON", most)
    texts = [prose(k, 40) + (["of", "the", *prose(k + 500, 1)] * (k % 9) if k > 60 else []) for k in range(120)]
    good = [k % 3 == 0 for k in range(120)]
    pairs = [Counter(zip(t, t[1:])) for t in texts]
    firsts = [Counter(t[:-1]) for t in texts]
    base = 100 / len({w for t in texts for w in t})

    def probability(k, pair, chosen):
        others = [j for j in chosen if j != k]
        return (sum(pairs[j][pair] for j in others) + base) / (sum(firsts[j][pair[0]] for j in others) + 100)

    docs = spark.createDataFrame([(k, " ".join(t), g) for k, (t, g) in enumerate(zip(texts, good))], "doc_id long, text string, target boolean")
    for row in lm_scoring.cross_entropy_difference(docs).collect():
        k, target = row["doc_id"], [j for j in range(120) if good[j]]
        gains = [n * np.log(probability(k, p, target) / probability(k, p, range(120))) for p, n in pairs[k].items()]
        assert abs(row["score"] - sum(gains) / (len(texts[k]) - 1)) < 1e-9
