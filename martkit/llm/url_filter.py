"""URL filtering with decisions that follow redirects and canonical links.

A page's own rule decides first. A page without one takes the decision of its aliases: addresses
that redirect to each other, name each other as canonical, or are served as one page. Aliases are
the connected components of all those links. An explicit allow among them outweighs blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import components, pinned
from martkit.sources.tables import read_table

#: Host and path of each rule, and its verdict.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Most rules that are tried on every address; longer lists are joined.
MAX_RULES = 1000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Rules = Sequence[tuple[str, str]]
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["'][^"'>]*\burl\s*=\s*([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of an address; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)", 1), F.lit(""))
    return F.translate(host, _UPPER, _LOWER), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _found(rule: Column, verdict: Column) -> Column:
    """A fitting rule, in a form whose maximum is the longest one, and an allow among equally long ones."""
    return F.struct(F.length(rule).alias("size"), (verdict == "allow").alias("allows"), rule.alias("rule"), verdict.alias("verdict"))


def longest_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule for an address as a struct (with ``rule`` and ``verdict``), NULL where none fits."""
    fitting = []
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        fitting.append(F.when(fits, _found(F.lit(rule), F.lit(verdict))))
    return F.array_max(F.array(F.lit(None), *fitting)) if fitting else F.when(F.lit(False), _found(F.lit(""), F.lit("")))


def longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, found)`` for the addresses (``host``, ``path``) that a row of ``rules`` (``rule``, ``verdict``) fits.

    Gives what ``longest_rule`` gives, for any number of rules. Rules are found by their host and the
    folder of their path, so an address meets only those of its own hosts and folders.
    """
    start = F.substr("rule", F.length(F.substring_index("rule", "/", 1)) + 1)
    table = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("name"), start.alias("start"))
    table = table.withColumn("folder", F.regexp_extract("start", "(?s)^(.*/)", 1)).distinct()

    def slashes(path: str) -> Column:
        return F.length(path) - F.length(F.replace(F.col(path), F.lit("/"), F.lit("")))

    most = table.agg(F.max(F.size(F.split("name", r"\."))).alias("labels"), F.max(slashes("start")).alias("slashes")).first()
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -i) for i in range(1, (most["labels"] or 0) + 1))))
    folders = [F.when(slashes("path") >= i, F.concat(F.substring_index("path", "/", i), F.lit("/"))) for i in range(1, (most["slashes"] or 0) + 1)]
    keys = addresses.select("host", "path").distinct().select("host", "path", F.explode(hosts).alias("name"))
    keys = keys.select("host", "path", "name", F.explode(F.array_compact(F.array(F.lit(""), *folders))).alias("folder"))
    fitting = keys.join(table, ["name", "folder"]).where(F.startswith("path", "start"))
    return fitting.groupBy("host", "path").agg(F.max(_found(F.col("rule"), F.col("verdict"))).alias("found"))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    parts = F.split(path, "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), step)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(kept, "/")).otherwise(path)


def absolute_address(host: Column, path: Column, target: Column) -> Column:
    """The address that a link to ``target`` leads to from a page; NULL for other things than pages."""
    target = F.replace(F.trim(target), F.lit("&amp;"), F.lit("&"))
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, "(?s)^(.*/)", 1))
    return (
        F.when(target.rlike("(?i)^https?://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:|^#|^$"), None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
        .when(F.startswith(target, F.lit("/")), F.concat(F.lit("http://"), host, target))
        .when(F.startswith(target, F.lit("?")), F.concat(F.lit("http://"), host, path, target))
        .otherwise(F.concat(F.lit("http://"), host, folder, target))
    )


def served_address(url: Column) -> Column:
    """The address that servers commonly redirect variants of ``url`` to.

    Scheme, ``www.`` and ``m.`` hosts, fragments, tracking parameters, a final slash and ``.html``
    make no difference. Any other query does.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    query = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref|fbclid|gclid)(=|$)")), "&")
    host, path = F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(_without_dots(path), r"(\.html?|/)$", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def filter_urls(pages: DataFrame, rules: Rules | DataFrame = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` are pairs, or a table (``rule``, ``verdict``) of any size. The longest fitting rule
    decides; of equally long ones, one that allows. ``redirects`` may add links between addresses
    (``source``, ``target``). ``verdict`` is ``allow`` or ``block``; where neither a rule nor an alias
    speaks, a page is allowed. A NULL address has no rule and no aliases. Repeated pages are all kept.
    """
    host, path = host_and_path(F.col("url"))
    targets = F.concat(*(F.regexp_extract_all("html", F.lit(pattern), F.lit(1)) for pattern in (_CANONICAL, _REFRESH)))
    # Most pages have neither link; a plain search spares them the expressions.
    linked = F.when(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"), targets)
    read = pages.select("page_id", host.alias("host"), path.alias("path"), served_address(F.col("url")).alias("served"), linked.alias("targets"))
    if not isinstance(rules, DataFrame) and len(rules) > MAX_RULES:
        rules = pages.sparkSession.createDataFrame(rules, "rule string, verdict string")
    if isinstance(rules, DataFrame):
        read = pinned(read)
        judged = pinned(read.join(longest_rules(read, rules), ["host", "path"], "left"))
    else:
        judged = pinned(read.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)))

    links = judged.select("host", "path", "served", F.explode("targets").alias("target"))
    links = links.select(F.col("served").alias("a"), served_address(absolute_address(F.col("host"), F.col("path"), F.col("target"))).alias("b"))
    if redirects is not None:
        links = links.union(redirects.select(served_address(F.col("source")), served_address(F.col("target"))))
    aliases = components(links)

    seeds = judged.where("found IS NOT NULL AND served IS NOT NULL").groupBy("served").agg(F.min("found.verdict").alias("verdict"))
    # Allow sorts before block, so the smallest verdict is the one that counts.
    seeds = seeds.join(aliases, seeds.served == aliases.node, "left")
    joined = seeds.where("component IS NOT NULL").groupBy("component").agg(F.min("verdict").alias("inherited"))
    inherited = aliases.join(joined, "component").select(F.col("node").alias("served"), "inherited")
    inherited = inherited.union(seeds.where("component IS NULL").select("served", "verdict"))
    open_ = judged.where("found IS NULL").join(inherited, "served", "left")
    open_ = open_.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("inherited", F.lit("allow")).alias("verdict"))
    return judged.where("found IS NOT NULL").select("page_id", "host", "path", "found.rule", "found.verdict").union(open_)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its rule and whether it is allowed or blocked."""
    return filter_urls(read_table(spark, data_dir, "pages"))
