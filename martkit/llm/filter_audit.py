"""What the filters of a corpus remove together, in every order in which they could run.

Each filter leaves one table with the ids of the documents that fail it. Documents that occur in the
same tables fare alike in every order, so they are counted once and go on as one weighted row.
Left-anti and left-semi joins of these rows with the steps of all orders then tell what each step
removes, and what an earlier filter had removed already.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martkit.llm.graph import pinned
from martkit.session import new_run_id, output_root
from martkit.sources.tables import read_table

#: A document is known by its id and the digest of its text, so repeated ids don't mix.
ID = ["doc_id", "digest"]
#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a text fails: short, repetitive, loud (capitals), or full of symbols."""
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def later_copies(documents: DataFrame) -> DataFrame:
    """Ids of documents whose text a document with a smaller id has too; a missing id is never later."""
    firsts = documents.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Matched by id as well, so the copies of a common text are spread over tasks.
    return documents.where("doc_id IS NOT NULL").select(*ID).join(firsts, ID, "left_anti")


def stored_ids(failing: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """The id tables, each written to a folder of its own below ``folder``."""
    for name, ids in failing.items():
        ids.select(*ID).distinct().write.parquet(f"{folder}/{name}")
    return {name: ids.sparkSession.read.parquet(f"{folder}/{name}") for name, ids in failing.items()}


def audit_filters(documents: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``, also where nothing is removed.

    ``documents`` has the columns of ``ID``, ``part``, and the booleans ``good`` and ``toxic``.
    ``failing`` has an id table for each filter, named by a single letter. Counts are of documents
    in the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed by it, and labelled so). ``shapley`` is what the filter removes, summed over all orders.
    """
    listed = reduce(DataFrame.union, (ids.select(*ID, F.lit(name).alias("filter")) for name, ids in failing.items()))
    sets = listed.groupBy(*ID).agg(F.array_sort(F.collect_set("filter")).alias("fails")).toDF("id", "code", "fails")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("code"))
    known = documents.join(sets, same, "left").withColumn("fails", F.coalesce("fails", F.array().cast("array<string>")))
    groups = pinned(known.groupBy("part", "good", "toxic", "fails").agg(F.count("*").alias("n")).withColumn("group", F.monotonically_increasing_id()))

    orders = " ".join("".join(order) for order in permutations(sorted(failing)))
    parts = groups.groupBy("part").agg(F.sum("n").alias("total")).withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
    steps = parts.select("*", F.posexplode(F.split("filter_order", "")).alias("place", "filter")).withColumn("step", F.col("place") + 1).drop("place")

    fails = groups.select("group", "part", "good", "toxic", "n", F.explode("fails").alias("filter"))
    hits = pinned(fails.join(steps.select("part", "filter_order", "step", "filter"), ["part", "filter"]))
    earlier = hits.select(F.col("group").alias("g"), F.col("filter_order").alias("o"), F.col("step").alias("s"))
    removed_before = (F.col("group") == F.col("g")) & (F.col("filter_order") == F.col("o")) & (F.col("s") < F.col("step"))
    at = ["part", "filter_order", "step"]
    removed = hits.join(earlier, removed_before, "left_anti").groupBy(*at).agg(
        F.sum("n").alias("removed"), F.sum(F.when(F.col("good"), F.col("n"))).alias("good_lost"), F.sum(F.when(F.col("toxic"), F.col("n"))).alias("toxic_lost")
    )
    redundant = hits.join(earlier, removed_before, "left_semi").groupBy(*at).agg(F.sum("n").alias("redundant"))
    others = fails.select(F.col("group").alias("g"), F.col("filter").alias("f"))
    alone = fails.join(others, (F.col("group") == F.col("g")) & (F.col("filter") != F.col("f")), "left_anti")
    unique = alone.groupBy("part", "filter").agg(F.sum("n").alias("unique_fails"))

    counted = steps.join(removed, at, "left").join(redundant, at, "left").join(unique, ["part", "filter"], "left").na.fill(0)
    so_far = F.sum("removed").over(W.partitionBy("part", "filter_order").orderBy("step"))
    return counted.select(
        *at, (F.col("total") - so_far).alias("kept"), "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(W.partitionBy("part", "filter")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of five filters over ``documents``, by language: ``text_filters``, and E for repeated texts.

    A NULL text counts as empty, and a NULL language as the part ``""``. Of several labels for an id,
    any that says good or toxic counts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    worded = docs.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    conditions = text_filters(F.col("text"), F.col("words"))
    failed = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in conditions.items())))
    # Texts are read once; what follows needs only ids.
    judged = pinned(worded.select("doc_id", F.unhex(F.md5("text")).alias("digest"), "part", failed.alias("failed")))
    failing = {name: judged.where(F.array_contains("failed", name)) for name in conditions} | {"E": later_copies(judged)}
    tables = stored_ids(failing, f"{output_root(spark)}/failing_ids/{new_run_id()}")

    marked = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = judged.drop("failed").join(marked, "doc_id", "left").na.fill(False, ["good", "toxic"])
    return audit_filters(labelled, tables)
