"""Balanced shards of a corpus by k-d tree partitioning over document metadata.

The tree splits every node at the weighted median of its widest dimension (text size, language
or source) until each leaf holds its share of the bytes. Medians come from histograms that the
executors sum and the driver refines digit by digit, so the driver sees a few thousand numbers
whatever the size of the corpus.

Equal texts share a shard. Texts whose copies weigh much are placed first, the heaviest into the
emptiest shard, and the tree then splits the others so that every leaf gets what its shard still
lacks. Only a text whose copies outweigh a whole shard is dealt over several.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import pinned
from martkit.llm.numbering import numbered
from martkit.sources.tables import read_table

#: Texts whose copies hold more than this share of a shard's bytes are placed before the tree is built.
HEAVY_SHARE = 0.02
#: A position has 20 bits of the dimension's value, then 40 bits that tell apart texts of equal value.
VALUE_BITS, TIE_BITS, DIGIT_BITS = 20, 40, 12
DIMENSIONS = ("by_size", "by_lang", "by_source")


def _position(value: Column) -> Column:
    """A number from 0 to 1 as the leading bits of a position; texts of equal value follow by digest."""
    leading = F.floor(F.least(value, F.lit(1.0)) * (2**VALUE_BITS - 1)).cast("bigint")
    return F.shiftleft(leading, TIE_BITS) + F.pmod(F.xxhash64("digest"), F.lit(2**TIE_BITS))


def _spread(label: str) -> Column:
    """A label's fixed place between 0 and 1."""
    return F.pmod(F.xxhash64(label), F.lit(1_000_003)) / 1_000_003


def _place_heavy(texts: list[tuple[str, int]], shards: int, share: float) -> tuple[list[dict], list[float]]:
    """``digest``, ``parts``, ``part`` and ``heavy_shard`` of the heaviest texts, and the bytes that each shard then still lacks."""
    parts = [(size / (n := max(1, math.ceil(size / share))), digest, n, part) for digest, size in texts for part in range(max(1, math.ceil(size / share)))]
    room, placed = [share] * shards, []
    for size, digest, n, part in sorted(parts, reverse=True):
        shard = max(range(shards), key=lambda k: room[k])
        room[shard] -= size
        placed.append({"digest": digest, "parts": n, "part": part, "heavy_shard": shard})
    return placed, [max(0.0, x) for x in room]


def _medians(nodes: DataFrame, chosen: dict[int, str], lower: dict[int, float]) -> dict[int, int]:
    """For each node, the position along its chosen dimension below which lies the share ``lower`` of its bytes."""
    low = dict.fromkeys(chosen, 0)
    below = dict.fromkeys(chosen, 0)
    wanted: dict[int, float] = {}
    shift = VALUE_BITS + TIE_BITS
    while shift > 0:
        width = min(DIGIT_BITS, shift)
        shift -= width
        along = F.coalesce(*(F.when(F.col("node") == n, F.col(d)) for n, d in chosen.items()))
        start = F.coalesce(*(F.when(F.col("node") == n, F.lit(v)) for n, v in low.items()))
        digit = F.shiftright(along - start, shift)
        counted = nodes.select("node", "bytes", digit.alias("digit")).where(f"digit >= 0 AND digit < {1 << width}")
        histogram: dict[int, list[tuple[int, int]]] = {}
        for row in counted.groupBy("node", "digit").agg(F.sum("bytes").alias("bytes")).collect():
            histogram.setdefault(row["node"], []).append((row["digit"], row["bytes"]))
        for node, bars in histogram.items():
            wanted.setdefault(node, sum(b for _, b in bars) * lower[node])
            for digit_, size in sorted(bars):
                if below[node] + size >= wanted[node]:
                    low[node] += digit_ << shift
                    if shift == 0 and below[node] + size - wanted[node] < wanted[node] - below[node]:
                        low[node] += 1
                    break
                below[node] += size
    return low


def shard_documents(docs: DataFrame, depth: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, shard, slot)`` for every row, in ``2**depth`` shards of near-equal bytes.

    ``size`` is the text's length in UTF-8 bytes plus one; a NULL text has none. ``slot`` numbers a
    shard's rows from 0 without gaps. ``docs`` also needs ``lang`` and ``source``, which may be NULL.
    Rows that repeat a key, or lack one, each have a place; rows of equal text, NULL and empty ones
    alike, share a shard unless they outweigh it.
    """
    raw = F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))
    rows = docs.select(
        F.col(key).alias("id"),
        (F.octet_length(raw) + 1).cast("bigint").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.md5(raw).alias("digest"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    # Keys may repeat or be missing, so each row gets a number.
    rows = pinned(rows.withColumn("row", F.monotonically_increasing_id()))
    texts = pinned(
        rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.max("size").alias("size"), F.min("lang").alias("lang"), F.min("source").alias("source"))
    )
    shards = 2**depth
    share = (texts.agg(F.sum("bytes")).first()[0] or 0) / shards
    # There can be no more than 2**depth / HEAVY_SHARE such texts, so the list is always small.
    is_heavy = F.col("bytes") > share * HEAVY_SHARE
    placed, room = _place_heavy([(r["digest"], r["bytes"]) for r in texts.where(is_heavy).select("digest", "bytes").collect()], shards, share)

    nodes = pinned(
        texts.where(~is_heavy).select(
            "digest", "bytes", F.lit(0).alias("node"),
            _position(F.log2("size") / 32).alias("by_size"), _position(_spread("lang")).alias("by_lang"), _position(_spread("source")).alias("by_source"),
        )
    )
    for level in range(depth):
        spans = nodes.groupBy("node").agg(*((F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS)).collect()
        chosen = {row["node"]: max(DIMENSIONS, key=lambda d: row[d]) for row in spans}
        if not chosen:
            break
        width, lower = shards >> level, {}
        for node in chosen:
            lacking = room[node * width : (node + 1) * width]
            lower[node] = sum(lacking[: width // 2]) / sum(lacking) if sum(lacking) else 0.5
        cuts = _medians(nodes, chosen, lower)
        upper = F.coalesce(*(F.when(F.col("node") == n, F.col(chosen[n]) >= F.lit(cut)) for n, cut in cuts.items()), F.lit(False))
        nodes = nodes.withColumn("node", F.col("node") * 2 + upper.cast("int"))

    places = F.from_json(F.lit(json.dumps(placed)), "array<struct<digest: string, parts: int, part: int, heavy_shard: int>>")
    heavy = docs.sparkSession.range(1).select(F.inline(places))
    counts = heavy.where("part = 0").select("digest", "parts")
    dealt = rows.join(F.broadcast(counts), "digest", "left").withColumn("part", F.coalesce(F.pmod("row", "parts"), F.lit(0)).cast("int")).drop("parts")
    known = dealt.join(F.broadcast(heavy.drop("parts")), ["digest", "part"], "left")
    light = known.where("heavy_shard IS NULL").join(nodes.select("digest", F.col("node").alias("shard")), "digest")
    columns = ["id", "size", "text_crc32", "shard", "row"]
    placed_rows = light.select(*columns).union(known.where("heavy_shard IS NOT NULL").withColumnRenamed("heavy_shard", "shard").select(*columns))
    return numbered(pinned(placed_rows), ["shard"], ["id", "row"], "slot").drop("row").withColumnRenamed("id", key)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
