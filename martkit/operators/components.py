"""Connected components of an undirected graph, as iterated DataFrame joins.

Each node starts labelled with its own id. Every round takes the smallest label among a node's
neighbours, then jumps pointers (a node adopts its label's label), which roughly halves the
remaining distance to the smallest id of the component. Labels only ever decrease, so the loop
ends when a round changes nothing. Each round's labels are checkpointed to the shared checkpoint
folder, which bounds the lineage and lets a lost executor recompute only the current round.

A contact or label that very many nodes share is dealt over several tasks (``join_spread``).
Adaptive execution can't split such a key where the other side is an aggregate over it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import require_checkpoint_dir

log = logging.getLogger(__name__)

#: Tasks that share the rows of one key in ``join_spread``.
SALTS = 64


def join_spread(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``key``; a hot key's rows are dealt by ``spread_by``.

    Only the parts of a key that exist get a copy of its row in ``table``. ``rows`` is read twice, so pin it.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    parts = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(parts, [key, "_salt"]).drop("_salt")


def group_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member (a star, not all pairs)."""
    require_checkpoint_dir(members.sparkSession)
    members = members.checkpoint(eager=True)
    smallest = members.groupBy(group).agg(F.min(node).alias("_root"))
    linked = join_spread(members, smallest, group, node).select(F.col(node).alias("src"), F.col("_root").alias("dst"))
    return linked.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component.

    ``nodes`` has one row per node id in column ``node``; ``edges`` has ``src`` and ``dst``.
    Edges whose ends are not in ``nodes`` are ignored.
    """
    spark = nodes.sparkSession
    require_checkpoint_dir(spark)
    ids = nodes.select(F.col(node).alias("id")).distinct()
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    links = links.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").distinct().checkpoint(eager=True)

    labels = ids.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        reached = links.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nearest")
        )
        stepped = labels.join(reached.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.least("label", F.coalesce("nearest", "label")).alias("label"), F.col("label").alias("old")
        ).checkpoint(eager=True)
        above = stepped.select(F.col("id").alias("label"), F.col("label").alias("above"))
        jumped = join_spread(stepped, above, "label", "id").select("id", F.least("label", "above").alias("label"), "old")
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.where(F.col("label") != F.col("old")).count()
        labels = jumped.select("id", "label")
        log.info("connected_components round=%d changed=%d", rounds, changed)
        if changed == 0:
            break
    return labels.select(F.col("id").alias(node), F.col("label").alias("component"))
