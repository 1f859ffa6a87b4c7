"""Connected components of very large link tables by repeated contraction.

In each round every node joins the neighbour that comes first in that round's order, and the links
are redrawn between the nodes that are left. Stars collapse in one round; random orders shorten
chains by a constant factor. Each round's tables are checkpointed, so a lost executor costs one round.
As soon as few links are left, one task contracts them all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from martkit.session import require_checkpoint_dir


def pinned(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Most ids that are sent to every task instead of shuffling the texts they select (about 16 bytes each).
BROADCAST_IDS = 2_000_000


def selected(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``key`` is among ``ids``, or is not (``how="left_anti"``).

    With ``how="inner"`` they also get the other columns of ``ids``.
    ``ids`` must be pinned. A list of bounded size goes to the documents; otherwise both are shuffled.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, how)


#: Links that one task contracts by itself, as shuffling so few takes longer (about 100 bytes each).
FEW_LINKS = 200_000


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, root)`` for the nodes of a few links; ``root`` is the smallest node that they connect to."""
    links = pa.Table.from_batches(batches)
    ends = pa.concat_arrays([*links["a"].chunks, *links["b"].chunks])
    nodes = ends.unique().sort()
    a, b = np.split(pc.index_in(ends, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
    yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], ["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the component's smallest node. Nodes may be of any type that can be ordered;
    links to NULL or to itself count for nothing.
    """
    live = pinned(links.select("a", "b").where("a <> b").distinct())
    kind = live.schema["a"].dataType
    steps: list[DataFrame] = []
    while size := live.count():
        if size <= FEW_LINKS and isinstance(kind, (IntegralType, StringType)):
            pair = StructType([StructField("node", kind), StructField("root", kind)])
            steps.append(pinned(live.coalesce(1).mapInArrow(_contracted, pair)))
            break

        def place(node: str, salt: int = len(steps)) -> Column:
            """Stars mostly point to their smallest node, which even rounds put first; odd rounds break up chains."""
            return F.struct(F.xxhash64(F.lit(salt), F.col(node)) if salt % 2 else F.lit(0), F.col(node).alias("node"))

        both = live.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        first = both.groupBy("a").agg(F.min(place("b")).alias("best"))
        parents = pinned(first.select(F.col("a").alias("node"), F.least("best", place("a"))["node"].alias("root")))
        moved = live.join(parents.toDF("a", "to_a"), "a").join(parents.toDF("b", "to_b"), "b")
        live = pinned(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).where("a <> b").distinct())
        steps.append(parents)
    if not steps:
        return live.toDF("node", "component")
    # The last rounds are the smallest, so roots are traced from there back to the first nodes.
    joined = steps.pop()
    if size and not steps:
        return joined.toDF("node", "component")
    while steps:
        joined = steps.pop().join(joined.toDF("root", "above"), "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("node").alias("component"))
    return pinned(joined.join(smallest, "root").select("node", "component"))
