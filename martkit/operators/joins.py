"""Joining facts to a dimension table whose size is checked, not assumed.

``join_dimension`` broadcasts the dimension only when its row count is within
``max_broadcast_rows``. Above that it falls back to a salted shuffle join: each fact row gets a
random salt in ``[0, salts)`` and the dimension is replicated once per salt, so a key that holds a
large share of the facts is spread over ``salts`` tasks instead of one. Batch plans can rely on
adaptive skew-join splitting instead; streaming plans cannot, which is where this is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_SALTS = 32


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """``facts`` joined to ``dimension`` on ``keys`` (``how`` is "inner" or "left")."""
    rows = dimension.agg(F.count(F.lit(1))).first()[0]
    if rows <= max_broadcast_rows:
        return facts.join(F.broadcast(dimension), list(keys), how)
    # A seeded random salt is the same when a task is retried, and spreads exact copies apart.
    salted_facts = facts.withColumn("_salt", (F.rand(seed=17) * salts).cast("int"))
    replicated = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_inline_lookup(
    df: DataFrame,
    rows: Sequence[tuple],
    schema: str,
    left_on: str,
    right_on: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a small lookup table given inline as ``rows`` with DDL ``schema``.

    The lookup's size is known from ``rows`` itself, so it is broadcast when within bounds.
    """
    lookup = df.sparkSession.createDataFrame(list(rows), schema)
    if len(rows) <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, df[left_on] == lookup[right_on], how)
