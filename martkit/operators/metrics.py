"""Assembling per-key metrics: shares of a total, conditional counts and metric tables.

All three keep the work distributed: a share divides by a total computed as a scalar subquery
(no cross join, nothing collected), conditional counts are one aggregation pass, and metric
tables are attached with left joins on a key that every table is already grouped by.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.numeric import percent_half_up


def with_share(df: DataFrame, part: str, name: str, places: int = 2) -> DataFrame:
    """Add ``name``: ``part`` as a percentage of its total over all rows, rounded half up.

    NULL when the part is NULL or the total is 0 or NULL. ``part`` must hold exact numbers
    (integers or decimals).
    """
    total = df.agg(F.sum(part)).scalar()
    return df.withColumn(name, percent_half_up(F.col(part), total, places))


def conditional_counts(value: Column, counted: Mapping[str, object]) -> list[Column]:
    """Aggregate columns counting rows whose ``value`` equals each listed value, named by key."""
    return [F.count_if(value == F.lit(v)).alias(name) for name, v in counted.items()]


def attach_metrics(
    entities: DataFrame,
    metrics: Sequence[DataFrame],
    key: str,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Left-join each per-``key`` metric table to ``entities``; fill missing metrics, never keys.

    ``fill`` maps metric columns to the value used when an entity has no match or a NULL.
    """
    joined = entities
    for table in metrics:
        joined = joined.join(table, key, "left")
    for column, value in (fill or {}).items():
        if column == key:
            raise ValueError("keys are never filled")
        joined = joined.withColumn(column, F.coalesce(F.col(column), F.lit(value)).cast(joined.schema[column].dataType))
    return joined
