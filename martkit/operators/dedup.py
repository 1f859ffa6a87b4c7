"""Keeping one row per key with a deterministic choice.

The choice is made by an aggregate (the minimum of a struct of sort keys and columns) rather than
by a window, so duplicates collapse in the map-side partial aggregation and a key that holds a
large share of all rows never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One sort key: a column name, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = False


def _sort_fields(df: DataFrame, spec: Order, i: int) -> list[Column]:
    col = F.col(spec.column)
    dtype = df.schema[spec.column].dataType
    fields = []
    # NULLs sort first inside a struct minimum; a leading flag moves them last when asked.
    if spec.nulls_last:
        fields.append(col.isNull().alias(f"_n{i}"))
    if not spec.descending:
        fields.append(col.alias(f"_k{i}"))
        return fields
    if isinstance(dtype, NumericType):
        fields.append((-col).alias(f"_k{i}"))
    elif isinstance(dtype, DateType):
        fields.append((-F.unix_date(col)).alias(f"_k{i}"))
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        fields.append((-F.unix_micros(col.cast("timestamp"))).alias(f"_k{i}"))
    else:
        raise TypeError(f"descending order on {dtype.simpleString()} is not supported here")
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``; remaining ties go to the smallest row."""
    sort_fields = [f for i, spec in enumerate(order) for f in _sort_fields(df, spec, i)]
    rest = [F.col(c).alias(f"_c_{c}") for c in df.columns if c not in keys]
    best = F.min(F.struct(*sort_fields, *rest)).alias("_best")
    kept = df.groupBy(*keys).agg(best)
    return kept.select(*[F.col(c) if c in keys else F.col(f"_best._c_{c}").alias(c) for c in df.columns])
