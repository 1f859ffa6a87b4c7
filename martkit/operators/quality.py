"""Data-quality checks that run as single aggregations.

Each check returns a small report DataFrame (one row per rule, column or key) computed in one
pass over its input. ``enforce`` pulls such a report (its size is the number of rules, not the
size of the data) and fails the job naming every broken rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityCheckError(RuntimeError):
    """Raised when a quality rule is broken."""


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``(rule, violations)``: rows where each rule's test is TRUE (NULL tests do not count)."""
    counts = df.agg(*[F.count_if(test).alias(name) for name, test in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, null_count, row_count)`` for the chosen columns (default all)."""
    columns = list(columns or df.columns)
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)])
    )
    return counts.select(F.lit(table_name).alias("table_name"), stacked.alias("s"), "row_count").select(
        "table_name", "s.column_name", "s.null_count", "row_count"
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values (NULL as one value) found in two or more rows, and rows beyond one per key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.count_if(F.col("n") >= 2).alias("duplicate_keys"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def enforce(report: DataFrame, count_col: str = "violations", name_col: str = "rule") -> list[tuple[str, int]]:
    """Fail when any count in ``report`` is above 0; return the counts otherwise."""
    rows = [(r[name_col], int(r[count_col] or 0)) for r in report.collect()]
    broken = [f"{name}={count}" for name, count in rows if count > 0]
    if broken:
        raise QualityCheckError("quality rules broken: " + ", ".join(broken))
    return rows
