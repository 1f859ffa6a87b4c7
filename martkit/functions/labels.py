"""Banding numeric values into labels, and text normalisation for categorical values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, bands: Sequence[tuple[float | None, float | None, str]], default: str | None = None) -> Column:
    """Label of the first band ``(low, high, label)`` with ``low <= value <= high``.

    A ``None`` bound is open. Values in no band, and NULL values, get ``default``.
    """
    expr = None
    for low, high, label in bands:
        if low is None and high is None:
            test = value.isNotNull()
        elif low is None:
            test = value <= high
        elif high is None:
            test = value >= low
        else:
            test = value.between(low, high)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def normalise_word(col: Column) -> Column:
    """Trim ASCII spaces at both ends and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col, F.lit(" ")))
