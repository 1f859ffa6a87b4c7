"""Conforming a table to a declared schema whose fields are all required.

Columns are cast to the declared types (a value that cannot be cast becomes NULL rather than
failing the job), then every row with a NULL in a required field, at the top level or inside a
struct, is routed to a quarantine table together with the names of its NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def _nullable(dtype: DataType) -> DataType:
    """The same type with every struct member nullable, so a cast can carry NULLs to the check."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _nullable(f.dataType), True) for f in dtype.fields])
    return dtype


def _required_fields(schema: StructType, prefix: str = "") -> list[tuple[str, Column]]:
    fields = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        fields.append((name, F.col(name)))
        if isinstance(field.dataType, StructType):
            fields.extend(_required_fields(field.dataType, prefix=f"{name}."))
    return fields


def conform(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that satisfy ``schema`` and quarantined rows.

    The quarantine has the declared columns plus ``null_fields``, the dotted names of the NULL
    required fields. The members of a NULL struct are NULL too and are named with it.
    """
    typed = df.select(*[F.col(f.name).try_cast(_nullable(f.dataType)).alias(f.name) for f in schema.fields])
    checks = _required_fields(schema)
    flagged = [F.when(col.isNull(), F.lit(name)) for name, col in checks]
    null_fields = F.filter(F.array(*flagged), lambda x: x.isNotNull())
    ok = None
    for _, col in checks:
        ok = col.isNotNull() if ok is None else ok & col.isNotNull()
    accepted = typed.where(ok)
    rejected = typed.where(~ok).withColumn("null_fields", null_fields)
    return accepted, rejected
