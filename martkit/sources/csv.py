"""CSV reading and writing with declared schemas.

Options are chosen so that text survives a round trip exactly: blanks are never trimmed, an empty
string (written quoted) and NULL (written as an empty field) stay distinct, and values containing
separators, quotes or line breaks are quoted. A field that cannot be parsed to its declared type
becomes NULL without failing the job (PERMISSIVE mode), so a stray header line turns into a row of
NULLs rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# On read, an unquoted empty field is NULL and a quoted empty field ("") is an empty string. Spark
# maps both to its nullValue when that is "", so reads use a NUL character, which text never holds.
READ_NULL_VALUE = "\u0000"
# Timestamp text format used on both sides: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    header: bool = False,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files (a file, a folder or a glob; local, shared or object store) by position.

    Large files are split over several tasks. Exports with line breaks inside quoted values need
    ``multi_line=True``, which reads each file in one task.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", READ_NULL_VALUE)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .csv(path)
    )


def csv_writer(df: DataFrame, header: bool = False, sep: str = ","):
    """A ``DataFrameWriter`` that writes CSV readable back by ``read_csv`` without loss."""
    return (
        df.write.format("csv")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
    )
