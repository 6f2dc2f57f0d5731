"""File sinks: headerless CSV export of typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write rows as a folder of headerless CSV files.

    Fields are comma separated and double-quoted when needed, with quotes doubled
    inside; text keeps its leading and trailing spaces; NULL is an empty field
    and an empty string a quoted empty field;
    timestamps are ``yyyy-MM-dd HH:mm:ss`` and booleans ``true`` or ``false``.
    Each partition writes its own file and the folder appears only when the job
    commits; the target folder must not exist yet.
    """
    (df.write.mode("errorifexists")
     .option("header", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("timestampNTZFormat", TIMESTAMP_TEXT)
     .option("timestampFormat", TIMESTAMP_TEXT)
     .csv(path))


def read_headerless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_headerless_csv` back into ``schema``.

    An unquoted empty field reads as NULL and a quoted empty field as an empty
    string: the NULL marker is set to a character that text never holds, so the
    quoted empty string is not taken for it.
    """
    return (spark.read.schema(schema)
            .option("header", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", "\u0000")
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("mode", "FAILFAST")
            .csv(path))
