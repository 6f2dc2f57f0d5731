"""File sources: headered CSV, JSON Lines and plain text lines.

CSV files are read as text columns named by the header, so columns bind by name
whatever their order in the file, then null tokens become NULL and each column is
cast to its declared type.  Decoding defaults to Latin-1, the encoding the
delivered files are declared in, so UTF-8 text arrives as one character per byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.columns import nan_to_null, null_if_token
from reviewlake.schemas import NULL_TOKENS

LATIN_1 = "ISO-8859-1"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *,
             encoding: str = LATIN_1, null_tokens: Sequence[str] = NULL_TOKENS,
             multi_line: bool = True, strict: bool = False) -> DataFrame:
    """Read headered CSV into ``schema``'s columns, bound by header name.

    Every field is read as text first; a field equal to a null token is NULL.
    Numbers and booleans are then converted with ``try_cast`` (unparseable values
    become NULL) or, with ``strict=True``, with ANSI casts that fail the job.
    ``multi_line`` allows quoted newlines inside fields, which makes each file a
    single split; turn it off for inputs without embedded newlines.
    """
    raw = (spark.read
           .option("header", True)
           .option("encoding", encoding)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .csv(path))
    cols = []
    for field in schema.fields:
        text = null_if_token(F.col(f"`{field.name}`"), null_tokens)
        if isinstance(field.dataType, T.StringType):
            value = text
        elif strict:
            value = text.cast(field.dataType)
        else:
            value = text.try_cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = nan_to_null(value)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines with inferred (or given) types, failing on malformed input."""
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_order, line)``.

    ``line_order`` is a struct of file path, byte offset of the split and position
    inside the split; ordering by it gives the delivered line order however the
    files are split, without numbering the lines in one task.
    """
    return (spark.read.text(path)
            .select(F.struct(F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.file_block_start").alias("offset"),
                             F.monotonically_increasing_id().alias("pos")).alias("line_order"),
                    F.col("value").alias("line")))
