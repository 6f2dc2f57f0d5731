"""Parsing of per-game metadata records from JSON Lines text.

Each line must be a JSON object.  A record is usable when it has both ``app_id``
and ``tags`` keys (a JSON null counts as present) and its ``app_id`` converts to
an integer:

* a JSON integer is taken as is, a fractional number is truncated toward zero,
  ``true`` and ``false`` give 1 and 0;
* a string that, trimmed, is an optional sign followed by digits gives that number;
  any other string makes the record unusable (``bad_id``);
* a null, list or object ``app_id`` makes the line fatal (``malformed``), like a
  blank line, invalid JSON or a value that is not an object.

``tags`` gives the elements of a JSON list, in order, with repeats and null
elements; any other value gives an empty list.  Parsing uses Spark's VARIANT
functions, which keep each value's JSON type, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import strip_space

OK = "ok"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_ID = "bad_id"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def with_parsed_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status``, ``app_id`` and ``tags`` columns parsed from a JSON line.

    ``status`` is one of ``ok``, ``malformed``, ``missing_key`` and ``bad_id``, in
    that order of precedence; ``app_id`` and ``tags`` are set only for ``ok``.
    Each line is parsed once; the later steps read the parsed VARIANT values.
    """
    parsed = df.withColumn("_v", F.try_parse_json(F.col(line)))
    parsed = (parsed
              .withColumn("_is_object", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"),
                                                   F.lit(False)))
              .withColumn("_id", F.variant_get("_v", "$.app_id", "variant"))
              .withColumn("_tags", F.variant_get("_v", "$.tags", "variant"))
              .drop("_v"))
    id_type = F.schema_of_variant("_id")
    id_text = strip_space(F.try_variant_get("_id", "$", "string"))
    parsed = (parsed
              .withColumn("_id_fatal", F.col("_id").isNotNull() & (
                  F.is_variant_null("_id") | id_type.startswith("ARRAY") | id_type.startswith("OBJECT")))
              .withColumn("_id_value", F.when(id_type == "STRING",
                                              F.when(id_text.rlike(_INTEGER_TEXT), id_text.try_cast("bigint")))
                          .otherwise(F.try_variant_get("_id", "$", "bigint"))))
    status = (F.when(~F.col("_is_object") | F.col("_id_fatal"), F.lit(MALFORMED))
              .when(F.col("_id").isNull() | F.col("_tags").isNull(), F.lit(MISSING_KEY))
              .when(F.col("_id_value").isNull(), F.lit(BAD_ID))
              .otherwise(F.lit(OK)))
    tags = F.coalesce(F.try_variant_get("_tags", "$", "array<string>"),
                      F.array().cast("array<string>"))
    return (parsed
            .withColumn("status", status)
            .withColumn("app_id", F.when(F.col("status") == OK, F.col("_id_value")))
            .withColumn("tags", F.when(F.col("status") == OK, tags))
            .drop("_is_object", "_id", "_tags", "_id_fatal", "_id_value"))
