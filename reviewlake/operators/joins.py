"""Joins of a large per-row table to a table with few rows per key, safe under key skew.

Reviews are skewed by game: one game can hold a large share of all rows.  A
plain hash join sends every row of that game to one task.  ``skew_safe_join``
first counts rows per key; keys above a target piece size are split into
``ceil(rows / target)`` pieces by a hash of each row, and the matching rows of
the other side are copied to every piece.  The join then runs on
``(key, piece)``, so no task receives more than about ``target`` rows of one key.

The hot-key list is bounded: with ``target >= rows of large keys / shuffle partitions``
at most ``shuffle partitions`` keys can exceed it, so the list is small enough
to keep on the driver and to broadcast.  The target never drops below
``MIN_PIECE_ROWS``, so small inputs are not split for nothing.  The result
does not depend on which keys are found hot; hot-key detection only decides
how work is spread.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.session import materialize

MIN_PIECE_ROWS = 100_000

_PIECE = "_piece"
_PIECES = "_pieces"


def hot_keys(big: DataFrame, keys: Sequence[str], target_rows: int | None = None,
             key_counts: DataFrame | None = None) -> tuple[list, int]:
    """Keys of ``big`` with more than ``target_rows`` rows, with their piece counts.

    ``target_rows`` defaults to the rows of all keys above ``MIN_PIECE_ROWS`` /
    ``spark.sql.shuffle.partitions`` (at least ``MIN_PIECE_ROWS``), which bounds the
    list by the partition count.
    ``key_counts`` (the keys and ``_rows``, their row counts in ``big``) may be
    passed when already known.
    Returns ``(rows, target)`` where each row is ``(*key values, pieces)``.
    """
    spark = big.sparkSession
    # One pass over ``big``: the counts of keys that may be hot are stored, and both
    # their total and the hot keys are read from them.
    least = MIN_PIECE_ROWS if target_rows is None else target_rows
    counts = key_counts if key_counts is not None else materialize(
        big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > least))
    if target_rows is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        total = counts.agg(F.sum("_rows")).first()[0] or 0
        target_rows = max(MIN_PIECE_ROWS, math.ceil(total / partitions))
    hot = (counts.filter(F.col("_rows") > target_rows)
           .select(*keys, F.ceil(F.col("_rows") / F.lit(target_rows)).cast("int").alias(_PIECES)))
    return [tuple(r) for r in hot.collect()], target_rows


def skew_safe_join(big: DataFrame, small: DataFrame, key: str | Sequence[str], how: str = "inner", *,
                   target_rows: int | None = None, spread_by: Sequence[str] | None = None,
                   key_counts: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (few rows per key) with hot keys split into pieces.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``; the result
    equals ``big.join(small, key, how)`` whatever ``small`` holds, but the rows
    of ``small`` for a hot key are copied to each of its pieces, so ``small``
    should hold one or a few rows per key.  Rows of a hot key are assigned to
    pieces by a hash of ``spread_by`` (default: every column of ``big``).
    ``key_counts`` is passed on to :func:`hot_keys`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    hot_rows, _ = hot_keys(big, keys, target_rows, key_counts)
    if not hot_rows:
        return big.join(small, keys, how)

    spark = big.sparkSession
    key_fields = [big.schema[k] for k in keys]
    hot_schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields]
                              + [T.StructField(_PIECES, T.IntegerType())])
    # Bounded by the shuffle partition count (see hot_keys), so broadcasting is safe.
    hot = F.broadcast(spark.createDataFrame(hot_rows, hot_schema))

    row_hash = F.xxhash64(*[F.col(c) for c in (spread_by or big.columns)])
    # Rows with a NULL key match nothing, so any piece will do: deal them over all partitions.
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    big_pieces = (big.join(hot, keys, "left")
                  .withColumn(_PIECE, F.when(no_key, F.pmod(row_hash, F.lit(partitions)).cast("int"))
                              .when(F.col(_PIECES).isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col(_PIECES)).cast("int")))
                  .drop(_PIECES))
    small_pieces = (small.join(hot, keys, "left")
                    .withColumn(_PIECE, F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col(_PIECES), F.lit(1)) - 1)))
                    .drop(_PIECES))
    return big_pieces.join(small_pieces, keys + [_PIECE], how).drop(_PIECE)
