"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | Sequence[str], order: str,
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row with the smallest ``order``.

    Implemented as ``min_by`` aggregates rather than a ranking window: the
    aggregate combines rows map-side, so a key repeated across a large share of
    the input never lands whole in one task.  ``order`` must be unique per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.min_by(F.col(v), F.col(order)).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)
