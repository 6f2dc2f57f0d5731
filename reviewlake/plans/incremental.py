"""Keeping the warehouse and its marts up to date with deliveries of reviews.

A full refresh reads all reviews again.  Here each delivery is read once: its rows become a
partition of the staged and core reviews, and one row per game with their counts and sums
becomes a partition of ``work.review_totals``.  The marts need no more than these totals, so
earlier reviews are never read again, and games that hold many reviews cost one row.

The totals are linked last, after the marts show the delivery.  A delivery whose totals are
there is complete, and handing it in again changes nothing.  A run that stopped before goes on
when the delivery is handed in again: partitions that exist stay, the rest is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import schemas as S
from reviewlake.plans import core, jobs, marts, staging
from reviewlake.sinks.tables import (DELIVERY, add_delivery, has_delivery, link_delivery, load_typed, refresh_table,
                                     start_deliveries, write_delivery)


def start(spark: SparkSession, games: DataFrame, lines: DataFrame) -> None:
    """Stage and promote the catalogue and its metadata, and make the review tables ready for their first delivery."""
    jobs.ensure_layers(spark)
    staged = {S.STG_GAMES: refresh_table(staging.stage_games(games), S.STG_GAMES),
              S.STG_METADATA: refresh_table(staging.stage_metadata(lines), S.STG_METADATA)}
    load_typed(core.core_games(staged[S.STG_GAMES]), S.CORE_GAMES, S.CORE_GAMES_DDL)
    load_typed(core.core_metadata(staged[S.STG_METADATA]), S.CORE_METADATA, S.CORE_METADATA_DDL)
    for name, ddl in ((S.STG_REVIEWS, S.STG_REVIEWS_DDL), (S.CORE_REVIEWS, S.CORE_REVIEWS_DDL), (S.REVIEW_TOTALS, S.REVIEW_TOTALS_DDL)):
        start_deliveries(spark, name, ddl)


def _build_marts(spark: SparkSession, totals: DataFrame) -> dict[str, DataFrame]:
    """Write the three marts from per-game totals and the current catalogue."""
    rows = marts.marts_from_totals(spark.table(S.STG_GAMES), spark.table(S.CORE_GAMES), spark.table(S.CORE_METADATA), totals)
    return jobs.run_named({name: lambda name=name, df=df: load_typed(df, name, S.MART_DDLS[name]) for name, df in rows.items()})


def apply_delivery(spark: SparkSession, delivery: str, reviews: DataFrame) -> dict[str, DataFrame]:
    """Add the raw ``reviews`` of ``delivery`` to staging and core, once, and bring the marts up to date; return the marts.

    A delivery is known by its name alone.  Repeated rows within it and across deliveries
    are all kept, as in a full refresh.
    """
    if has_delivery(spark, S.REVIEW_TOTALS, delivery):
        return {name: spark.table(name) for name in S.MART_DDLS}
    staged = add_delivery(staging.stage_reviews(reviews), S.STG_REVIEWS, delivery)
    add_delivery(core.core_reviews(staged), S.CORE_REVIEWS, delivery)
    location = write_delivery(marts.review_totals(staged), S.REVIEW_TOTALS)
    earlier = spark.table(S.REVIEW_TOTALS).drop(DELIVERY)
    built = _build_marts(spark, marts.merge_totals(earlier.unionByName(spark.read.parquet(location))))
    link_delivery(spark, S.REVIEW_TOTALS, delivery, location)
    return built
