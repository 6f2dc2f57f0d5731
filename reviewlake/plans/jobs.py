"""Runnable jobs: each takes a SparkSession and the folder holding the raw inputs.

Jobs that own a warehouse table write it as a full refresh and return the
stored table, so a rerun (also after a failed or stopped run) rebuilds the same
rows.  The full refresh runs staging, promotion, the three marts and the
coefficient in order, as one Spark application.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.plans import core, marts, staging
from reviewlake.sinks.tables import ensure_database, load_typed, refresh_table, replace_view, row_counts
from reviewlake.session import materialize
from reviewlake.sources.files import read_csv, read_text_lines
from reviewlake.sources.inputs import read_games, read_metadata_lines, read_reviews, read_users

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- staging

def stage_games_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the catalogue without add-ons and soundtracks into ``stg.games``."""
    return refresh_table(staging.stage_games(read_games(spark, input_dir)), S.STG_GAMES)


def stage_games_strict_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage every listing with strict integers and a release timestamp into ``stg.games``."""
    return refresh_table(staging.stage_games_strict(read_games(spark, input_dir)), S.STG_GAMES)


def stage_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage all reviews (strict ids, parsed dates and flags) into ``stg.recommendations``."""
    return refresh_table(staging.stage_reviews(read_reviews(spark, input_dir)), S.STG_REVIEWS)


def stage_reviews_clean_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage complete, distinct, parseable reviews of kept games into ``stg.recommendations``."""
    staged = staging.stage_reviews_clean(read_reviews(spark, input_dir), read_games(spark, input_dir))
    return refresh_table(staged, S.STG_REVIEWS)


def stage_users_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage user profiles with strict 32-bit integers into ``stg.users``."""
    return refresh_table(staging.stage_users(read_users(spark, input_dir)), S.STG_USERS)


def stage_users_clean_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage complete, distinct user profiles into ``stg.users``."""
    return refresh_table(staging.stage_users_clean(read_users(spark, input_dir)), S.STG_USERS)


def stage_metadata_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the first usable metadata record per game into ``stg.metadata``."""
    return refresh_table(staging.stage_metadata(read_metadata_lines(spark, input_dir)), S.STG_METADATA)


def stage_metadata_text_job(spark: SparkSession, path: str) -> DataFrame:
    """Stage metadata from JSON Lines text files, first record per game in file order.

    The line order is recovered from each line's file, split offset and position,
    so no task numbers the whole file.
    """
    staged = staging.stage_metadata(read_text_lines(spark, path), order="line_order")
    return refresh_table(staged, S.STG_METADATA)


def stage_csv_inputs_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage games, reviews and users; any unfit strict value fails the job."""
    return row_counts({S.STG_GAMES: stage_games_job(spark, input_dir), S.STG_REVIEWS: stage_reviews_job(spark, input_dir),
                       S.STG_USERS: stage_users_job(spark, input_dir)})


# ---------------------------------------------------------------- core

def core_games_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the catalogue and promote it to the typed ``core.games``."""
    staged = staging.stage_games(read_games(spark, input_dir))
    return load_typed(core.core_games(staged), S.CORE_GAMES, S.CORE_GAMES_DDL)


def core_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage reviews and promote them to ``core.recommendations`` (whole hours, text date and flag)."""
    staged = staging.stage_reviews(read_reviews(spark, input_dir))
    return load_typed(core.core_reviews(staged), S.CORE_REVIEWS, S.CORE_REVIEWS_DDL)


def core_users_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage user profiles and copy them to ``core.users``."""
    staged = staging.stage_users(read_users(spark, input_dir))
    return load_typed(core.core_users(staged), S.CORE_USERS, S.CORE_USERS_DDL)


def core_metadata_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage metadata and keep the non-empty tag lists in ``core.metadata``."""
    staged = staging.stage_metadata(read_metadata_lines(spark, input_dir))
    return load_typed(core.core_metadata(staged), S.CORE_METADATA, S.CORE_METADATA_DDL)


def run_concurrently(tasks: list[Callable[[], object]]) -> list:
    """Run independent steps as concurrent Spark jobs; any failure fails the whole step.

    Each step submits its own jobs from its own thread, so small steps share the
    cluster instead of queueing behind each other.  All steps are waited for
    before an error is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
    return [f.result() for f in futures]


def run_named(tasks: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    return dict(zip(tasks, run_concurrently(list(tasks.values()))))


def ensure_layers(spark: SparkSession) -> None:
    for db in (S.STAGING_DB, S.CORE_DB, S.MART_DB, S.WORK_DB):
        ensure_database(spark, db)


def promote_staged(spark: SparkSession, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Promote the four staged tables to ``core``; return the core tables by name."""
    ensure_layers(spark)
    return run_named({
        S.CORE_GAMES: lambda: load_typed(core.core_games(staged[S.STG_GAMES]), S.CORE_GAMES, S.CORE_GAMES_DDL),
        S.CORE_REVIEWS: lambda: load_typed(core.core_reviews(staged[S.STG_REVIEWS]), S.CORE_REVIEWS, S.CORE_REVIEWS_DDL),
        S.CORE_USERS: lambda: load_typed(core.core_users(staged[S.STG_USERS]), S.CORE_USERS, S.CORE_USERS_DDL),
        S.CORE_METADATA: lambda: load_typed(core.core_metadata(staged[S.STG_METADATA]), S.CORE_METADATA,
                                            S.CORE_METADATA_DDL),
    })


def promote_to_core_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the four inputs, then promote them; returns ``(table_name, row_count)``."""
    return row_counts(promote_staged(spark, stage_all(spark, read_inputs(spark, input_dir))))


# ---------------------------------------------------------------- marts

def hours_by_rating_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build ``mart.average_hours_hypothesis``: mean per-game playtime per score."""
    rows = marts.hours_by_rating(staging.stage_games(read_games(spark, input_dir)),
                                 read_reviews(spark, input_dir))
    return load_typed(rows, S.MART_HOURS_BY_RATING, S.MART_HOURS_BY_RATING_DDL)


def price_review_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build ``mart.price_review_summary``: reviewed games, reviews and positives per price band."""
    rows = marts.price_review_summary(staging.stage_games(read_games(spark, input_dir)),
                                      read_reviews(spark, input_dir))
    stored = load_typed(rows, S.MART_PRICE_REVIEWS, S.MART_PRICE_REVIEWS_DDL)
    return stored.orderBy(F.asc_nulls_last("price_category"))


def staged_tag_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Non-empty first tag list per game, parsed once and stored for reuse.

    The tag jobs read the lists more than once (hot-game detection, then the
    join), so the JSON is parsed a single time.
    """
    return materialize(core.core_metadata(staging.stage_metadata(read_metadata_lines(spark, input_dir))))


def tag_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build ``mart.tags_summary``: tag occurrences and mean rounded playtime."""
    metadata = staged_tag_lists(spark, input_dir)
    rows = marts.tag_summary(metadata, read_reviews(spark, input_dir))
    return load_typed(rows, S.MART_TAGS, S.MART_TAGS_DDL)


def hours_by_rating_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows of playtime by rating, computed from the inputs without writing the mart."""
    return marts.hours_by_rating(staging.stage_games(read_games(spark, input_dir)),
                                 read_reviews(spark, input_dir))


def spearman_hours_rating_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spearman shortcut coefficient between score and mean playtime."""
    return marts.spearman_hours_rating(hours_by_rating_rows(spark, input_dir))


def mart_preview_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The five lowest-score rows of playtime by rating."""
    return marts.mart_preview(hours_by_rating_rows(spark, input_dir))


def hours_by_rating_label_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Staged games and mean per-game playtime per store rating label."""
    return marts.hours_by_rating_label(staging.stage_games(read_games(spark, input_dir)),
                                       read_reviews(spark, input_dir))


def hours_by_rating_weighted_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Review-weighted mean playtime per score."""
    return marts.hours_by_rating_weighted(staging.stage_games(read_games(spark, input_dir)),
                                          read_reviews(spark, input_dir))


def top_tags_by_hours_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten tags with the longest mean playtime."""
    metadata = staged_tag_lists(spark, input_dir)
    return marts.top_tags_by_hours(marts.tag_summary(metadata, read_reviews(spark, input_dir)))


def game_price_band_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price band of every catalogue listing."""
    return marts.game_price_bands(read_games(spark, input_dir))


def review_counts_per_game_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews and positive reviews per game."""
    return marts.review_counts(read_reviews(spark, input_dir))


AVG_HOURS_VIEW_SQL = f"SELECT app_id, avg(hours) AS avg_hours FROM {S.STG_REVIEWS} GROUP BY app_id"


def avg_hours_view_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage reviews, then (re)register the per-game mean playtime view over them."""
    staged = stage_reviews_job(spark, input_dir)
    replace_view(spark, S.VIEW_AVG_HOURS, AVG_HOURS_VIEW_SQL)
    # The view's query over the reviews staged here, whatever another job stages meanwhile.
    return spark.sql(AVG_HOURS_VIEW_SQL.replace(S.STG_REVIEWS, "{reviews}"), reviews=staged)


# ---------------------------------------------------------------- full refresh

class Inputs(NamedTuple):
    """The raw inputs; ``line_order`` is the column of ``lines`` that gives the file order."""

    games: DataFrame
    reviews: DataFrame
    users: DataFrame
    lines: DataFrame
    line_order: str = "line_no"


def read_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """The inputs as Parquet tables in one folder."""
    return Inputs(read_games(spark, input_dir), read_reviews(spark, input_dir), read_users(spark, input_dir),
                  read_metadata_lines(spark, input_dir))


def read_delivered_files(spark: SparkSession, input_dir: str) -> Inputs:
    """The inputs as delivered: ``games.csv``, ``recommendations.csv``, ``users.csv`` and ``games_metadata.json``.

    The CSV files are Latin-1 with a header.  Only game titles hold line breaks, so
    the other files are read in splits.  A missing or empty file fails the job.
    """
    folder = input_dir.rstrip("/")
    tables = [read_csv(spark, f"{folder}/{name}.csv", schema, multi_line=name == S.GAMES, strict=True)
              for name, schema in ((S.GAMES, S.STG_GAMES_SCHEMA), (S.RECOMMENDATIONS, S.RAW_REVIEWS_SCHEMA),
                                   (S.USERS, S.RAW_USERS_SCHEMA))]
    lines = read_text_lines(spark, f"{folder}/games_metadata.json")
    for name, df in zip((S.GAMES, S.RECOMMENDATIONS, S.USERS, S.GAMES_METADATA), (*tables, lines)):
        if df.isEmpty():
            raise ValueError(f"the delivered file of {name} holds no rows")
    return Inputs(*tables, lines, "line_order")


def stage_all(spark: SparkSession, inputs: Inputs, *, clean: bool = False) -> dict[str, DataFrame]:
    """Stage the four inputs; return the staged tables by name."""
    games, reviews, users, lines, line_order = inputs
    ensure_layers(spark)
    return run_named({
        S.STG_GAMES: lambda: refresh_table(staging.stage_games(games), S.STG_GAMES),
        S.STG_REVIEWS: lambda: refresh_table(staging.stage_reviews_clean(reviews, games) if clean
                                             else staging.stage_reviews(reviews), S.STG_REVIEWS),
        S.STG_USERS: lambda: refresh_table(staging.stage_users_clean(users) if clean
                                           else staging.stage_users(users), S.STG_USERS),
        S.STG_METADATA: lambda: refresh_table(staging.stage_metadata(lines, line_order), S.STG_METADATA),
    })


def build_marts(spark: SparkSession, staged: dict[str, DataFrame], promoted: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three marts, built concurrently from staged and core tables.

    Playtime by rating reads staged games and fractional staged hours; the price
    and tag marts read core tables, whose hours are already rounded.
    """
    ensure_layers(spark)
    reviews = promoted[S.CORE_REVIEWS]
    return run_named({
        S.MART_HOURS_BY_RATING: lambda: load_typed(
            marts.hours_by_rating(staged[S.STG_GAMES], staged[S.STG_REVIEWS]),
            S.MART_HOURS_BY_RATING, S.MART_HOURS_BY_RATING_DDL),
        S.MART_PRICE_REVIEWS: lambda: load_typed(
            marts.price_review_summary(promoted[S.CORE_GAMES], reviews), S.MART_PRICE_REVIEWS, S.MART_PRICE_REVIEWS_DDL),
        S.MART_TAGS: lambda: load_typed(
            marts.tag_summary(promoted[S.CORE_METADATA], reviews), S.MART_TAGS, S.MART_TAGS_DDL),
    })


def refresh_warehouse(spark: SparkSession, inputs: Inputs, *, clean: bool = False) -> tuple[DataFrame, dict]:
    """Inputs to staging, core, marts and the coefficient, every step on the tables of this run.

    Returns the ``(table_name, row_count)`` frame of the eleven tables and the
    coefficient as a dict with ``n``, ``sum_d2`` and ``rho``.
    """
    staged = stage_all(spark, inputs, clean=clean)
    promoted = promote_staged(spark, staged)
    built = build_marts(spark, staged, promoted)
    coefficient = marts.spearman_hours_rating(built[S.MART_HOURS_BY_RATING]).first().asDict()
    log.info("spearman coefficient of playtime by rating: %s", coefficient)
    return row_counts(staged | promoted | built), coefficient


def run_full_refresh(spark: SparkSession, input_dir: str, *, clean: bool = False) -> tuple[DataFrame, dict]:
    """The full refresh from the Parquet inputs of a folder."""
    return refresh_warehouse(spark, read_inputs(spark, input_dir), clean=clean)


def full_refresh_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the whole job in default mode; rows per written table."""
    return run_full_refresh(spark, input_dir, clean=False)[0]


def full_refresh_clean_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the whole job with cleaned users and reviews; rows per written table."""
    return run_full_refresh(spark, input_dir, clean=True)[0]


def full_refresh_from_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the whole job from the delivered CSV and JSON Lines files; rows per written table."""
    return refresh_warehouse(spark, read_delivered_files(spark, input_dir))[0]
