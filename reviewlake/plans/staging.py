"""Staging: raw inputs to the ``stg`` tables.

Each function here is a pure DataFrame transformation; the ``*_job`` functions
in ``reviewlake.plans.jobs`` read the inputs and write the tables.

* Games keep their raw types; add-ons and soundtracks are dropped, null tokens
  in text and NaN prices become NULL.
* Reviews get strict 32-bit integers (a NULL or overflow fails the job), leniently
  parsed dates and true/false flags.
* Users get strict 32-bit integers.
* Metadata lines are parsed as JSON records; the first usable record per game
  in line order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas
from reviewlake.functions import metadata as md
from reviewlake.functions.columns import (nan_to_null, null_if_token, parse_flag,
                                          parse_review_date, strict_int, strict_long)
from reviewlake.operators.cleaning import clean_reviews, drop_duplicate_rows, exclude_titles, reviews_of_kept_games
from reviewlake.operators.dedup import first_per_key
from reviewlake.session import materialize

_GAME_TEXT = ("title", "date_release", "rating")
_GAME_PRICES = ("price_final", "price_original")


def normalize_games(games: DataFrame) -> DataFrame:
    """Null tokens in title, release date and rating become NULL; NaN prices NULL.

    The discount is a percentage, not a price, and keeps its value.
    """
    cols = []
    for name in schemas.STG_GAMES_SCHEMA.fieldNames():
        if name in _GAME_TEXT:
            cols.append(null_if_token(name).alias(name))
        elif name in _GAME_PRICES:
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return games.select(*cols)


def stage_games(games: DataFrame) -> DataFrame:
    """Catalogue without add-ons and soundtracks; repeated rows all stay."""
    return exclude_titles(normalize_games(games))


def stage_games_strict(games: DataFrame) -> DataFrame:
    """Every listing, no title filter, with strict integers and a release timestamp.

    A NULL id, score or review count fails the job, and so does release-date text
    that is not a ``yyyy-MM-dd`` date.
    """
    g = normalize_games(games)
    release = F.col("date_release")
    parsed = F.to_date(release, "yyyy-MM-dd")
    checked_release = (F.when(release.isNull(), F.lit(None).cast("timestamp_ntz"))
                       .when(release.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull(),
                             parsed.cast("timestamp_ntz"))
                       .otherwise(F.raise_error(F.concat(F.lit("bad release date: "), release))
                                  .cast("timestamp_ntz")))
    cols = []
    for name in schemas.STG_GAMES_SCHEMA.fieldNames():
        if name in ("app_id", "positive_ratio", "user_reviews"):
            cols.append(strict_long(name, name).alias(name))
        elif name == "date_release":
            cols.append(checked_release.alias(name))
        else:
            cols.append(F.col(name))
    return g.select(*cols)


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """All reviews: strict 32-bit integers, parsed dates and flags, NaN hours as NULL."""
    cols = []
    for field in schemas.STG_REVIEWS_SCHEMA.fields:
        name = field.name
        if isinstance(field.dataType, T.IntegerType):
            cols.append(strict_int(name, name).alias(name))
        elif name == "date":
            cols.append(parse_review_date(name).alias(name))
        elif name == "is_recommended":
            cols.append(parse_flag(name).alias(name))
        else:
            cols.append(nan_to_null(name).alias(name))
    return reviews.select(*cols)


def stage_reviews_clean(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Complete, distinct, parseable reviews of games that pass the title filter.

    Keeping reviews of kept games is a test of each row's ``app_id``, so it is
    applied first, on the raw scan: the deduplication then shuffles only kept
    rows, and the semi join reads a scan that is cheap to read twice.
    """
    kept = reviews_of_kept_games(reviews.select(*schemas.RAW_REVIEWS_SCHEMA.fieldNames()), games)
    cleaned = clean_reviews(kept)
    cols = [(strict_int(f.name, f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f.name))
            .alias(f.name) for f in schemas.STG_REVIEWS_SCHEMA.fields]
    return cleaned.select(*cols)


def stage_users(users: DataFrame) -> DataFrame:
    """User profiles with strict 32-bit integers; repeated rows stay."""
    return users.select(*[strict_int(n, n).alias(n) for n in schemas.STG_USERS_SCHEMA.fieldNames()])


def stage_users_clean(users: DataFrame) -> DataFrame:
    """Complete user rows, each distinct row once over the whole table."""
    complete = users.select(*schemas.STG_USERS_SCHEMA.fieldNames()).na.drop(how="any")
    return stage_users(drop_duplicate_rows(complete))


def parse_metadata(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """Metadata lines with ``status``, ``app_id`` and ``tags`` parsed, ``order`` kept."""
    return md.with_parsed_records(lines.select(order, "line"), "line")


def fail_on_malformed(parsed: DataFrame, order: str = "line_no") -> DataFrame:
    """Usable records only; a malformed line raises and fails the job.

    The check sits in the filter itself, so it runs on every line however
    Catalyst arranges the plan.
    """
    checked = (F.when(F.col("status") == md.MALFORMED,
                      F.raise_error(F.concat(F.lit("malformed metadata line "),
                                             F.col(order).cast("string"))))
               .otherwise(F.col("status")))
    return parsed.filter(checked == md.OK)


def stage_metadata(lines: DataFrame, order: str = "line_no") -> DataFrame:
    """One ``(app_id, tags)`` row per game: the first usable record in line order.

    A record without both keys or with an unconvertible string id is skipped;
    a blank or malformed line, or a null, list or object id, fails the job.
    The first record wins even when its tag list is empty.
    """
    usable = fail_on_malformed(parse_metadata(lines, order), order)
    return first_per_key(usable, "app_id", order, ["tags"])


def metadata_with_quarantine(lines: DataFrame, order: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Lenient metadata staging: ``(staged, quarantined)``; no line fails the job.

    ``quarantined`` holds ``order``, ``line`` and ``reason``: ``malformed``,
    ``missing_key``, ``bad_id`` or ``repeated_id`` (a usable record whose id
    already came earlier).  ``staged`` equals :func:`stage_metadata` over the
    usable lines.
    """
    parsed = parse_metadata(lines, order)
    usable = parsed.filter(F.col("status") == md.OK)
    # One row per game, stored for both outputs.
    firsts = materialize(usable.groupBy("app_id").agg(
        F.min(order).alias(order), F.min_by("tags", order).alias("tags")))
    unusable = parsed.filter(F.col("status") != md.OK).select(order, "line", F.col("status").alias("reason"))
    # The line order is part of the join key, so a game with many records spreads over all tasks.
    repeated = (usable.select("app_id", order, "line")
                .join(firsts.select("app_id", order), ["app_id", order], "left_anti")
                .select(order, "line", F.lit("repeated_id").alias("reason")))
    return firsts.select("app_id", "tags"), unusable.unionByName(repeated)
