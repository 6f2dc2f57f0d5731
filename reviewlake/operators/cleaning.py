"""Row-level cleaning steps and the title-based game filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.columns import keeps_title, nan_to_null, parse_flag, parse_review_date
from reviewlake.operators.joins import skew_safe_join


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or NaN in any floating-point column.

    Empty or junk text counts as present.
    """
    return df.na.drop(how="any")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column, over the whole table.

    NULLs compare equal.  The deduplication is a hash aggregate with map-side
    partial aggregation, so a group holding many copies collapses in each task
    before the shuffle.
    """
    return df.dropDuplicates()


def coerce_reviews(df: DataFrame) -> DataFrame:
    """Convert raw review columns without failing: bad values become NULL.

    Integer columns are unchanged; ``date`` is parsed as a review date,
    ``is_recommended`` as a true/false flag, NaN hours become NULL.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        if name == "date":
            out.append(parse_review_date(name).alias(name))
        elif name == "is_recommended":
            out.append(parse_flag(name).alias(name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def clean_reviews(df: DataFrame) -> DataFrame:
    """Drop incomplete rows, remove repeats, coerce leniently, drop rows left incomplete."""
    return drop_incomplete(coerce_reviews(drop_duplicate_rows(drop_incomplete(df))))


def exclude_titles(games: DataFrame, title: str = "title") -> DataFrame:
    """Drop add-ons and soundtracks; rows with a NULL title stay."""
    return games.filter(keeps_title(title))


def kept_game_ids(games: DataFrame) -> DataFrame:
    """Distinct ids of games with at least one row that passes the title filter."""
    return exclude_titles(games).select("app_id").distinct()


def reviews_of_kept_games(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Reviews whose game has a row passing the title filter; others are dropped.

    A left semi join against the distinct kept ids (one row per game); games
    holding a large share of the reviews are split over several tasks.
    """
    return skew_safe_join(reviews, kept_game_ids(games), "app_id", "left_semi")
