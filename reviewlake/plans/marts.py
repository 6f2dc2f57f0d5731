"""Marts: playtime by rating, reviews by price band, playtime by tag, and the coefficient.

Reviews are always aggregated per game before any join, so each mart joins one
row per game on each side; the per-game aggregate is a partial (map-side)
aggregation, which absorbs a game holding a large share of all reviews.  Which
join strategy runs is left to Spark: adaptive execution broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.functions.columns import checked_int, is_positive, nan_to_null, price_band, round_half_even_int
from reviewlake.operators.joins import skew_safe_join
from reviewlake.operators.ranking import spearman_shortcut


def mean_hours_per_game(reviews: DataFrame, *, rounded: bool = False) -> DataFrame:
    """``(app_id, avg_hours)``: mean hours over a game's reviews, NULL and NaN skipped.

    With ``rounded=True`` each review's hours are first rounded half to even.
    """
    hours = nan_to_null("hours")
    if rounded:
        hours = round_half_even_int(hours)
    return reviews.groupBy("app_id").agg(F.avg(hours).alias("avg_hours"))


def review_counts(reviews: DataFrame) -> DataFrame:
    """``(app_id, total_reviews, positive_reviews)``; unknown flags count in the total only."""
    return reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(is_positive("is_recommended")).alias("positive_reviews"))


def playtime_by(stg_games: DataFrame, per_game: DataFrame, group: Column) -> DataFrame:
    """Per value of ``group`` (a column of the staged games): staged rows ``_rows``
    and ``avg_hours``, the mean of the playtime ``per_game(app_id, avg_hours)`` over those rows.

    Every staged game row weighs the same (a repeated row counts again) and a game
    without reviews, or without usable hours, counts as 0 hours.  NULL forms its
    own group.  Reviews of games missing from ``stg_games`` play no part.
    Staged rows are first counted per (game, group), so repeated listings are
    weighted by their count instead of being joined row by row.
    """
    listings = (stg_games.select("app_id", group.alias("_group"))
                .groupBy("app_id", "_group").agg(F.count(F.lit(1)).alias("_n")))
    joined = listings.join(per_game, "app_id", "left")
    hours = F.coalesce(F.col("avg_hours"), F.lit(0.0))
    return joined.groupBy("_group").agg(
        F.sum("_n").alias("_rows"),
        (F.sum(hours * F.col("_n")) / F.sum("_n")).alias("avg_hours"))


def hours_by_rating(stg_games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean per-game playtime for each positive-review score (see :func:`playtime_by`)."""
    return hours_by_rating_from_means(stg_games, mean_hours_per_game(reviews))


def hours_by_rating_from_means(stg_games: DataFrame, per_game: DataFrame) -> DataFrame:
    """The same from the mean playtime ``per_game(app_id, avg_hours)``."""
    score = checked_int("positive_ratio", "positive_ratio")
    return playtime_by(stg_games, per_game, score).select(
        F.col("_group").alias("positive_ratio"), "avg_hours")


def hours_by_rating_label(stg_games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Staged games and mean per-game playtime for each store rating label."""
    return playtime_by(stg_games, mean_hours_per_game(reviews), F.col("rating")).select(
        F.col("_group").alias("rating"), F.col("_rows").alias("games"), "avg_hours")


def hours_by_rating_weighted(stg_games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review-weighted mean playtime per score over distinct (game, score) pairs.

    Each review with usable hours joins every distinct pair of its game, so the
    per-game sum and count are computed first and the pairs are weighted by them.
    """
    per_game = (reviews.select("app_id", nan_to_null("hours").alias("hours"))
                .groupBy("app_id")
                .agg(F.count("hours").alias("n"), F.sum("hours").alias("s"))
                .filter(F.col("n") > 0))
    pairs = stg_games.select("app_id", "positive_ratio").distinct()
    joined = pairs.join(per_game, "app_id")
    return joined.groupBy("positive_ratio").agg(
        F.sum("n").alias("reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_hours"))


def game_price_bands(games: DataFrame) -> DataFrame:
    """``(app_id, price_final, price_category)`` for every listing, NaN price as NULL."""
    return games.select("app_id", nan_to_null("price_final").alias("price_final"),
                        price_band("price_final").alias("price_category"))


def price_review_summary(stg_games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed games, reviews and positive reviews per price band, band order, NULL last."""
    return price_review_summary_from_counts(stg_games, review_counts(reviews))


def price_review_summary_from_counts(stg_games: DataFrame, counts: DataFrame) -> DataFrame:
    """The price-band summary from per-game ``(app_id, total_reviews, positive_reviews)``.

    A game listed k times in staging has each of its staged rows counted with k
    times its review counts (the listing is joined with itself on ``app_id``);
    the product is formed arithmetically, so no k-squared row fan-out happens.
    ``game_count`` counts distinct reviewed games per band.
    """
    banded = stg_games.select("app_id", price_band("price_final").alias("price_category"))
    rows_per_band = banded.groupBy("app_id", "price_category").agg(F.count(F.lit(1)).alias("n_band"))
    copies = rows_per_band.groupBy("app_id").agg(F.sum("n_band").alias("k"))
    joined = rows_per_band.join(copies, "app_id").join(counts, "app_id")
    weight = F.col("n_band") * F.col("k")
    return (joined.groupBy("price_category")
            .agg(F.count(F.lit(1)).alias("game_count"),
                 F.sum(weight * F.col("total_reviews")).cast("bigint").alias("total_reviews_count"),
                 F.sum(weight * F.col("positive_reviews")).cast("bigint").alias("positive_reviews_count"))
            .orderBy(F.asc_nulls_last("price_category")))


def tag_rows(core_metadata: DataFrame) -> DataFrame:
    """One ``(app_id, tag)`` row per list element; repeats and NULL elements stay."""
    return core_metadata.select("app_id", F.explode("tags").alias("tag"))


def tag_summary(core_metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per tag: element rows and the mean of per-game rounded playtime.

    Games without usable hours count in ``game_count`` but not in the mean;
    NULL tags form their own group.
    """
    return tag_summary_from_means(core_metadata, mean_hours_per_game(reviews, rounded=True))


def tag_summary_from_means(core_metadata: DataFrame, per_game: DataFrame) -> DataFrame:
    """The same from the mean rounded playtime ``per_game(app_id, avg_hours)``."""
    # A game's list can be long; its element rows are split over tasks if so.
    joined = skew_safe_join(tag_rows(core_metadata), per_game, "app_id", "left")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("avg_hours").alias("avg_hours"))


def top_tags_by_hours(tags_summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags with the longest mean playtime; ties by game count, then tag.

    The limit is the report itself: a global top-k keeps ``k`` rows per task
    before the final merge.
    """
    ordered = (tags_summary.filter(F.col("tag").isNotNull() & F.col("avg_hours").isNotNull())
               .orderBy(F.desc("avg_hours"), F.desc("game_count"), F.asc("tag"))
               .limit(k))
    w = Window.orderBy(F.desc("avg_hours"), F.desc("game_count"), F.asc("tag"))
    return ordered.select(F.row_number().over(w).cast("int").alias("rank"),
                          "tag", "game_count", "avg_hours")


def spearman_hours_rating(hours_by_rating_rows: DataFrame) -> DataFrame:
    """Spearman's shortcut coefficient between score and mean playtime of the mart rows."""
    return spearman_shortcut(hours_by_rating_rows, "positive_ratio", "avg_hours")


def review_totals(stg_reviews: DataFrame) -> DataFrame:
    """What the marts need of each game's staged reviews, in numbers that add up over parts of the reviews.

    Reviews, positive reviews, reviews with a playtime, and the playtime summed as it is and rounded per review.
    """
    return stg_reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if("is_recommended").alias("positive_reviews"),
        F.count("hours").alias("timed_reviews"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum(round_half_even_int("hours")), F.lit(0)).alias("whole_hours"))


def merge_totals(totals: DataFrame) -> DataFrame:
    """One row per game from the totals of several parts."""
    return totals.groupBy("app_id").agg(*[F.sum(c).alias(c) for c in totals.columns if c != "app_id"])


def marts_from_totals(stg_games: DataFrame, core_games: DataFrame, core_metadata: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """The three marts from one row of totals per game."""
    mean = lambda hours: totals.select("app_id", F.try_divide(hours, "timed_reviews").alias("avg_hours"))
    return {S.MART_HOURS_BY_RATING: hours_by_rating_from_means(stg_games, mean("hours")),
            S.MART_PRICE_REVIEWS: price_review_summary_from_counts(core_games, totals),
            S.MART_TAGS: tag_summary_from_means(core_metadata, mean("whole_hours"))}


def mart_rows(marts: dict[str, DataFrame]) -> DataFrame:
    """The rows of all marts in one table: ``mart``, ``label`` (the mart's first column as text) and the marts' figures."""
    figures = {"game_count": "bigint", "total_reviews_count": "bigint", "positive_reviews_count": "bigint", "avg_hours": "double"}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("mart"), F.col(df.columns[0]).cast("string").alias("label"),
                  *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in figures.items()])
        for name, df in marts.items()])


def mart_preview(hours_by_rating_rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest score, NULL last: a repeatable preview."""
    return hours_by_rating_rows.orderBy(F.asc_nulls_last("positive_ratio")).limit(n)
