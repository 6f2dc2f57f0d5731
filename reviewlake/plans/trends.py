"""How games fare over time: ratings month by month, bursts of reviews, the longest-played reviews, certainty of the marts."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions.columns import checked_int, nan_to_null, parse_flag
from reviewlake.plans import marts, staging
from reviewlake.plans.analytics import distinct_reviews
from reviewlake.session import materialize
from reviewlake.sources.inputs import read_games, read_reviews

RESAMPLES = 2000  # the share of resamples below a bound is then off by 0.35 % (one standard error)


def _per_period(reviews: DataFrame, period: Column) -> DataFrame:
    """Reviews and positive reviews of every game and period; each review counts once, those without a date not at all."""
    return (distinct_reviews(reviews).filter(F.col("day").isNotNull()).groupBy("app_id", period.alias("period"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("flag").alias("positive")))


def rating_history(reviews: DataFrame) -> DataFrame:
    """The share of positive reviews of every game up to each month in which it has reviews.

    Reviews are counted per game and month first, so the running totals pass over a
    game's months, not its reviews.
    """
    so_far = Window.partitionBy("app_id").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = _per_period(reviews, F.trunc("day", "month")).select(
        "app_id", F.date_format("period", "yyyy-MM").alias("month"), F.col("reviews").alias("month_reviews"),
        F.sum("reviews").over(so_far).alias("total_reviews"), F.sum("positive").over(so_far).alias("positive_reviews"))
    return totals.withColumn("positive_ratio", 100.0 * F.col("positive_reviews") / F.col("total_reviews"))


def review_bursts(reviews: DataFrame, times_mean: int = 2) -> DataFrame:
    """Runs of days on which a game gets more than ``times_mean`` times its usual reviews a day.

    The usual number is the mean over the days on which the game has reviews.  Busy days
    that follow each other share the distance between their date and their rank, which
    names the run.
    """
    game = Window.partitionBy("app_id")
    days = _per_period(reviews, F.col("day"))
    busy = (days.withColumns({"_days": F.count(F.lit(1)).over(game), "_total": F.sum("reviews").over(game)})
            .filter(F.col("reviews") * F.col("_days") > times_mean * F.col("_total")))
    run = F.unix_date("period") - F.row_number().over(game.orderBy("period"))
    return (busy.withColumn("_run", run).groupBy("app_id", "_run")
            .agg(F.min("period").alias("first_day"), F.max("period").alias("last_day"),
                 F.sum("reviews").alias("reviews"), F.sum("positive").alias("positive_reviews")).drop("_run"))


def longest_played_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviews of every game with the most hours; of equal hours the smaller review id comes first.

    Copies of a review share a rank, so each task can drop all but its leading rows before
    the shuffle, and copies are removed from what is left.
    """
    order = Window.partitionBy("app_id").orderBy(F.desc("hours"), "review_id")
    timed = reviews.select("app_id", "review_id", "user_id", nan_to_null("hours").alias("hours"), "is_recommended").filter("hours is not null")
    leading = timed.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k).dropDuplicates(["app_id", "review_id"])
    return leading.select("app_id", "rank", "review_id", "user_id", "hours", parse_flag("is_recommended").alias("is_recommended"))


def _poisson(uniform: Column) -> Column:
    """A Poisson number of mean 1 from a uniform one."""
    below = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))
    drawn = F.when(uniform < below[0], 0)
    for k, limit in enumerate(below[1:], 1):
        drawn = drawn.when(uniform < limit, k)
    return drawn.otherwise(len(below))


def rating_playtime_confidence(stg_games: DataFrame, reviews: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """95 % intervals of playtime by rating and of its rank coefficient, by resampling games.

    In each resample a game counts as often as a Poisson number says that is drawn from a
    hash of its id, so reruns draw the same.  All resamples are summed in one pass over one
    row per game and score; what is left has a row per resample and score.
    """
    per_game = marts.mean_hours_per_game(reviews)
    listings = (stg_games.select("app_id", checked_int("positive_ratio", "positive_ratio").alias("score"))
                .groupBy("app_id", "score").agg(F.count(F.lit(1)).alias("n"))
                .join(per_game, "app_id", "left").select("app_id", "score", "n", F.coalesce("avg_hours", F.lit(0.0)).alias("hours")))
    listings = materialize(listings)
    uniform = F.shiftrightunsigned(F.xxhash64("app_id", "resample"), 11) / float(1 << 53)
    drawn = (listings.withColumn("resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
             .withColumn("weight", _poisson(uniform) * F.col("n")).filter("weight > 0"))
    means = materialize(drawn.groupBy("resample", "score").agg((F.sum(F.col("weight") * F.col("hours")) / F.sum("weight")).alias("hours")))

    # The shortcut coefficient of every resample: ranks of its scores and, with ties averaged, of its means.
    each = Window.partitionBy("resample")
    by_score, by_hours = F.rank().over(each.orderBy(F.asc_nulls_last("score"))), F.rank().over(each.orderBy("hours"))
    ties = F.count(F.lit(1)).over(Window.partitionBy("resample", "hours"))
    gap = F.when(F.col("score").isNotNull(), F.pow(by_score - by_hours - (ties - 1) / 2, 2))
    n = F.count(F.lit(1)).cast("double")
    rho = (means.withColumn("gap", gap).groupBy("resample")
           .agg(F.when(n >= 2, 1 - 6 * F.try_divide(F.coalesce(F.sum("gap"), F.lit(0.0)), n * (n * n - 1))).alias("estimate")))

    actual = materialize(marts.hours_by_rating_from_means(stg_games, per_game))
    row = lambda df, statistic, score, value, estimate: df.select(
        F.lit(statistic).alias("statistic"), score.cast("int").alias("positive_ratio"), value.cast("double").alias("value"),
        estimate.cast("double").alias("estimate"))
    none = F.lit(None)
    rows = (row(actual, "avg_hours", F.col("positive_ratio"), F.col("avg_hours"), none)
            .unionByName(row(means, "avg_hours", F.col("score"), none, F.col("hours")))
            .unionByName(row(marts.spearman_hours_rating(actual), "rho", none, F.col("rho"), none))
            .unionByName(row(rho, "rho", none, none, F.col("estimate"))))
    return rows.groupBy("statistic", "positive_ratio").agg(
        F.max("value").alias("value"), F.percentile("estimate", F.lit(0.025)).alias("lower"), F.percentile("estimate", F.lit(0.975)).alias("upper"))


# ---------------------------------------------------------------- jobs

def game_rating_history_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every game's share of positive reviews, month by month."""
    return rating_history(read_reviews(spark, input_dir))


def review_bursts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """When games got far more reviews than usual."""
    return review_bursts(read_reviews(spark, input_dir))


def longest_played_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each game, the ten reviews by those who played it longest."""
    return longest_played_reviews(read_reviews(spark, input_dir))


def rating_playtime_confidence_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How certain playtime by rating and its coefficient are."""
    return rating_playtime_confidence(staging.stage_games(read_games(spark, input_dir)), read_reviews(spark, input_dir))
