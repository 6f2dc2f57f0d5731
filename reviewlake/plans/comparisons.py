"""Comparing two states of the warehouse, or two parts of it: what a refresh changed, what cleaning changes, shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.functions.columns import price_band
from reviewlake.plans import core, marts, staging
from reviewlake.session import materialize
from reviewlake.sinks.tables import previous_version, refresh_table
from reviewlake.sources.inputs import read_games, read_metadata_lines, read_reviews

SKETCH_SIZE = 15  # log2 of the ids a sketch keeps; the error is then 0.6 % of both bands' reviewers together


def changed_keys(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` for every key that was added, removed or changed between two tables.

    A key may have several rows.  It has changed in the columns whose set of distinct values
    differs, NULL being a value.  Values are compared one by one, each as a group of its
    own, so a key with very many rows is spread over all tasks.
    """
    columns = [c for c in older.columns if c != key]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)]))
    side = lambda df, is_new: df.select(key, F.lit(is_new).alias("is_new"), values.alias("v")).select(key, "is_new", "v.column", "v.value")
    found = side(older, False).unionByName(side(newer, True)).groupBy(key, "column", "value").agg(
        F.bool_or(~F.col("is_new")).alias("was"), F.bool_or("is_new").alias("is"))
    differing = F.collect_set(F.when(F.col("was") != F.col("is"), F.col("column")))  # at most every column
    keys = found.groupBy(key).agg(F.bool_or("was").alias("was"), F.bool_or("is").alias("is"), F.array_sort(differing).alias("differing"))
    names = F.transform("differing", lambda i: F.get(F.array(*map(F.lit, columns)), i))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(F.size("differing") > 0, "changed")
    return keys.select(key, change.alias("change"), F.when(change == "changed", names).alias("changed_columns")).filter("change is not null")


def refresh_catalogue(spark: SparkSession, games: DataFrame) -> DataFrame:
    """Replace ``stg.games`` by the rows of ``games`` and return what differs from the version before."""
    newer = refresh_table(games, S.STG_GAMES)
    older = previous_version(spark, S.STG_GAMES)
    return changed_keys(newer.limit(0) if older is None else older, newer, "app_id")


def cleaning_impact(games: DataFrame, reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Every figure of the three marts in default mode beside the same figure from cleaned reviews.

    The reviews are read once for each mode and reduced to one row of totals per game.
    """
    stg_games = staging.stage_games(games)
    metadata = materialize(core.core_metadata(staging.stage_metadata(lines)))
    figures = []
    for mode, staged in (("default", staging.stage_reviews(reviews)), ("clean", staging.stage_reviews_clean(reviews, games))):
        built = marts.marts_from_totals(stg_games, core.core_games(stg_games), metadata, materialize(marts.review_totals(staged)))
        for name, df in built.items():
            label, *measures = df.columns
            named = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
            figures.append(df.select(F.lit(name).alias("mart"), F.col(label).cast("string").alias("label"), named.alias("v"))
                           .select("mart", "label", "v.measure", *[(F.col("v.value") if m == mode else F.lit(None).cast("double")).alias(f"{m}_value")
                                                                   for m in ("default", "clean")]))
    rows = figures[0]
    for df in figures[1:]:
        rows = rows.unionByName(df)
    return rows.groupBy("mart", "label", "measure").agg(F.max("default_value").alias("default_value"), F.max("clean_value").alias("clean_value"))


def shared_reviewers(stg_games: DataFrame, reviews: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated reviewers of every two price bands, and of both at once.

    Reviewers are sketched per game, and the sketches of a band's games are merged, so reviews
    are neither joined nor shuffled.  There are at most 27 bands, which are paired in one row.
    """
    bands = stg_games.select("app_id", price_band("price_final").alias("band")).distinct()
    per_game = reviews.groupBy("app_id").agg(F.theta_sketch_agg("user_id", size).alias("sketch"))
    sketches = bands.join(per_game, "app_id").groupBy("band").agg(F.theta_union_agg("sketch", size).alias("sketch"))
    listed = sketches.agg(F.array_sort(F.collect_list(F.struct(F.col("band").isNull().alias("last"), "band", "sketch"))).alias("bands"))
    pairs = (listed.select("bands", F.posexplode("bands").alias("place", "a"))
             .select("a", F.explode(F.slice("bands", F.col("place") + 2, F.size("bands"))).alias("b")))
    return pairs.select(
        F.col("a.band").alias("category_a"), F.col("b.band").alias("category_b"),
        F.theta_sketch_estimate("a.sketch").alias("reviewers_a"), F.theta_sketch_estimate("b.sketch").alias("reviewers_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch")).alias("shared_reviewers"))


# ---------------------------------------------------------------- jobs

def cleaning_impact_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How far cleaning the reviews changes the marts."""
    return cleaning_impact(read_games(spark, input_dir), read_reviews(spark, input_dir), read_metadata_lines(spark, input_dir))


def shared_reviewers_by_price_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many reviewers each two price bands share."""
    return shared_reviewers(staging.stage_games(read_games(spark, input_dir)), read_reviews(spark, input_dir))
