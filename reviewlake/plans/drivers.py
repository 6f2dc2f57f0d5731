"""What goes with a game's playtime: score, price and tags in one regression, each with the others held equal."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.plans import core, marts, staging
from reviewlake.session import materialize
from reviewlake.sources.inputs import read_games, read_metadata_lines, read_reviews

MEASURES = ["constant", "positive_ratio", "price_final"]
RESULT = "term string, tag string, coefficient double"


def playtime_drivers(stg_games: DataFrame, reviews: DataFrame, core_metadata: DataFrame) -> DataFrame:
    """``(term, tag, coefficient)`` of a ridge regression of mean playtime on score, price and every tag.

    Each distinct score and price of a game that has playtime is one observation.  A game
    without a tag list has no tags, and a tag that a list repeats counts once.  Squared
    coefficients other than the constant's are added to the squared errors, so tags
    that always come together share their effect and rare ones stay near zero.  Without
    observations there are no rows.

    Reviews become one row per game first.  The names and coefficients of the tags are held
    by the driver, as those of any linear model are; games never are.  Past 4,096 terms the
    coefficients are found by iteration and agree with the exact ones to about four decimals.
    """
    hours = marts.mean_hours_per_game(reviews).filter("avg_hours is not null")
    listings = stg_games.select("app_id", F.col("positive_ratio").cast("double"), F.col("price_final").cast("double")).dropna().distinct()
    tags = core_metadata.select("app_id", F.array_distinct(F.array_compact("tags")).alias("tags"))
    observed = materialize(listings.join(hours, "app_id").join(tags, "app_id", "left").select(
        F.lit(1.0).alias("constant"), "positive_ratio", "price_final",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), "avg_hours"))
    spark = stg_games.sparkSession
    if observed.isEmpty():
        return spark.createDataFrame([], RESULT)
    names = sorted(r.tag for r in observed.select(F.explode("tags").alias("tag")).distinct().collect())

    # The penalty as data: for each term, an observation of that term alone with a playtime of 0 adds its square.
    alone = [(0.0, 1.0, 0.0, [], 0.0), (0.0, 0.0, 1.0, [], 0.0), *[(0.0, 0.0, 0.0, [tag], 0.0) for tag in names]]
    rows = observed.unionByName(spark.createDataFrame(alone, observed.schema))
    columns = MEASURES
    if names:
        rows = CountVectorizerModel.from_vocabulary(names, inputCol="tags", outputCol="marks").transform(rows)
        columns = [*MEASURES, "marks"]
    rows = VectorAssembler(inputCols=columns, outputCol="terms").transform(rows).select("terms", "avg_hours")
    model = LinearRegression(featuresCol="terms", labelCol="avg_hours", fitIntercept=False, maxIter=1000, tol=1e-12).fit(rows)
    terms = [(name, None) for name in MEASURES] + [("tag", tag) for tag in names]
    return spark.createDataFrame([(*term, float(c)) for term, c in zip(terms, model.coefficients.toArray())], RESULT)


def playtime_drivers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """How score, price and each tag go with playtime when the others are held equal."""
    metadata = core.core_metadata(staging.stage_metadata(read_metadata_lines(spark, input_dir)))
    return playtime_drivers(staging.stage_games(read_games(spark, input_dir)), read_reviews(spark, input_dir), metadata)
