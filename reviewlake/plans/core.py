"""Promotion: staging tables to typed ``core`` tables.

* games: seven columns, a real release date and an exact decimal price;
* reviews: hours rounded half to even, date and flag stored as text;
* users: copied unchanged;
* metadata: tag lists with at least one element (a NULL element counts).

The declared core types are enforced when the tables are loaded, so a value
that does not fit (for example a title longer than 255 characters) fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.columns import checked_int, round_half_even_int


def core_games(stg_games: DataFrame) -> DataFrame:
    """Narrow staged games; release text becomes a DATE (bad text fails the job)."""
    release = F.col("date_release")
    parsed = F.to_date(release, "yyyy-MM-dd")
    checked = (F.when(release.isNull(), F.lit(None).cast("date"))
               .when(release.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull(), parsed)
               .otherwise(F.raise_error(F.concat(F.lit("bad release date: "), release)).cast("date")))
    return stg_games.select(
        checked_int("app_id", "app_id").alias("app_id"),
        F.col("title"),
        checked.alias("date_release"),
        F.col("rating"),
        checked_int("positive_ratio", "positive_ratio").alias("positive_ratio"),
        checked_int("user_reviews", "user_reviews").alias("user_reviews"),
        F.col("price_final").cast("decimal(38,15)").alias("price_final"),
    )


def core_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Rounded whole hours; date as ``yyyy-MM-dd HH:mm:ss`` text; flag as 'true'/'false'."""
    return stg_reviews.select(
        "app_id", "helpful", "funny",
        F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"),
        F.col("is_recommended").cast("string").alias("is_recommended"),
        round_half_even_int("hours").alias("hours"),
        "user_id", "review_id",
    )


def core_users(stg_users: DataFrame) -> DataFrame:
    return stg_users.select("user_id", "products", "reviews")


def core_metadata(stg_metadata: DataFrame) -> DataFrame:
    """Games whose first tag list has at least one element."""
    return stg_metadata.filter(F.size("tags") > 0).select("app_id", "tags")
