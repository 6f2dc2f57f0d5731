"""Declared schemas, table names and domain constants of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that the CSV loaders read as missing (the common spreadsheet and
# dataframe spellings of a missing value).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Titles of add-ons and soundtracks: matched anywhere in the title, ignoring case.
EXCLUDED_TITLE_PATTERN = "dlc|soundtrack"

# Price bands: (label, low, high), both bounds inclusive, checked in this order;
# the first band that contains the price wins and a price in no band has no label.
PRICE_BANDS = [
    ("a", 1, 2), ("b", 2, 3), ("c", 3, 4), ("d", 4, 6), ("e", 6, 10),
    ("f", 10, 15), ("g", 15, 20), ("h", 20, 25), ("i", 25, 30), ("j", 30, 35),
    ("k", 35, 40), ("l", 41, 45), ("m", 46, 50), ("n", 51, 55), ("o", 56, 60),
    ("p", 61, 65), ("q", 66, 70), ("r", 71, 75), ("s", 76, 80), ("t", 81, 85),
    ("u", 86, 90), ("v", 91, 95), ("w", 96, 100), ("x", 101, 105),
    ("y", 106, 110), ("z", 111, 300),
]

# Raw input tables, as delivered (one Parquet dataset each).
GAMES = "games"
RECOMMENDATIONS = "recommendations"
USERS = "users"
GAMES_METADATA = "games_metadata"

# Warehouse layers (catalog databases) and the tables of each.
STAGING_DB, CORE_DB, WORK_DB, MART_DB = "stg", "core", "work", "mart"

STG_GAMES = "stg.games"
STG_REVIEWS = "stg.recommendations"
STG_USERS = "stg.users"
STG_METADATA = "stg.metadata"
CORE_GAMES = "core.games"
CORE_REVIEWS = "core.recommendations"
CORE_USERS = "core.users"
CORE_METADATA = "core.metadata"
MART_HOURS_BY_RATING = "mart.average_hours_hypothesis"
MART_PRICE_REVIEWS = "mart.price_review_summary"
MART_TAGS = "mart.tags_summary"
VIEW_AVG_HOURS = "work.avg_hours_per_game"
REVIEW_TOTALS = "work.review_totals"  # per delivery and game, what the marts need of its reviews

STG_GAMES_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_release", T.StringType()),
    T.StructField("win", T.BooleanType()),
    T.StructField("mac", T.BooleanType()),
    T.StructField("linux", T.BooleanType()),
    T.StructField("rating", T.StringType()),
    T.StructField("positive_ratio", T.LongType()),
    T.StructField("user_reviews", T.LongType()),
    T.StructField("price_final", T.DoubleType()),
    T.StructField("price_original", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("steam_deck", T.BooleanType()),
])

STG_REVIEWS_SCHEMA = T.StructType([
    T.StructField("app_id", T.IntegerType()),
    T.StructField("helpful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("is_recommended", T.BooleanType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("review_id", T.IntegerType()),
])

STG_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("products", T.IntegerType()),
    T.StructField("reviews", T.IntegerType()),
])

METADATA_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# Raw review columns as delivered: text where the source carries text.
RAW_REVIEWS_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("helpful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("is_recommended", T.StringType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
])

RAW_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("products", T.IntegerType()),
    T.StructField("reviews", T.IntegerType()),
])

# Column lists of the core tables; the declared types are enforced on insert,
# so a value that does not fit (a title longer than 255 characters) fails the job.
CORE_GAMES_DDL = (
    "app_id INT, title VARCHAR(255), date_release DATE, rating VARCHAR(255), "
    "positive_ratio INT, user_reviews INT, price_final DECIMAL(38,15)"
)
CORE_REVIEWS_DDL = (
    "app_id INT, helpful INT, funny INT, date VARCHAR(255), "
    "is_recommended VARCHAR(255), hours INT, user_id INT, review_id INT"
)
STG_REVIEWS_DDL = (
    "app_id INT, helpful INT, funny INT, date TIMESTAMP_NTZ, is_recommended BOOLEAN, "
    "hours DOUBLE, user_id INT, review_id INT"
)
REVIEW_TOTALS_DDL = (
    "app_id INT, total_reviews BIGINT, positive_reviews BIGINT, timed_reviews BIGINT, "
    "hours DOUBLE, whole_hours BIGINT"
)
CORE_USERS_DDL = "user_id INT, products INT, reviews INT"
CORE_METADATA_DDL = "app_id BIGINT, tags ARRAY<STRING>"

MART_HOURS_BY_RATING_DDL = "positive_ratio INT, avg_hours DOUBLE"
MART_PRICE_REVIEWS_DDL = (
    "price_category VARCHAR(50), game_count BIGINT, total_reviews_count BIGINT, "
    "positive_reviews_count BIGINT"
)
MART_TAGS_DDL = "tag STRING, game_count BIGINT, avg_hours DOUBLE"
MART_DDLS = {
    MART_HOURS_BY_RATING: MART_HOURS_BY_RATING_DDL,
    MART_PRICE_REVIEWS: MART_PRICE_REVIEWS_DDL,
    MART_TAGS: MART_TAGS_DDL,
}
