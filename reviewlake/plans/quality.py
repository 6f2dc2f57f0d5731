"""Data-quality jobs: cleaning steps, duplicate and orphan reports, quarantines.

The raw inputs are delivered dirty (repeated rows, orphan references, junk text).
These jobs measure that dirt or route it away from the clean tables.  Every
report aggregates first (with map-side partial aggregation) and joins one row
per key afterwards, so a hot game or a large group of copies never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import schemas as S
from reviewlake.functions import metadata as md
from reviewlake.functions.columns import is_valid_iso_date, parse_flag, parse_review_date
from reviewlake.operators import cleaning
from reviewlake.operators.joins import skew_safe_join
from reviewlake.plans import staging
from reviewlake.session import materialize
from reviewlake.sinks.tables import refresh_split, refresh_table
from reviewlake.sources.inputs import read_games, read_metadata_lines, read_reviews, read_users

QUARANTINE_REVIEWS = "stg.recommendations_quarantine"
PASSED_REVIEWS = "stg.recommendations_passed"
QUARANTINE_METADATA = "stg.metadata_quarantine"
CHECKED_REVIEWS = "stg.recommendations_checked"


# ---------------------------------------------------------------- cleaning steps

def kept_game_ids_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct ids of games passing the title filter."""
    return cleaning.kept_game_ids(read_games(spark, input_dir))


def reviews_of_kept_games_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw reviews of games passing the title filter."""
    return cleaning.reviews_of_kept_games(read_reviews(spark, input_dir), read_games(spark, input_dir))


def drop_incomplete_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews without a missing value."""
    return cleaning.drop_incomplete(read_reviews(spark, input_dir))


def coerce_lenient_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews converted to their declared types without failing."""
    return cleaning.coerce_reviews(read_reviews(spark, input_dir))


def drop_duplicate_rows_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """User profiles with repeated rows removed."""
    return cleaning.drop_duplicate_rows(read_users(spark, input_dir))


def clean_table_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews cleaned: complete, distinct and parseable."""
    return cleaning.clean_reviews(read_reviews(spark, input_dir))


# ---------------------------------------------------------------- reports

def orphan_reviews(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Per review ``app_id`` missing from the catalogue: rows and distinct review ids.

    The missing ids are found from row counts per game, so only the reviews of
    those games are shuffled for the distinct count.
    """
    counts = materialize(reviews.groupBy("app_id").agg(F.count(F.lit(1)).alias("_rows")))
    missing = counts.join(games.select("app_id").distinct(), "app_id", "left_anti")
    ids = reviews.select("app_id", "review_id")
    found = skew_safe_join(ids, missing.select("app_id"), "app_id", "left_semi", key_counts=counts)
    # A review without a game id matches no catalogue row, and no join key either.
    return (found.unionByName(ids.filter(F.col("app_id").isNull()))
            .groupBy("app_id").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count_distinct("review_id").alias("reviews")))


def game_review_reconciliation(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct catalogue statement ``(app_id, user_reviews, positive_ratio)``:
    the stated review count and positive share against the delivered reviews.

    ``observed_reviews`` counts distinct review ids of the game (0 if none) and
    ``observed_positive_ratio`` is the percentage of 'true' among its reviews
    with a known flag, rounded half up to a whole number (NULL if none).
    ``review_gap`` = observed - stated reviews; ``ratio_gap`` likewise.
    """
    flag = parse_flag("is_recommended")
    per_game = (reviews.select("review_id", "app_id", flag.alias("flag"))
                .dropDuplicates(["review_id"])
                .groupBy("app_id")
                .agg(F.count(F.lit(1)).alias("observed_reviews"),
                     F.count_if(F.col("flag")).alias("_positive"),
                     F.count("flag").alias("_known")))
    stated = games.select("app_id", F.col("user_reviews").alias("stated_reviews"),
                          F.col("positive_ratio").alias("stated_positive_ratio")).distinct()
    joined = stated.join(per_game, "app_id", "left")
    observed = F.coalesce(F.col("observed_reviews"), F.lit(0)).cast("bigint")
    ratio = F.round(F.try_divide(F.col("_positive") * 100.0, F.col("_known")), 0).cast("bigint")
    return joined.select(
        "app_id", "stated_reviews", observed.alias("observed_reviews"),
        (observed - F.col("stated_reviews")).alias("review_gap"),
        "stated_positive_ratio", ratio.alias("observed_positive_ratio"),
        (ratio - F.col("stated_positive_ratio")).alias("ratio_gap"))


def games_without_reviews(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue ids that no review refers to (no title filter)."""
    return (games.select("app_id").distinct()
            .join(reviews.select("app_id").distinct(), "app_id", "left_anti"))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their row counts."""
    return (reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def duplicate_games(games: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once: rows and distinct row variants.

    Distinct rows are counted by grouping on every column (NULL equals NULL and
    NaN equals NaN there), then summed per id.
    """
    variants = games.groupBy(*games.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy("app_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
            .filter(F.col("rows") > 1))


def metadata_conflicts(lines: DataFrame) -> DataFrame:
    """Games stated by two or more usable metadata records.

    ``records`` counts them, ``lists`` counts distinct tag lists (order, repeats,
    case and NULL elements matter) and ``kept_line_no`` is the first record's line.
    """
    usable = staging.parse_metadata(lines).filter(F.col("status") == md.OK)
    per_list = usable.groupBy("app_id", "tags").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_no").alias("_first"))
    return (per_list.groupBy("app_id")
            .agg(F.sum("_n").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("lists"),
                 F.min("_first").alias("kept_line_no"))
            .filter(F.col("records") >= 2))


def metadata_coverage(games: DataFrame, staged_metadata: DataFrame) -> DataFrame:
    """One row: catalogue games, those with a metadata record, those with tags, and
    metadata records whose game is not in the catalogue."""
    ids = games.select("app_id").distinct().withColumn("_in_games", F.lit(True))
    staged = staged_metadata.select("app_id", (F.size("tags") > 0).alias("_tagged"),
                                    F.lit(True).alias("_in_meta"))
    both = ids.join(staged, "app_id", "full_outer")
    in_games = F.coalesce(F.col("_in_games"), F.lit(False))
    in_meta = F.coalesce(F.col("_in_meta"), F.lit(False))
    return both.agg(
        F.count_if(in_games).alias("games"),
        F.count_if(in_games & in_meta).alias("with_record"),
        F.count_if(in_games & F.coalesce(F.col("_tagged"), F.lit(False))).alias("with_tags"),
        F.count_if(in_meta & ~in_games).alias("records_without_game"))


def _column_profile(df: DataFrame, table: str, invalid: dict[str, F.Column]) -> DataFrame:
    """Per-column counts of one table, then unpivoted.

    Distinct rows are counted on their own: the column counters then combine to
    one row per task, and no row carries them through the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{field.name}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nans__{field.name}"))
        if field.name in invalid:
            aggs.append(F.count_if(c.isNotNull() & ~invalid[field.name]).alias(f"invalid__{field.name}"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    profile = df.agg(*aggs).unionByName(distinct_rows, allowMissingColumns=True)
    profile = profile.agg(*[F.max(c).alias(c) for c in profile.columns])
    entries = []
    for field in df.schema.fields:
        name = field.name
        nans = F.col(f"nans__{name}") if isinstance(field.dataType, (T.DoubleType, T.FloatType)) \
            else F.lit(None).cast("bigint")
        inv = F.col(f"invalid__{name}") if name in invalid else F.lit(None).cast("bigint")
        entries.append(F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                F.col("rows"), F.col(f"nulls__{name}").alias("nulls"),
                                nans.cast("bigint").alias("nans"), inv.cast("bigint").alias("invalid"),
                                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows")))
    return profile.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def data_quality_report(games: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per table and column: rows, NULLs, NaNs (double columns), unparseable values
    (review date and flag, release date) and the table's repeated rows."""
    review_invalid = {"date": parse_review_date("date").isNotNull(),
                      "is_recommended": parse_flag("is_recommended").isNotNull()}
    game_invalid = {"date_release": is_valid_iso_date("date_release")}
    return (_column_profile(games, S.GAMES, game_invalid)
            .unionByName(_column_profile(reviews, S.RECOMMENDATIONS, review_invalid))
            .unionByName(_column_profile(users, S.USERS, {})))


def classify_reviews(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Raw reviews with ``reason``: the first failed check, or NULL for a clean row.

    Checks in order: ``bad_date``, ``bad_flag``, ``bad_hours`` (NULL or NaN) and
    ``unknown_game`` (no catalogue row).  The catalogue side is one row per id,
    and games holding a large share of the reviews are split over several tasks.
    """
    known = games.select("app_id").distinct().withColumn("_known", F.lit(True))
    joined = skew_safe_join(reviews, known, "app_id", "left")
    reason = (F.when(parse_review_date("date").isNull(), F.lit("bad_date"))
              .when(parse_flag("is_recommended").isNull(), F.lit("bad_flag"))
              .when(F.col("hours").isNull() | F.isnan("hours"), F.lit("bad_hours"))
              .when(F.col("_known").isNull(), F.lit("unknown_game")))
    return joined.withColumn("reason", reason).drop("_known")


def quarantine_bad_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write passing reviews and quarantined reviews (raw values and reason) to two
    tables; every input row lands in exactly one.  Returns the quarantined ids.

    The reviews are classified and written once, split by outcome; the two
    tables are declared over the two halves.
    """
    classified = classify_reviews(read_reviews(spark, input_dir), read_games(spark, input_dir))
    columns = S.RAW_REVIEWS_SCHEMA.fieldNames()
    outcome = F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    stored = refresh_split(classified.select(*columns, "reason"), outcome, {
        "passed": (PASSED_REVIEWS, columns),
        "quarantined": (QUARANTINE_REVIEWS, [*columns, "reason"]),
    }, base=CHECKED_REVIEWS)
    return stored["quarantined"].select("review_id", "app_id", "reason")


def stage_metadata_quarantine_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lenient metadata staging: staged rows to ``stg.metadata``, unusable lines with
    their text and reason to a quarantine table; no line fails the job."""
    staged, quarantined = staging.metadata_with_quarantine(read_metadata_lines(spark, input_dir))
    refresh_table(staged, S.STG_METADATA)
    stored = refresh_table(quarantined, QUARANTINE_METADATA)
    return stored.select("line_no", "reason")


def orphan_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews of games missing from the catalogue, per game."""
    return orphan_reviews(read_reviews(spark, input_dir), read_games(spark, input_dir))


def game_review_reconciliation_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stated review counts and positive ratios of the catalogue against delivered reviews."""
    return game_review_reconciliation(read_games(spark, input_dir), read_reviews(spark, input_dir))


def games_without_reviews_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue games no review refers to."""
    return games_without_reviews(read_games(spark, input_dir), read_reviews(spark, input_dir))


def duplicate_reviews_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reviews delivered more than once."""
    return duplicate_reviews(read_reviews(spark, input_dir))


def duplicate_games_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listings repeated in the catalogue and how many variants they have."""
    return duplicate_games(read_games(spark, input_dir))


def metadata_conflicts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Games with several usable metadata records and how many distinct lists they state."""
    return metadata_conflicts(read_metadata_lines(spark, input_dir))


def metadata_coverage_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Metadata coverage of the catalogue and metadata of unknown games."""
    staged = staging.stage_metadata(read_metadata_lines(spark, input_dir))
    return metadata_coverage(read_games(spark, input_dir), staged)


def data_quality_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-column quality counts of the three tabular inputs."""
    return data_quality_report(read_games(spark, input_dir), read_reviews(spark, input_dir),
                               read_users(spark, input_dir))
