"""Structured Streaming jobs over review files arriving in a folder.

Every job reads new files with a declared schema and records its progress in a
checkpoint folder, so a stopped job resumes where it left off: files already
committed are not read again and no row is lost or repeated.

* ``stream_stage_reviews`` stages rows as the batch loader does and appends them
  through Spark's exactly-once file sink.
* ``stream_review_counts`` keeps per-game running counts in the streaming state
  store and rewrites the counts table after each micro-batch.
* ``stream_price_review_summary`` keeps the same per-game counts and rebuilds the
  price-band summary against the static catalogue after each micro-batch.
* ``stream_daily_reviews`` counts reviews per review day with a watermark, so
  rows dated too far behind the newest day of earlier batches are dropped; the
  table holds open days too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake import schemas as S
from reviewlake.functions.columns import is_positive, parse_review_date
from reviewlake.plans import marts, staging
from reviewlake.sinks.tables import ensure_table, refresh_table, remove_old_versions

DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("reviews", T.LongType())])


def review_stream(spark: SparkSession, source_dir: str, *, max_files_per_batch: int | None = None) -> DataFrame:
    """Raw review rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(S.RAW_REVIEWS_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_stage_reviews(spark: SparkSession, source_dir: str, checkpoint: str, *,
                         table: str = S.STG_REVIEWS, available_now: bool = True,
                         max_files_per_batch: int | None = None) -> StreamingQuery:
    """Stage arriving reviews and append them to ``table`` exactly once.

    An unfit integer fails the query.  The file sink logs committed files under
    the table folder, so a batch replayed after a failure is not written twice.
    """
    staged = staging.stage_reviews(review_stream(spark, source_dir, max_files_per_batch=max_files_per_batch))
    ensure_table(spark, table, S.STG_REVIEWS_SCHEMA)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)


def _running_counts(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(is_positive("is_recommended")).alias("positive_reviews"))


def stream_review_counts(spark: SparkSession, source_dir: str, checkpoint: str, table: str, *,
                         available_now: bool = True, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Per-game running counts; the counts table is rewritten after each batch.

    The counts live in the checkpointed state store, so a restart continues
    from the last committed batch; rewriting the full result is idempotent.
    """
    counts = _running_counts(review_stream(spark, source_dir, max_files_per_batch=max_files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        refresh_table(batch, table)
        remove_old_versions(spark, table)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _run(writer, available_now)


def stream_price_review_summary(spark: SparkSession, source_dir: str, games: DataFrame,
                                checkpoint: str, table: str = S.MART_PRICE_REVIEWS, *,
                                available_now: bool = True,
                                max_files_per_batch: int | None = None) -> StreamingQuery:
    """Price-band summary kept current as reviews arrive, against a static catalogue.

    Per-game counts are the streaming state; after each batch the summary is
    recomputed from them and the staged catalogue and the table is replaced.
    """
    counts = _running_counts(review_stream(spark, source_dir, max_files_per_batch=max_files_per_batch))
    staged_games = staging.stage_games(games)

    def write(batch: DataFrame, batch_id: int) -> None:
        refresh_table(marts.price_review_summary_from_counts(staged_games, batch), table)
        remove_old_versions(spark, table)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _run(writer, available_now)


def stream_daily_reviews(spark: SparkSession, source_dir: str, checkpoint: str, table: str, *,
                         lateness: str = "30 days", available_now: bool = True,
                         max_files_per_batch: int | None = None) -> StreamingQuery:
    """Reviews per review day, without rows dated more than ``lateness`` behind the newest date of earlier batches.

    A date later than tomorrow cannot be a review's; such rows are left out, as one of
    them would move the watermark past all good rows.  After each batch the days it changed replace their rows in ``table``, so open
    days are there as well and a replayed batch changes nothing.
    """
    reviews = review_stream(spark, source_dir, max_files_per_batch=max_files_per_batch)
    # Event time is the review day as an instant at its UTC midnight, so day
    # windows and the day written out do not depend on the session time zone.
    day_number = F.unix_date(F.to_date(parse_review_date("date")))
    dated = (reviews.filter(day_number <= F.unix_date(F.current_date()) + 1)
             .select(F.timestamp_seconds(day_number * 86400).alias("event_time"))
             .withWatermark("event_time", lateness))
    window_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    daily = (dated.groupBy(F.window("event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("reviews"))
             .select(window_day.alias("day"), "reviews"))
    ensure_table(spark, table, DAILY_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice below
        batch.sparkSession.catalog.refreshTable(table)
        others = batch.sparkSession.table(table).join(batch.select("day"), "day", "left_anti")
        refresh_table(others.unionByName(batch), table)
        remove_old_versions(spark, table)
        batch.unpersist()

    writer = (daily.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return _run(writer, available_now)
