"""Reviews joined to their catalogue listings while both are still arriving.

A listing can follow its reviews by any time, so all rows of both sides are kept.  They are kept
as tables, not in the streaming state: each micro-batch stores its rows there, then its reviews
meet all listings so far, and its listings the earlier reviews.  A batch without listings never
reads earlier reviews, and a restart has no state to load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake import schemas as S
from reviewlake.plans import staging
from reviewlake.sinks.tables import DELIVERY, add_delivery, has_delivery, replace_view, start_deliveries
from reviewlake.streaming.reviews import review_stream

REVIEW_DDL = "review_id BIGINT, app_id BIGINT, user_id BIGINT, date TIMESTAMP_NTZ, is_recommended BOOLEAN, hours DOUBLE"
LISTING_DDL = "app_id BIGINT, title STRING, price_final DOUBLE"
LISTED_DDL = f"{REVIEW_DDL}, title STRING, price_final DOUBLE"


def _typed(df: DataFrame, ddl: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(ddl)])


def stream_reviews_with_listings(spark: SparkSession, reviews_dir: str, games_dir: str, checkpoint: str, table: str, *,
                                 available_now: bool = True, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Add a row to ``table`` for every pair of a review and a staged listing of its game, whichever came first.

    ``table`` is a view of ``<table>_pairs``; ``<table>_reviews`` and ``<table>_listings`` hold
    what has arrived.  Each grows by one partition per micro-batch, named by its number, so a
    batch replayed after a stop adds nothing twice.  A table belongs to one checkpoint.
    """
    pairs_table, reviews_table, listings_table = (f"{table}_{part}" for part in ("pairs", "reviews", "listings"))
    if not spark.catalog.tableExists(table):
        for name, ddl in ((reviews_table, REVIEW_DDL), (listings_table, LISTING_DDL), (pairs_table, LISTED_DDL)):
            start_deliveries(spark, name, ddl)
        replace_view(spark, table, f"SELECT {', '.join(T.StructType.fromDDL(LISTED_DDL).names)} FROM {pairs_table}")

    reader = spark.readStream.schema(S.STG_GAMES_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    listings = _typed(staging.stage_games(reader.parquet(games_dir)), LISTING_DDL)
    reviews = _typed(staging.stage_reviews(review_stream(spark, reviews_dir, max_files_per_batch=max_files_per_batch)), REVIEW_DDL)
    arriving = (reviews.select(F.struct("*").alias("review"))
                .unionByName(listings.select(F.struct("*").alias("listing")), allowMissingColumns=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, f"{batch_id:012d}"  # numbers of equal length sort as text
        if has_delivery(session, pairs_table, number):
            return
        new_reviews, new_listings = (add_delivery(batch.filter(F.col(side).isNotNull()).select(f"{side}.*"), name, number)
                                     for side, name in (("review", reviews_table), ("listing", listings_table)))
        stored = lambda name, when: session.table(name).filter(when).drop(DELIVERY)
        meetings = [(new_reviews, stored(listings_table, F.col(DELIVERY) <= number)),
                    (stored(reviews_table, F.col(DELIVERY) < number), new_listings)]
        # Both sides are stored rows, so Spark broadcasts a small catalogue and splits the reviews of a hot game itself.
        pairs = [_typed(some_reviews.join(some_listings, "app_id"), LISTED_DDL)
                 for some_reviews, some_listings in meetings if not (some_listings.isEmpty() or some_reviews.isEmpty())]
        if pairs:
            add_delivery(reduce(DataFrame.unionByName, pairs), pairs_table, number)

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
