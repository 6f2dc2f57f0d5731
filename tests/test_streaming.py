"""Streaming jobs survive restarts: rows arrive in several deliveries, each followed by a
restart from the checkpoint, and the final tables equal the batch results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.plans import marts, staging
from reviewlake.streaming import metadata as stream_md
from reviewlake.streaming import reviews as stream_rv

from inputs import GOLDEN_LINES, REVIEWS_DDL, game, GAMES_DDL


def _reviews(spark, n=600):
    return spark.range(0, n).select(
        (F.col("id") % 7 * 10).alias("app_id"), F.lit(0).cast("bigint").alias("helpful"),
        F.lit(0).cast("bigint").alias("funny"),
        F.when(F.col("id") % 11 == 0, F.lit("junk"))
         .otherwise(F.date_format(F.date_add(F.lit("2020-01-01"), (F.col("id") % 40).cast("int")), "yyyy-MM-dd"))
         .alias("date"),
        F.when(F.col("id") % 3 == 0, " True").when(F.col("id") % 3 == 1, "false").otherwise("maybe")
         .alias("is_recommended"),
        (F.col("id") % 13 / 2).alias("hours"), (F.col("id") % 50).alias("user_id"), F.col("id").alias("review_id"))


def _deliver(df, folder, run, parts=3):
    for k in range(parts):
        df.filter(F.col("review_id") % parts == k).repartition(2).write.mode("append").parquet(folder)
        q = run()
        q.awaitTermination()
        assert q.exception() is None


def test_stream_stage_reviews_exactly_once(spark, scratch):
    src, ckpt = str(scratch / f"src-{uuid.uuid4().hex[:6]}"), str(scratch / f"ck-{uuid.uuid4().hex[:6]}")
    table = f"stg.reviews_stream_{uuid.uuid4().hex[:6]}"
    reviews = _reviews(spark)
    _deliver(reviews, src, lambda: stream_rv.stream_stage_reviews(spark, src, ckpt, table=table,
                                                                  max_files_per_batch=1))
    # A restart with nothing new adds nothing.
    stream_rv.stream_stage_reviews(spark, src, ckpt, table=table).awaitTermination()
    got = sorted(map(tuple, spark.table(table).collect()), key=repr)
    assert got == sorted(map(tuple, staging.stage_reviews(reviews).collect()), key=repr)


def test_stream_counts_and_price_summary_match_batch(spark, scratch):
    reviews = _reviews(spark)
    games = spark.createDataFrame([game(a, f"G{a}", 1.0 + a / 10, 50) for a in range(0, 70, 10)]
                                  + [game(10, "G10", 1.5, 50)], GAMES_DDL)
    src = str(scratch / f"src-{uuid.uuid4().hex[:6]}")
    c1, c2 = (str(scratch / f"ck-{uuid.uuid4().hex[:6]}") for _ in range(2))
    counts_table = f"work.counts_{uuid.uuid4().hex[:6]}"
    summary_table = f"mart.summary_{uuid.uuid4().hex[:6]}"

    def run_both():
        stream_rv.stream_review_counts(spark, src, c1, counts_table, max_files_per_batch=1).awaitTermination()
        return stream_rv.stream_price_review_summary(spark, src, games, c2, summary_table, max_files_per_batch=1)

    _deliver(reviews, src, run_both)
    assert sorted(map(tuple, spark.table(counts_table).collect())) == \
        sorted(map(tuple, marts.review_counts(reviews).collect()))
    assert sorted(map(tuple, spark.table(summary_table).collect()), key=str) == \
        sorted(map(tuple, marts.price_review_summary(staging.stage_games(games), reviews).collect()), key=str)


def test_stream_metadata_first_wins_across_deliveries(spark, scratch):
    lines = spark.createDataFrame(GOLDEN_LINES, "line_no bigint, line string")
    src, ckpt = str(scratch / f"msrc-{uuid.uuid4().hex[:6]}"), str(scratch / f"mck-{uuid.uuid4().hex[:6]}")
    table = f"stg.metadata_stream_{uuid.uuid4().hex[:6]}"
    for low, high in ((1, 4), (5, 7), (8, 10)):
        lines.filter(F.col("line_no").between(low, high)).coalesce(1).write.mode("append").parquet(src)
        stream_md.stream_metadata_first_wins(spark, src, ckpt, table=table).awaitTermination()
    got = {r.app_id: r.tags for r in spark.table(table).collect()}
    expected = {r.app_id: r.tags for r in staging.stage_metadata(lines).collect()}
    assert got == expected and got[5] == []


def test_stream_daily_counts_drop_late_rows(spark, scratch):
    rows = [(1, 0, 0, d, "true", 1.0, 1, i) for i, d in enumerate(
        ["2020-01-01", "2020-01-01", "2020-03-01", "2020-03-02", "2020-01-02", "2020-06-01"])]
    df = spark.createDataFrame(rows, REVIEWS_DDL)
    src, ckpt = str(scratch / f"dsrc-{uuid.uuid4().hex[:6]}"), str(scratch / f"dck-{uuid.uuid4().hex[:6]}")
    table = f"work.daily_{uuid.uuid4().hex[:6]}"
    for ids in ((0, 1), (2, 3), (4,), (5,)):
        df.filter(F.col("review_id").isin(*ids)).coalesce(1).write.mode("append").parquet(src)
        stream_rv.stream_daily_reviews(spark, src, ckpt, table, lateness="7 days").awaitTermination()
    got = {str(r.day): r.reviews for r in spark.table(table).collect()}
    # 2020-01-02 arrives after the watermark passed it and is dropped; the open day 2020-06-01 is there.
    assert got == {"2020-01-01": 2, "2020-03-01": 1, "2020-03-02": 1, "2020-06-01": 1}


def test_stream_daily_counts_ignore_session_time_zone(spark, scratch):
    rows = [(1, 0, 0, "2020-01-01 23:30:00", "true", 1.0, 1, 1), (1, 0, 0, "2020-01-02", "true", 1.0, 1, 2),
            (1, 0, 0, "2020-02-01", "true", 1.0, 1, 3)]
    df = spark.createDataFrame(rows, REVIEWS_DDL)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        src, ckpt = str(scratch / f"tz-{uuid.uuid4().hex[:6]}"), str(scratch / f"tzck-{uuid.uuid4().hex[:6]}")
        table = f"work.daily_tz_{uuid.uuid4().hex[:6]}"
        for ids in ((1, 2), (3,)):
            df.filter(F.col("review_id").isin(*ids)).coalesce(1).write.mode("append").parquet(src)
            stream_rv.stream_daily_reviews(spark, src, ckpt, table, lateness="1 day").awaitTermination()
        got = {str(r.day): r.reviews for r in spark.table(table).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {"2020-01-01": 1, "2020-01-02": 1, "2020-02-01": 1}


def test_daily_counts_equal_a_replay_of_the_batches(spark, scratch):
    import datetime as dt
    import random
    import uuid

    from reviewlake.streaming import reviews as stream_rv

    rnd, source = random.Random(5), str(scratch / f"daily-{uuid.uuid4().hex}")
    table, newest, expected = f"work.daily_{uuid.uuid4().hex[:8]}", None, {}
    for delivery in range(3):
        start = dt.date(2022, 1, 1) + dt.timedelta(days=60 * delivery)
        days = [start + dt.timedelta(days=rnd.randint(-70, 59)) for _ in range(300)]
        rows = [(1, 0, 0, d.isoformat(), "true", 1.0, 1, delivery * 1000 + i) for i, d in enumerate(days)]
        spark.createDataFrame(rows, S.RAW_REVIEWS_SCHEMA).repartition(2).write.mode("append").parquet(source)
        stream_rv.stream_daily_reviews(spark, source, source + "-checkpoint", table).awaitTermination()
        for d in days:
            if newest is None or d + dt.timedelta(days=1) > newest - dt.timedelta(days=30):
                expected[d] = expected.get(d, 0) + 1
        newest = max([*days, newest or days[0]])
    assert {r.day: r.reviews for r in spark.table(table).collect()} == expected
