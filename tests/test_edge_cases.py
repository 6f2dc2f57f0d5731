"""Edge cases of the column functions, loaders and marts, on rows built by each test.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.functions.columns import keeps_title, parse_flag, parse_review_date, price_band, round_half_even_int
from reviewlake.plans import core, jobs, marts, staging
from reviewlake.sinks.tables import load_typed

from helpers import assert_same_rows
from inputs import game, write_inputs


def values(spark, col_expr, data, ddl="v double"):
    df = spark.createDataFrame([(x,) for x in data], ddl)
    return [r[0] for r in df.select(col_expr).collect()]


def test_band_edges_and_gaps(spark):
    assert values(spark, price_band("v"), [1.0, 2.0, 2.01, 40.0, 41.0, 111.0, 300.0]) == list("aabklzz")
    gaps = [0.0, 0.99, 40.5, 45.99, 110.5, 300.01, None, float("nan")]
    assert values(spark, price_band("v"), gaps) == [None] * len(gaps)


def test_rounding_half_to_even(spark):
    assert values(spark, round_half_even_int("v"), [0.5, 1.5, 2.5, 2.6, 3.5, None]) == [0, 2, 2, 3, 4, None]


def test_title_filter(spark):
    titles = ["Sandlcraft", "SOUNDTRACKS", "Sound Track", None, "Plain", "ost-like dLc"]
    assert values(spark, keeps_title("v"), titles, "v string") == [False, False, True, True, True, False]


def test_review_dates(spark):
    raw = [" 2020-05-01", "2020-05-01 13:04:09", "2021-02-30", "0000-00-00", "31/12/2020",
           "2020-13-01", "", "2020-5-1", "2020-05-01T10:00:00", None, "not-a-date"]
    got = [None if v is None else v.isoformat(sep=" ") for v in values(spark, parse_review_date("v"), raw, "v string")]
    assert got == ["2020-05-01 00:00:00", "2020-05-01 13:04:09"] + [None] * 9


def test_flags(spark):
    raw = ["true", "TRUE", " true", "false ", "False", "maybe", "1", "", None, "t", "yes"]
    assert values(spark, parse_flag("v"), raw, "v string") == [True, True, True, False, False] + [None] * 6


def test_duplicate_game_counts_k_squared(spark, scratch):
    folder = write_inputs(spark, scratch, games=[game(1, "A", 1.5, 50), game(1, "A", 1.5, 50)],
                          reviews=[(1, 0, 0, "2022-01-01", "true", 1.0, 1, i) for i in range(3)])
    rows = jobs.price_review_summary_job(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("a", 1, 12, 12)]


def test_null_tag_survives(spark, scratch):
    folder = write_inputs(spark, scratch, lines=[(1, '{"app_id": 1, "tags": [null]}')],
                          reviews=[(1, 0, 0, "2022-01-01", "true", 2.0, 1, 1)])
    staged = jobs.core_metadata_job(spark, folder).collect()
    assert [(r.app_id, r.tags) for r in staged] == [(1, [None])]
    summary = [tuple(r) for r in jobs.tag_summary_job(spark, folder).collect()]
    assert summary == [(None, 1, 2.0)]


def test_first_record_wins_even_if_empty(spark, scratch):
    lines = [(1, '{"app_id": 5, "tags": []}'), (2, '{"tags": ["x"], "app_id": 5}'),
             (3, '{"app_id": " +7 ", "tags": ["a"]}'), (4, '{"app_id": true, "tags": ["b"]}'),
             (5, '{"app_id": -3.9, "tags": ["c"]}'), (6, '{"app_id": "1230.0", "tags": ["d"]}')]
    folder = write_inputs(spark, scratch, lines=lines)
    staged = {r.app_id: r.tags for r in jobs.stage_metadata_job(spark, folder).collect()}
    assert staged == {5: [], 7: ["a"], 1: ["b"], -3: ["c"]}
    assert jobs.core_metadata_job(spark, folder).count() == 3


@pytest.mark.parametrize("line", ['{"app_id": null, "tags": []}', "", "{bad",
                                  '{"app_id": [1], "tags": []}', '{"app_id": {"a": 1}, "tags": []}', "[1, 2]"])
def test_fatal_metadata_line_fails_the_job(spark, scratch, line):
    folder = write_inputs(spark, scratch, lines=[(1, '{"app_id": 1, "tags": ["a"]}'), (2, line)])
    with pytest.raises(Exception):
        jobs.stage_metadata_job(spark, folder).collect()


def test_metadata_quarantine_reasons(spark, scratch):
    lines = [(1, '{"app_id": 1, "tags": ["a"]}'), (2, ""), (3, '{"tags": []}'),
             (4, '{"app_id": "n/a", "tags": []}'), (5, '{"app_id": 1, "tags": ["b"]}'),
             (6, '{"app_id": null, "tags": []}'), (7, '{"app_id": 2, "tags": "x"}')]
    staged, quarantined = staging.metadata_with_quarantine(
        spark.createDataFrame(lines, "line_no bigint, line string"))
    assert {r.line_no: r.reason for r in quarantined.collect()} == {
        2: "malformed", 3: "missing_key", 4: "bad_id", 5: "repeated_id", 6: "malformed"}
    assert sorted((r.app_id, tuple(r.tags)) for r in staged.collect()) == [(1, ("a",)), (2, ())]


def test_strict_users_fail_on_null(spark, scratch):
    folder = write_inputs(spark, scratch, users=[(1, 2, 3), (2, None, 1)])
    with pytest.raises(Exception):
        jobs.stage_users_job(spark, folder).collect()


def test_strict_reviews_fail_on_overflow(spark, scratch):
    folder = write_inputs(spark, scratch, reviews=[(1, 0, 0, "2022-01-01", "true", 1.0, 1, 2 ** 40)])
    with pytest.raises(Exception):
        jobs.stage_reviews_job(spark, folder).collect()


def test_strict_games_fail_on_bad_release_date(spark, scratch):
    folder = write_inputs(spark, scratch, games=[game(1, "A", 1.0, 50, date="2020/01/01")])
    with pytest.raises(Exception):
        jobs.stage_games_strict_job(spark, folder).collect()


def test_long_title_fails_promotion(spark):
    games = spark.createDataFrame([game(1, "x" * 256, 1.0, 50)], "app_id bigint, title string, "
                                  "date_release string, win boolean, mac boolean, linux boolean, rating string, "
                                  "positive_ratio bigint, user_reviews bigint, price_final double, "
                                  "price_original double, discount double, steam_deck boolean")
    with pytest.raises(Exception):
        load_typed(core.core_games(staging.stage_games(games)), S.CORE_GAMES, S.CORE_GAMES_DDL)
    ok = spark.createDataFrame([game(1, "x" * 255, 1.0, 50)], games.schema)
    assert load_typed(core.core_games(staging.stage_games(ok)), S.CORE_GAMES, S.CORE_GAMES_DDL).count() == 1


def test_null_tokens_in_staged_games(spark, scratch):
    folder = write_inputs(spark, scratch, games=[game(1, "NA", float("nan"), 50, rating="None"),
                                                  game(2, "", 1.0, 50, date="null")])
    rows = {r.app_id: r for r in jobs.stage_games_job(spark, folder).collect()}
    assert rows[1].title is None and rows[1].price_final is None and rows[1].rating is None
    assert rows[2].title is None and rows[2].date_release is None


def test_mart_counts_are_bigint(spark, scratch):
    folder = write_inputs(spark, scratch, games=[game(1, "A", 1.5, 50)],
                          reviews=[(1, 0, 0, "2022-01-01", "true", 1.0, 1, 1)],
                          lines=[(1, '{"app_id": 1, "tags": ["a"]}')])
    m2 = jobs.price_review_summary_job(spark, folder)
    assert [f.dataType.simpleString() for f in m2.schema.fields[1:]] == ["bigint"] * 3
    m3 = jobs.tag_summary_job(spark, folder)
    assert m3.schema["game_count"].dataType.simpleString() == "bigint"


def test_marts_written_before_playtime_mart(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS mart.price_review_summary")
    folder = write_inputs(spark, scratch, games=[game(1, "A", 1.5, 50)],
                          reviews=[(1, 0, 0, "2022-01-01", "true", 1.0, 1, 1)])
    assert jobs.price_review_summary_job(spark, folder).count() == 1


def test_results_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000).select(
        (F.col("id") % 37 * 10).alias("app_id"), (F.col("id") % 7).cast("double").alias("hours"),
        F.when(F.col("id") % 3 == 0, "true").otherwise("False ").alias("is_recommended"))
    one = sorted(tuple(r) for r in marts.review_counts(base.coalesce(1)).collect())
    many = sorted(tuple(r) for r in marts.review_counts(base.repartition(13)).collect())
    assert one == many


def test_quality_report_matches_brute_force(spark):
    import math

    import duckdb

    from reviewlake.plans import quality

    d = data_dir_for("odd")
    got = {(r.table_name, r.column_name): tuple(r)[2:]
           for r in quality.data_quality_report_job(spark, d).collect()}
    expected = {}
    invalid_checks = {
        ("recommendations", "date"): lambda v: _review_date_ok(v),
        ("recommendations", "is_recommended"): lambda v: v.strip(" \t\n\r").lower() in ("true", "false"),
        ("games", "date_release"): lambda v: _iso_date_ok(v),
    }
    for table in ("games", "recommendations", "users"):
        rel = duckdb.sql(f"SELECT * FROM '{d}/{table}.parquet'")
        cols, types = rel.columns, [str(t) for t in rel.types]
        rows = rel.fetchall()
        distinct = {tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}
        for i, (c, t) in enumerate(zip(cols, types)):
            vals = [r[i] for r in rows]
            nans = sum(isinstance(v, float) and math.isnan(v) for v in vals) if t == "DOUBLE" else None
            check = invalid_checks.get((table, c))
            invalid = sum(v is not None and not check(v) for v in vals) if check else None
            expected[(table, c)] = (len(rows), sum(v is None for v in vals), nans, invalid,
                                    len(rows) - len(distinct))
    assert got == expected


def data_dir_for(folder):
    from helpers import data_dir
    return str(data_dir() / folder)


def _iso_date_ok(v):
    import datetime
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        datetime.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _review_date_ok(v):
    import datetime
    import re
    s = v.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
        return False
    try:
        datetime.datetime.fromisoformat(s)
        return True
    except ValueError:
        return False


def test_strict_casts_fail_without_ansi_mode(spark, scratch):
    folder = write_inputs(spark, scratch, users=[(1, 2, 3), (2 ** 33, 1, 1)])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            jobs.stage_users_job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_skew_safe_join_matches_plain_join(spark):
    from reviewlake.operators.joins import hot_keys, skew_safe_join

    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"), F.when(F.col("id") % 5 == 0, None).otherwise(F.lit("x")).alias("s"))
    small = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    hot, target = hot_keys(big, ["k"], target_rows=375)
    assert [row[0] for row in hot] == [7] and target == 375
    assert hot_keys(big, ["k"])[0] == []
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(small, "k", how).collect()), key=repr)
        spread = sorted(map(tuple, skew_safe_join(big, small, "k", how).collect()), key=repr)
        assert spread == plain, how
        tiny = sorted(map(tuple, skew_safe_join(big, small, "k", how, target_rows=10).collect()), key=repr)
        assert tiny == plain, how


def test_quarantine_puts_every_row_in_one_table(spark, scratch):
    from reviewlake.plans import quality

    rows = [(1, 0, 0, "2022-01-01", "true", 1.0, 1, 1), (1, 0, 0, "bad", "true", 1.0, 1, 2),
            (1, 0, 0, "2022-01-01", "maybe", 1.0, 1, 3), (1, 0, 0, "2022-01-01", "false", None, 1, 4),
            (2, 0, 0, "2022-01-01", "false", 2.0, 1, 5), (1, 0, 0, "2022-01-01", "true", 1.0, 1, 1)]
    folder = write_inputs(spark, scratch, games=[game(1, "A", 1.0, 50)], reviews=rows)
    got = sorted(tuple(r) for r in quality.quarantine_bad_reviews_job(spark, folder).collect())
    assert got == [(2, 1, "bad_date"), (3, 1, "bad_flag"), (4, 1, "bad_hours"), (5, 2, "unknown_game")]
    passed = spark.table(quality.PASSED_REVIEWS)
    assert "reason" not in passed.columns
    assert sorted(r.review_id for r in passed.collect()) == [1, 1]
    quarantined = spark.table(quality.QUARANTINE_REVIEWS)
    assert quarantined.count() + passed.count() == len(rows)


def test_jobs_give_the_same_rows_when_hot_keys_are_split(spark, monkeypatch):
    from reviewlake.operators import joins
    from reviewlake.operators.cleaning import kept_game_ids, reviews_of_kept_games
    from reviewlake.plans.quality import classify_reviews
    from reviewlake.sources.inputs import read_games, read_reviews

    d = data_dir_for("sf0.01")
    games, reviews = read_games(spark, d), read_reviews(spark, d)
    plain_semi = reviews.join(kept_game_ids(games), "app_id", "left_semi").collect()
    plain_classified = classify_reviews(reviews, games).collect()
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert joins.hot_keys(reviews, ["app_id"])[0]
        assert_same_rows(reviews_of_kept_games(reviews, games).collect(), plain_semi)
        assert_same_rows(classify_reviews(reviews, games).collect(), plain_classified)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_failed_typed_load_keeps_the_last_rows(spark, scratch):
    from reviewlake.plans import core as core_plans

    good = spark.createDataFrame([(1, 2, 3), (4, 5, 6)], "user_id bigint, products int, reviews int")
    load_typed(core_plans.core_users(staging.stage_users(good)), "work.users_load_check", S.CORE_USERS_DDL)
    bad = spark.createDataFrame([(7, 8, 9), (10, None, 1)], "user_id bigint, products int, reviews int")
    with pytest.raises(Exception):
        load_typed(core_plans.core_users(staging.stage_users(bad)), "work.users_load_check", S.CORE_USERS_DDL)
    left = [tuple(r) for r in spark.table("work.users_load_check").collect()]
    assert sorted(left) == [(1, 2, 3), (4, 5, 6)]


def test_failed_staging_keeps_the_last_table(spark, scratch):
    good = write_inputs(spark, scratch, users=[(1, 2, 3)])
    jobs.stage_users_job(spark, good).collect()
    bad = write_inputs(spark, scratch, users=[(1, 2, 3), (2, None, 1)])
    with pytest.raises(Exception):
        jobs.stage_users_job(spark, bad)
    assert [tuple(r) for r in spark.table(S.STG_USERS).collect()] == [(1, 2, 3)]
    assert [tuple(r) for r in jobs.stage_users_job(spark, good).collect()] == [(1, 2, 3)]


def test_jobs_that_share_a_table_run_at_the_same_time(spark, scratch):
    folders = {n: write_inputs(spark, scratch, games=[game(i, "Alpha", 2.0, 90) for i in range(n)], users=[(n, 1, 1)])
               for n in range(1, 5)}
    tasks = [lambda n=n, job=job: (n, job(spark, folders[n]).count())
             for n in folders for job in (jobs.stage_games_job, jobs.stage_games_strict_job)]
    assert all(n == rows for n, rows in jobs.run_concurrently(tasks))
    assert spark.table(S.STG_GAMES).count() in folders


def test_rows_with_null_keys_spread_over_partitions(spark, monkeypatch):
    from reviewlake.operators import joins

    big = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, null, id % 500) as k")
    small = spark.range(400).selectExpr("id as k", "id * 2 as v")
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = joins.skew_safe_join(big, small, "k", "left")
        sizes = [r[0] for r in out.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert max(sizes) < 2 * 40_000 / 8
        assert_same_rows(out.select("id", "k", "v").collect(), big.join(small, "k", "left").select("id", "k", "v").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_orphan_reviews_with_repeats_and_without_a_game_id(spark, monkeypatch):
    from reviewlake.operators import joins
    from reviewlake.plans import quality

    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 2)
    reviews = spark.createDataFrame([(1, 10), (2, 11), (2, 11), (2, 12), (2, None), (None, 13), (None, 13)],
                                    "app_id bigint, review_id bigint")
    games = spark.createDataFrame([(1,), (1,), (None,)], "app_id bigint")
    got = {tuple(r) for r in quality.orphan_reviews(reviews, games).collect()}
    assert got == {(2, 4, 2), (None, 2, 1)}
