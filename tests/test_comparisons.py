"""What changed between versions, with cleaning, between price bands; intervals by resampling; erased users; joined streams.

All rows here are made up for the tests, and results are compared with plain Python.
"""

from __future__ import annotations

import itertools
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.plans import comparisons, erasure, jobs, marts, staging, trends
from reviewlake.streaming.listings import stream_reviews_with_listings

from helpers import assert_same_rows, data_dir
from inputs import GAMES_DDL, GOLDEN_GAMES, GOLDEN_LINES, GOLDEN_REVIEWS, GOLDEN_USERS, REVIEWS_DDL, game, write_inputs


def test_changed_keys_equal_a_comparison_of_value_sets(spark):
    rnd = random.Random(1)
    rows = lambda: [(rnd.randint(0, 60), rnd.choice(["x", "X", "", None]), rnd.choice([0.5, None, 1.0])) for _ in range(90)]
    older, newer = rows(), rows()
    newer += [r for r in older if r[0] % 2] * 2
    newer = [r for r in newer if not r[0] % 2 or r in older]
    sets = lambda table: {k: [{r[i] for r in table if r[0] == k} for i in (1, 2)] for k in {r[0] for r in table}}
    was, now = sets(older), sets(newer)
    expected = {(k, "added", None) for k in now.keys() - was.keys()} | {(k, "removed", None) for k in was.keys() - now.keys()}
    for k in was.keys() & now.keys():
        if differing := tuple(name for name, a, b in zip(("word", "price"), was[k], now[k]) if a != b):
            expected.add((k, "changed", differing))
    frame = lambda table: spark.createDataFrame(table, "app_id bigint, word string, price double")
    got = comparisons.changed_keys(frame(older), frame(newer), "app_id").collect()
    assert {(r.app_id, r.change, r.changed_columns and tuple(r.changed_columns)) for r in got} == expected and len(got) == len(expected)
    assert comparisons.changed_keys(frame(older), frame(older).repartition(5).union(frame(older)), "app_id").count() == 0


def test_a_refreshed_catalogue_is_compared_with_the_version_it_replaced(spark):
    games = [game(1, "A", 2.0, 90), game(2, "B", None, 80), game(3, "C", 5.0, 70)]
    frame = lambda rows: staging.stage_games(spark.createDataFrame(rows, GAMES_DDL))
    comparisons.refresh_catalogue(spark, frame(games[:2]))
    got = comparisons.refresh_catalogue(spark, frame([games[0], game(2, "B", 1.0, 80), games[2]]))
    assert {(r.app_id, r.change, str(r.changed_columns)) for r in got.collect()} == {
        (2, "changed", "['price_final', 'price_original']"), (3, "added", "None")}


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_inputs(spark, scratch, games=GOLDEN_GAMES, reviews=GOLDEN_REVIEWS, users=GOLDEN_USERS, lines=GOLDEN_LINES)


def _marts(spark, input_dir, clean):
    staged = jobs.stage_all(spark, jobs.read_inputs(spark, input_dir), clean=clean)
    rows = marts.mart_rows(jobs.build_marts(spark, staged, jobs.promote_staged(spark, staged))).collect()
    measures = {S.MART_HOURS_BY_RATING: ["avg_hours"], S.MART_TAGS: ["game_count", "avg_hours"],
                S.MART_PRICE_REVIEWS: ["game_count", "total_reviews_count", "positive_reviews_count"]}
    return {(r.mart, r.label, m): r[m] for r in rows for m in measures[r.mart]}


@pytest.mark.parametrize("folder", ["golden", "odd"])
def test_cleaning_impact_holds_the_figures_of_both_refreshes(spark, golden, folder):
    input_dir = golden if folder == "golden" else str(data_dir() / folder)
    default, clean = _marts(spark, input_dir, False), _marts(spark, input_dir, True)
    number = lambda v: None if v is None else float(v)
    assert_same_rows([tuple(r) for r in comparisons.cleaning_impact_job(spark, input_dir).collect()],
                     [(*k, number(default.get(k)), number(clean.get(k))) for k in default.keys() | clean.keys()])


def test_shared_reviewers_are_near_the_exact_counts(spark):
    input_dir = str(data_dir() / "sf0.01")
    inputs = jobs.read_inputs(spark, input_dir)
    bands = defaultdict(set)
    for r in marts.game_price_bands(staging.stage_games(inputs.games)).distinct().join(
            inputs.reviews.select("app_id", "user_id").distinct(), "app_id").collect():
        bands[r.price_category].add(r.user_id)
    got = {(r.category_a, r.category_b): r[2:] for r in comparisons.shared_reviewers_by_price_job(spark, input_dir).collect()}
    pairs = list(itertools.combinations(sorted(bands, key=lambda b: (b is None, b or "")), 2))
    assert got.keys() == set(pairs)
    for a, b in pairs:
        exact = len(bands[a]), len(bands[b]), len(bands[a] & bands[b])
        assert max(abs(x - y) for x, y in zip(got[a, b], exact)) <= 0.05 * len(bands[a] | bands[b])


def _average_ranks(values):
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


def test_intervals_hold_their_share_of_independent_resamples(spark):
    rnd, draws = random.Random(2), np.random.default_rng(3)
    games = [(i, rnd.choice([60, 70, 80, 90, None]), rnd.choice([0.0, 5.0, 10.0, 20.0, 35.0])) for i in range(80)] + [(90, 50, 7.0)]
    listings = spark.createDataFrame([(i, s) for i, s, _ in games] + [(3, games[3][1])], "app_id bigint, positive_ratio bigint")
    reviews = spark.createDataFrame([(i, h) for i, _, h in games if h], "app_id bigint, hours double")
    got = {(r.statistic, r.positive_ratio): (r.value, r.lower, r.upper) for r in trends.rating_playtime_confidence(listings, reviews).collect()}
    copies = np.array([2 if i == 3 else 1 for i, *_ in games])
    hours, scores = np.array([h for *_, h in games]), [s for _, s, _ in games]
    found = defaultdict(list)
    for weights in draws.poisson(1, (4000, len(games))) * copies:
        means = {s: np.average(hours[mask], weights=weights[mask]) for s in set(scores)
                 if weights[mask := np.array([x == s for x in scores])].sum()}
        for s, mean in means.items():
            found["avg_hours", s].append(mean)
        x, y = zip(*[(np.inf if s is None else s, round(m, 9)) for s, m in means.items()])
        gaps = (_average_ranks(np.array(x)) - _average_ranks(np.array(y)))[np.isfinite(x)]
        if len(x) > 1:
            found["rho", None].append(1 - 6 * (gaps ** 2).sum() / (len(x) * (len(x) ** 2 - 1)))
    assert got.keys() == found.keys()
    for key, values in found.items():
        value, lower, upper = got[key]
        values = np.array(values)
        assert (values < lower - 1e-9).mean() <= 0.05 and (values <= lower + 1e-9).mean() >= 0.01, key
        assert (values > upper + 1e-9).mean() <= 0.05 and (values >= upper - 1e-9).mean() >= 0.01, key
    assert got["avg_hours", 50] == (7.0, 7.0, 7.0)
    again = trends.rating_playtime_confidence(listings.repartition(5), reviews.repartition(3)).collect()
    assert_same_rows([tuple(r) for r in again], [(*k, *v) for k, v in got.items()])


def test_erased_users_leave_every_table_and_version(spark, scratch, golden):
    jobs.run_full_refresh(spark, golden)
    requests = spark.createDataFrame([(100,), (100,), (5555,), (None,)], "user_id bigint")
    for _ in range(2):  # a request handed in again changes nothing
        built = erasure.erase_users(spark, requests)
        assert {r.positive_ratio: r.avg_hours for r in built[S.MART_HOURS_BY_RATING].collect()} == {40: 0, 60: 1.5, 70: 0, 80: 6, 90: 1.75}
        assert {r.price_category: r.total_reviews_count for r in built[S.MART_PRICE_REVIEWS].collect()} == {"a": 1, "b": 2, None: 1}
    for name, count in ((S.STG_USERS, 3), (S.CORE_USERS, 3), (S.STG_REVIEWS, 5), (S.CORE_REVIEWS, 5)):
        assert spark.table(name).count() == count
        database, _, table = name.partition(".")
        held = [spark.read.parquet(str(folder)).filter("user_id = 100").count()
                for folder in (scratch / "warehouse" / f"{database}.db").glob(f"{table}-*") if any(folder.rglob("*.parquet"))]
        assert not any(held)


def test_streams_of_reviews_and_listings_meet_whichever_comes_first(spark, scratch):
    path = lambda name: str(scratch / f"{name}-{uuid.uuid4().hex[:8]}")
    reviews_dir, games_dir, checkpoint, table = path("reviews"), path("games"), path("ckpt"), f"work.listed_{uuid.uuid4().hex[:8]}"
    reviews = spark.createDataFrame(GOLDEN_REVIEWS, REVIEWS_DDL)
    games = spark.createDataFrame([*GOLDEN_GAMES, GOLDEN_GAMES[0]], GAMES_DDL)
    deliveries = [(reviews.filter("review_id < 4"), games.limit(0)), (reviews.limit(0), games.filter("app_id < 4")),
                  (reviews.filter("review_id >= 4"), games.limit(0)), (reviews.limit(0), games.filter("app_id >= 4"))]
    for some_reviews, some_games in deliveries:
        some_reviews.write.mode("append").parquet(reviews_dir)
        some_games.write.mode("append").parquet(games_dir)
        stream_reviews_with_listings(spark, reviews_dir, games_dir, checkpoint, table).awaitTermination()
    stream_reviews_with_listings(spark, reviews_dir, games_dir, checkpoint, table).awaitTermination()
    columns = [F.col("app_id").cast("bigint").alias("app_id"), "review_id", "user_id", "date", "is_recommended", "hours"]
    expected = (staging.stage_reviews(reviews).select(*columns).join(staging.stage_games(games).select("app_id", "title", "price_final"), "app_id")
                .select("review_id", "app_id", "user_id", "date", "is_recommended", "hours", "title", "price_final"))
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], [tuple(r) for r in expected.collect()])


def test_a_repeated_batch_of_listed_reviews_adds_nothing_and_no_state_is_kept(spark, scratch):
    path = lambda name: scratch / f"{name}-{uuid.uuid4().hex[:8]}"
    reviews_dir, games_dir, checkpoint, table = path("reviews"), path("games"), path("ckpt"), f"work.listed_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(GOLDEN_REVIEWS, REVIEWS_DDL).write.parquet(str(reviews_dir))
    spark.createDataFrame(GOLDEN_GAMES, GAMES_DDL).write.parquet(str(games_dir))
    run = lambda: stream_reviews_with_listings(spark, str(reviews_dir), str(games_dir), str(checkpoint), table).awaitTermination()
    run()
    first = [tuple(r) for r in spark.table(table).collect()]
    assert first and not any((checkpoint / "state").glob("*"))
    for note in ("0", ".0.crc"):  # as if the job had stopped before it noted the batch as done
        (checkpoint / "commits" / note).unlink(missing_ok=True)
    run()
    assert_same_rows([tuple(r) for r in spark.table(table).collect()], first)


def test_erasure_reads_its_requests_once(spark, golden):
    jobs.run_full_refresh(spark, golden)
    reads = spark.sparkContext.accumulator(0)

    def counted(user_id):
        reads.add(1)
        return user_id

    requests = spark.createDataFrame([(100,), (5555,)], "user_id bigint").select(F.udf(counted, "bigint")("user_id").alias("user_id"))
    erasure.erase_users(spark, requests)
    assert reads.value == 2
