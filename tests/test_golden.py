"""The whole job on a tiny hand-checked input, stage by stage."""

from __future__ import annotations

import pytest

from reviewlake import schemas as S
from reviewlake.plans import jobs

from inputs import GOLDEN_GAMES, GOLDEN_LINES, GOLDEN_REVIEWS, GOLDEN_USERS, write_inputs


@pytest.fixture(scope="module")
def golden(spark, scratch):
    return write_inputs(spark, scratch, games=GOLDEN_GAMES, reviews=GOLDEN_REVIEWS,
                        users=GOLDEN_USERS, lines=GOLDEN_LINES)


@pytest.fixture(scope="module")
def refreshed(spark, golden):
    counts, coefficient = jobs.run_full_refresh(spark, golden)
    return {r.table_name: r.row_count for r in counts.collect()}, coefficient


def test_staging(spark, refreshed):
    assert sorted(r.app_id for r in spark.table(S.STG_GAMES).collect()) == [1, 2, 5, 6, 7, 8]
    reviews = spark.table(S.STG_REVIEWS).collect()
    assert len(reviews) == 8
    assert [r.date for r in reviews if r.review_id == 5] == [None]
    assert spark.table(S.STG_USERS).count() == 4
    meta = {r.app_id: r.tags for r in spark.table(S.STG_METADATA).collect()}
    assert sorted(meta) == [1, 2, 3, 5, 6, 7, 9]
    assert meta[5] == [] and meta[7] == [] and meta[9] == []
    assert meta[2] == ["Indie", "Indie"]


def test_core(spark, refreshed):
    assert sorted(r.app_id for r in spark.table(S.CORE_METADATA).collect()) == [1, 2, 3, 6]
    hours = sorted((r.review_id, r.hours) for r in spark.table(S.CORE_REVIEWS).collect())
    assert [h for _, h in hours] == [2, 4, 0, 10, 2, 6, 6, 8]
    row = [r for r in spark.table(S.CORE_REVIEWS).collect() if r.review_id == 1][0]
    assert row.date == "2022-01-01 00:00:00" and row.is_recommended == "true"


def test_marts(spark, refreshed):
    m1 = sorted((r.positive_ratio, r.avg_hours) for r in spark.table(S.MART_HOURS_BY_RATING).collect())
    assert m1 == [(40, 0.0), (60, 1.5), (70, 0.0), (80, 6.0), (90, 1.75)]
    m2 = [tuple(r) for r in spark.table(S.MART_PRICE_REVIEWS).collect()]
    assert sorted(m2, key=lambda r: (r[0] is None, r[0] or "")) == [
        ("a", 1, 2, 1), ("b", 1, 2, 2), (None, 2, 2, 1)]
    m3 = {r.tag: (r.game_count, r.avg_hours) for r in spark.table(S.MART_TAGS).collect()}
    assert m3 == {"Action": (3, 6.5), "Indie": (3, 1.0), "Puzzle": (1, None)}


def test_coefficient(refreshed):
    _, c = refreshed
    assert c["n"] == 5 and c["sum_d2"] == pytest.approx(5.5) and c["rho"] == pytest.approx(0.725)


def test_table_counts(refreshed):
    counts, _ = refreshed
    assert list(counts) == [
        S.STG_GAMES, S.STG_REVIEWS, S.STG_USERS, S.STG_METADATA,
        S.CORE_GAMES, S.CORE_REVIEWS, S.CORE_USERS, S.CORE_METADATA,
        S.MART_HOURS_BY_RATING, S.MART_PRICE_REVIEWS, S.MART_TAGS]
    assert counts[S.STG_GAMES] == 6 and counts[S.MART_TAGS] == 3


def test_clean_mode(spark, golden):
    jobs.run_full_refresh(spark, golden, clean=True)
    assert sorted(r.review_id for r in spark.table(S.STG_REVIEWS).collect()) == [1, 2, 3, 6]
    assert spark.table(S.STG_USERS).count() == 3
    hours = sorted((r.review_id, r.hours) for r in spark.table(S.CORE_REVIEWS).collect())
    assert [h for _, h in hours] == [2, 4, 0, 6]
    m3 = {r.tag: (r.game_count, r.avg_hours) for r in spark.table(S.MART_TAGS).collect()}
    assert m3 == {"Action": (3, 3.0), "Indie": (3, 1.0), "Puzzle": (1, None)}


def test_rerun_gives_same_tables(spark, golden):
    first, _ = jobs.run_full_refresh(spark, golden)
    first_rows = sorted(tuple(r) for r in first.collect())
    m1 = sorted(tuple(r) for r in spark.table(S.MART_HOURS_BY_RATING).collect())
    second, _ = jobs.run_full_refresh(spark, golden)
    assert sorted(tuple(r) for r in second.collect()) == first_rows
    assert sorted(tuple(r) for r in spark.table(S.MART_HOURS_BY_RATING).collect()) == m1


def test_rerun_after_failed_refresh(spark, scratch):
    # A made-up malformed metadata line makes the first run fail part-way.
    broken = write_inputs(spark, scratch, games=GOLDEN_GAMES, reviews=GOLDEN_REVIEWS,
                          users=GOLDEN_USERS, lines=GOLDEN_LINES + [(11, "{broken")])
    with pytest.raises(Exception):
        jobs.run_full_refresh(spark, broken)
    good = write_inputs(spark, scratch, games=GOLDEN_GAMES, reviews=GOLDEN_REVIEWS,
                        users=GOLDEN_USERS, lines=GOLDEN_LINES)
    counts, coefficient = jobs.run_full_refresh(spark, good)
    rows = {r.table_name: r.row_count for r in counts.collect()}
    assert rows[S.STG_METADATA] == 7 and rows[S.CORE_METADATA] == 4 and rows[S.MART_TAGS] == 3
    assert coefficient["rho"] == pytest.approx(0.725)
