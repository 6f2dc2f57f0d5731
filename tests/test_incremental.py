"""Deliveries of reviews: the marts follow each one, earlier reviews are left alone, stops and repeats do no harm.

All rows here are made up for the tests.
"""

from __future__ import annotations

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas as S
from reviewlake.plans import incremental, jobs, marts
from reviewlake.sinks import tables

from helpers import assert_same_rows, data_dir
from inputs import GOLDEN_GAMES, GOLDEN_LINES, GOLDEN_REVIEWS, GOLDEN_USERS, REVIEWS_DDL, write_inputs


def _marts_of_a_full_refresh(spark, input_dir):
    staged = jobs.stage_all(spark, jobs.read_inputs(spark, input_dir))
    built = jobs.build_marts(spark, staged, jobs.promote_staged(spark, staged))
    return [tuple(r) for r in marts.mart_rows(built).collect()]


@pytest.mark.parametrize("folder", ["golden", "odd"])
def test_marts_after_deliveries_equal_a_full_refresh(spark, scratch, folder):
    input_dir = str(data_dir() / folder) if folder != "golden" else write_inputs(
        spark, scratch, games=GOLDEN_GAMES, reviews=GOLDEN_REVIEWS, users=GOLDEN_USERS, lines=GOLDEN_LINES)
    expected = _marts_of_a_full_refresh(spark, input_dir)
    inputs = jobs.read_inputs(spark, input_dir)
    incremental.start(spark, inputs.games, inputs.lines)
    for part in range(4):
        built = incremental.apply_delivery(spark, f"it's {part}", inputs.reviews.filter(F.col("review_id") % 4 == part))
    assert_same_rows([tuple(r) for r in marts.mart_rows(built).collect()], expected)
    assert spark.table(S.STG_REVIEWS).count() == spark.table(S.CORE_REVIEWS).count() == inputs.reviews.count()


@pytest.fixture
def first_delivery(spark, scratch):
    inputs = jobs.read_inputs(spark, write_inputs(spark, scratch, games=GOLDEN_GAMES, users=GOLDEN_USERS, lines=GOLDEN_LINES))
    incremental.start(spark, inputs.games, inputs.lines)
    reviews = spark.createDataFrame(GOLDEN_REVIEWS, REVIEWS_DDL)
    incremental.apply_delivery(spark, "first", reviews.filter("review_id < 4"))
    return reviews


def _hours(built):
    return {r.positive_ratio: r.avg_hours for r in built[S.MART_HOURS_BY_RATING].collect()}


def test_a_delivery_handed_in_again_changes_nothing(spark, first_delivery):
    before = tables._shown_version(spark, S.MART_TAGS)
    built = incremental.apply_delivery(spark, "first", first_delivery)
    assert tables._shown_version(spark, S.MART_TAGS) == before and _hours(built)[90] == 1.75
    assert spark.table(S.STG_REVIEWS).count() == 3


def test_earlier_reviews_are_not_read_again(spark, first_delivery):
    for name in (S.STG_REVIEWS, S.CORE_REVIEWS):  # a read of these partitions would now fail
        spark.sql(f"ALTER TABLE {name} PARTITION (delivery = 'first') SET LOCATION '/no/such/folder-{uuid.uuid4().hex}'")
    spark.conf.set("spark.sql.files.ignoreMissingFiles", "false")
    built = incremental.apply_delivery(spark, "second", first_delivery.filter("review_id >= 4"))
    assert _hours(built) == {40: 0.0, 60: 1.5, 70: 0.0, 80: 6.0, 90: 1.75}


@pytest.mark.parametrize("step", ["_build_marts", "link_delivery", "write_delivery"])
def test_a_stopped_delivery_goes_on_when_handed_in_again(spark, first_delivery, monkeypatch, step):
    rest = first_delivery.filter("review_id >= 4")
    with monkeypatch.context() as patch:
        def stop(*args):
            raise RuntimeError("stopped for the test")
        patch.setattr(incremental, step, stop)
        with pytest.raises(RuntimeError):
            incremental.apply_delivery(spark, "second", rest)
    built = incremental.apply_delivery(spark, "second", rest)
    assert _hours(built) == {40: 0.0, 60: 1.5, 70: 0.0, 80: 6.0, 90: 1.75}
    assert spark.table(S.STG_REVIEWS).count() == spark.table(S.CORE_REVIEWS).count() == 8


def test_a_typed_table_is_there_throughout_its_refreshes(spark):
    name, ddl = f"work.typed_{uuid.uuid4().hex[:8]}", "id INT, word VARCHAR(20)"
    version = lambda n: spark.createDataFrame([(n, f"v{n}")] * 3, "id int, word string")
    tables.load_typed(version(0), name, ddl)
    done, seen, failed = threading.Event(), [], []

    def read():
        while not done.is_set():
            try:
                seen.append({r.id for r in spark.table(name).collect()})
            except Exception as error:
                failed.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 11):
        tables.load_typed(version(n), name, ddl)
    done.set()
    reader.join()
    assert not failed and len(seen) > 5 and all(len(ids) == 1 for ids in seen)
    assert {r.id for r in tables.previous_version(spark, name).collect()} == {9}


def test_old_versions_are_removed_but_for_the_last_two(spark, scratch):
    name = f"work.versions_{uuid.uuid4().hex[:8]}"
    for n in range(10):
        tables.refresh_table(spark.range(n), name)
    folders = lambda: list((scratch / "warehouse" / "work.db").glob(name.partition(".")[2] + "-*"))
    assert len(folders()) == 10 and tables.remove_old_versions(spark, name) == 8
    assert len(folders()) == 2 and tables.remove_old_versions(spark, name) == 0
    assert (spark.table(name).count(), tables.previous_version(spark, name).count()) == (9, 8)
