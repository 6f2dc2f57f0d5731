"""Properties on random inputs, checked against brute-force Python.

The random values are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from reviewlake.functions.columns import parse_review_date, price_band
from reviewlake.plans import jobs, marts

from helpers import data_dir


# Prices with the label of the band they belong to: both edges of every band, and the gaps between bands.
LABELLED_PRICES = [
    (None, None), (float("nan"), None), (-1.0, None), (0.0, None), (0.99, None),
    (1.0, "a"), (2.0, "a"), (2.01, "b"), (3.0, "b"), (3.01, "c"), (4.0, "c"), (4.01, "d"), (6.0, "d"), (6.01, "e"),
    (10.0, "e"), (10.01, "f"), (15.0, "f"), (15.01, "g"), (20.0, "g"), (20.01, "h"), (25.0, "h"), (25.01, "i"),
    (30.0, "i"), (30.01, "j"), (35.0, "j"), (35.01, "k"), (40.0, "k"), (40.01, None), (40.5, None), (40.99, None),
    (41.0, "l"), (45.0, "l"), (45.5, None), (46.0, "m"), (50.0, "m"), (50.5, None), (51.0, "n"), (55.0, "n"),
    (55.5, None), (56.0, "o"), (60.0, "o"), (60.5, None), (61.0, "p"), (65.0, "p"), (65.5, None), (66.0, "q"),
    (70.0, "q"), (70.5, None), (71.0, "r"), (75.0, "r"), (75.5, None), (76.0, "s"), (80.0, "s"), (80.5, None),
    (81.0, "t"), (85.0, "t"), (85.5, None), (86.0, "u"), (90.0, "u"), (90.5, None), (91.0, "v"), (95.0, "v"),
    (95.5, None), (96.0, "w"), (100.0, "w"), (100.5, None), (101.0, "x"), (105.0, "x"), (105.5, None), (106.0, "y"),
    (110.0, "y"), (110.5, None), (111.0, "z"), (300.0, "z"), (300.01, None),
]


def test_price_bands_have_their_labels(spark):
    df = spark.createDataFrame([(p,) for p, _ in LABELLED_PRICES], "p double")
    assert [r[0] for r in df.select(price_band("p")).collect()] == [label for _, label in LABELLED_PRICES]


def test_review_dates_equal_brute_force(spark):
    rnd = random.Random(11)
    texts = []
    for _ in range(400):
        y, m, d = rnd.randint(1999, 2025), rnd.randint(0, 13), rnd.randint(0, 32)
        t = f"{y:04d}-{m:02d}-{d:02d}"
        if rnd.random() < 0.3:
            t += f" {rnd.randint(0, 25):02d}:{rnd.randint(0, 61):02d}:{rnd.randint(0, 61):02d}"
        if rnd.random() < 0.2:
            t = " " + t + "\t"
        texts.append(t)
    texts += ["", "not-a-date", "2020-1-01", "2020/01/01", None]

    def brute(t):
        if t is None:
            return None
        s = t.strip(" \t\n\r\x0b\x0c")
        try:
            if len(s) == 10:
                return datetime.datetime.strptime(s, "%Y-%m-%d")
            if len(s) == 19 and s[10] == " ":
                return datetime.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_review_date("t")).collect()]
    assert got == [brute(t) for t in texts]


def test_tag_counts_add_up_to_list_elements(spark):
    d = str(data_dir() / "odd")
    metadata = jobs.core_metadata_job(spark, d)
    elements = metadata.select(F.sum(F.size("tags"))).first()[0]
    summary = jobs.tag_summary_job(spark, d)
    assert summary.select(F.sum("game_count")).first()[0] == elements


def test_refresh_is_idempotent_on_odd_input(spark):
    d = str(data_dir() / "odd")
    first = sorted(map(tuple, jobs.tag_summary_job(spark, d).collect()), key=repr)
    second = sorted(map(tuple, jobs.tag_summary_job(spark, d).collect()), key=repr)
    assert first == second


def test_marts_do_not_depend_on_partitioning(spark):
    d = str(data_dir() / "sf0.01")
    from reviewlake.plans import staging
    from reviewlake.sources.inputs import read_games, read_reviews

    games, reviews = staging.stage_games(read_games(spark, d)), read_reviews(spark, d)
    one = sorted(map(tuple, marts.price_review_summary(games.coalesce(1), reviews.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, marts.price_review_summary(games.repartition(7), reviews.repartition(11)).collect()),
                  key=repr)
    assert one == many
