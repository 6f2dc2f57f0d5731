"""The regression of playtime on score, price and tags, against its normal equations solved directly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewlake.plans import drivers
from helpers import data_dir

GAMES = "app_id bigint, positive_ratio bigint, price_final double"
REVIEWS = "app_id bigint, hours double"
METADATA = "app_id bigint, tags array<string>"


def _solved(games, reviews, metadata):
    """Coefficients by term and tag of the least squares with squared coefficients added."""
    hours = {}
    for app, h in reviews:
        if h is not None and h == h:
            hours.setdefault(app, []).append(h)
    lists = {app: set(tags) - {None} for app, tags in metadata}
    seen = sorted({g for g in games if None not in g and g[0] in hours})
    names = sorted(set().union(*[lists.get(g[0], set()) for g in seen]))
    x = np.array([[1, g[1], g[2], *[t in lists.get(g[0], ()) for t in names]] for g in seen], float)
    y = np.array([np.mean(hours[g[0]]) for g in seen])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    terms = [("constant", None), ("positive_ratio", None), ("price_final", None), *[("tag", t) for t in names]]
    return dict(zip(terms, np.linalg.solve(x.T @ x + penalty, x.T @ y)))


def _found(spark, games, reviews, metadata):
    rows = drivers.playtime_drivers(spark.createDataFrame(games, GAMES), spark.createDataFrame(reviews, REVIEWS),
                                    spark.createDataFrame(metadata, METADATA)).collect()
    found = {(r.term, r.tag): r.coefficient for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tags", [["Action", "action", "", "Indie", "Co-op", None], []])
def test_coefficients_solve_the_normal_equations(spark, tags):
    rnd = random.Random(5)
    games = [(i % 70, rnd.choice([None, 10, 55, 90]), rnd.choice([None, 0.0, 4.99, 59.99])) for i in range(150)]
    games += games[:20]
    reviews = [(rnd.randint(0, 90), rnd.choice([None, float("nan"), 0.0, 3.5, 120.0])) for _ in range(400)]
    metadata = [(i, [rnd.choice(tags) for _ in range(rnd.randint(1, 5))]) for i in range(0, 80, 2) if tags]
    expected, found = _solved(games, reviews, metadata), _found(spark, games, reviews, metadata)
    assert found == pytest.approx(expected, rel=1e-7, abs=1e-9)


def test_one_game_and_none(spark):
    one = [(1, 50, 2.0)], [(1, 8.0)], [(1, ["Action"])]
    assert _found(spark, *one) == pytest.approx(_solved(*one), abs=1e-9)
    assert _found(spark, one[0], [(2, 1.0), (1, None)], one[2]) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_tables_give_a_row_for_every_term(spark, folder):
    rows = drivers.playtime_drivers_job(spark, str(data_dir() / folder)).collect()
    assert [r.term for r in rows[:3]] == drivers.MEASURES and all(r.term == "tag" and r.tag is not None for r in rows[3:])
    assert len(rows) > 3 and all(np.isfinite(r.coefficient) for r in rows)
