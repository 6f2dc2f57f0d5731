"""Builders of small input tables for tests, in the raw input schemas.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import SparkSession

GAMES_DDL = ("app_id bigint, title string, date_release string, win boolean, mac boolean, "
             "linux boolean, rating string, positive_ratio bigint, user_reviews bigint, "
             "price_final double, price_original double, discount double, steam_deck boolean")
REVIEWS_DDL = ("app_id bigint, helpful bigint, funny bigint, date string, is_recommended string, "
               "hours double, user_id bigint, review_id bigint")
USERS_DDL = "user_id bigint, products int, reviews int"
LINES_DDL = "line_no bigint, line string"


def game(app_id, title, price, ratio, date="2020-01-01", rating="Positive"):
    return (app_id, title, date, True, False, False, rating, ratio, 1, price, price, 0.0, True)


def write_inputs(spark: SparkSession, root: Path, *, games=(), reviews=(), users=(), lines=()) -> str:
    """Write the four inputs as Parquet under a fresh folder and return its path."""
    folder = root / f"inputs-{uuid.uuid4().hex[:8]}"
    for name, rows, ddl in (("games", games, GAMES_DDL), ("recommendations", reviews, REVIEWS_DDL),
                            ("users", users, USERS_DDL), ("games_metadata", lines, LINES_DDL)):
        spark.createDataFrame(list(rows), ddl).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


# A tiny catalogue with add-ons, a soundtrack, a NULL title, a duplicate review,
# an orphan review and tricky metadata lines.
GOLDEN_GAMES = [
    game(1, "Alpha", 2.0, 90),
    game(2, 'Beta, the "Game"', 0.0, 90),
    game(3, "Gamma DLC", 4.99, 50, rating="Mixed"),
    game(4, "Delta soundtrack", 1.99, 50, rating="Mixed"),
    game(5, None, 40.5, 60, rating="Mixed"),
    game(6, "Zeta", 9.99, 70),
    game(7, "Eta", 2.01, 80),
    game(8, "Theta", 59.99, 40, rating="Mixed"),
]
GOLDEN_REVIEWS = [
    (1, 0, 0, "2022-01-01", "true", 2.5, 100, 1),
    (1, 1, 0, "2022-01-02", "false", 3.5, 101, 2),
    (2, 0, 0, "2022-01-03", "true", 0.5, 100, 3),
    (3, 0, 0, "2022-01-04", "true", 10.0, 102, 4),
    (5, 0, 1, "not-a-date", "false", 1.5, 101, 5),
    (7, 2, 0, "2022-01-06", "true", 6.0, 102, 6),
    (7, 2, 0, "2022-01-06", "true", 6.0, 102, 6),
    (99, 0, 0, "2022-01-07", "true", 8.0, 100, 7),
]
GOLDEN_USERS = [(100, 12, 3), (101, 4, 2), (102, 30, 2), (102, 30, 2)]
GOLDEN_LINES = list(enumerate([
    '{"app_id": 1, "description": "ignored", "tags": ["Action", "Indie"]}',
    '{"app_id": "2", "tags": ["Indie", "Indie"]}',
    '{"app_id": 3, "tags": ["Action"]}',
    '{"app_id": 5, "tags": []}',
    '{"app_id": 5, "tags": ["Hidden"]}',
    '{"app_id": 6, "tags": ["Puzzle", "Action"]}',
    '{"app_id": 7, "tags": null}',
    '{"app_id": 8}',
    '{"app_id": "x", "tags": ["Bad"]}',
    '{"app_id": 9.7, "tags": "RPG"}',
], start=1))
