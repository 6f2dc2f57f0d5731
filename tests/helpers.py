"""Comparison helpers for tests: DuckDB over the input tables, multiset row equality."""

from __future__ import annotations

import math
import os
from pathlib import Path

def data_dir() -> Path:
    """The folder of the input sets, named by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


TABLES = ("games", "recommendations", "users", "games_metadata")


def duckdb_rows(input_dir: str | Path, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(input_dir) / (t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    from decimal import Decimal

    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def part(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else f"{x:.4f}"
        return repr(x)
    return tuple(part(x) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (ra, re_)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)
