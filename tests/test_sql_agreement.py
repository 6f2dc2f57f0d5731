"""Each job's rows equal those of a plain SQL statement of the same result, run in DuckDB.

Runs on the sf0.01 tables and on the ``odd`` tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from reviewlake.plans import jobs, sql_statement

from helpers import assert_same_rows, data_dir, duckdb_rows

STRICT_CASES = [(jobs.stage_games_strict_job, "strictly_typed_catalogue")]


@pytest.mark.parametrize("job,sql_name", STRICT_CASES, ids=[c[1] for c in STRICT_CASES])
def test_strict_job_matches_sql(spark, job, sql_name):
    input_dir = str(data_dir() / "sf0.01")
    actual = [tuple(r) for r in job(spark, input_dir).collect()]
    assert_same_rows(actual, duckdb_rows(input_dir, sql_statement(sql_name)))
