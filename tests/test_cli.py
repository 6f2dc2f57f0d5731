"""The command line runs a job on an input folder."""

from __future__ import annotations

import pytest

from reviewlake.__main__ import find_job
from reviewlake.plans import jobs, loading, quality

from helpers import data_dir


def test_find_job_by_name():
    assert find_job("hours_by_rating") is jobs.hours_by_rating_job
    assert find_job("quarantine_bad_reviews") is quality.quarantine_bad_reviews_job
    assert find_job("csv_export") is loading.export_reviews_csv
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_run_shows_rows(spark, capsys):
    find_job("price_review_summary")(spark, str(data_dir() / "sf0.001")).show(3)
    assert "price_category" in capsys.readouterr().out
