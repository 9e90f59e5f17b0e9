"""Every job that has a stored SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from sessionmart import jobs
from sessionmart.sql import available, expected_sql

from .oracle import assert_same


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_same(df, mid_dir, expected_sql(name))
