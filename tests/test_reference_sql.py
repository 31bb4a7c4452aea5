"""Every job with a reference statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from emporium.plans import jobs, reference_sql
from tests.compare import assert_same_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, duck_sf001, name):
    job = getattr(jobs, name)
    df = job(spark, sf001)
    want = duck_sf001.execute(reference_sql.reference_sql(name)).fetchall()
    assert_same_rows(df.collect(), want, df.columns)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    """The same agreement on extracts with nulls, repeated rows and repeated keys."""
    job = getattr(jobs, name)
    df = job(spark, odd)
    want = duck_odd.execute(reference_sql.reference_sql(name)).fetchall()
    assert_same_rows(df.collect(), want, df.columns)
