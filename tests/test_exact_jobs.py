"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwise.cli import JOBS
from tests.comparing import assert_matches_sql, get_reference_sql

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_job_matches(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
        )

    # Jobs on small tables are mostly idle, so run batch jobs on all three datasets concurrently.
    with ThreadPoolExecutor(1 if name.startswith("stream") else 3) as pool:
        list(pool.map(assert_job_matches, [sample_dir, odd_dir, empty_dir]))


@pytest.mark.parametrize("name", ["stream_daily_errors", "load_ratings_csv"])
def test_timestamps_are_independent_of_session_time_zone(spark, odd_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    result_df = JOBS[name](session, odd_dir).checkpoint()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    assert_matches_sql(result_df, get_reference_sql(JOBS[name]), odd_dir)
