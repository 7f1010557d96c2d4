"""Test each job against its plain SQL equivalent, where one exists, and on empty input."""

import pytest

from answerpace.plain_sql import has_plain_sql, plain_sql
from answerpace.registry import all_jobs
from tests.compare import assert_matches_sql

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_plain_sql(job)]

# These jobs output a fixed set of categories even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"leaderboard_funnel": 10, "latency_by_weekday_hour": 168}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, name):
    job = JOBS[name]
    assert assert_matches_sql(job(spark, sample_dir), sample_dir, plain_sql(job)) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    job = JOBS[name]
    assert assert_matches_sql(job(spark, awkward_dir), awkward_dir, plain_sql(job)) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
