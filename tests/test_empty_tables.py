"""Every job must handle empty input tables, since a new warehouse starts with no rows."""

import pytest

from martloom.cli import discover_jobs, get_required_options
from tests.support import run_jobs, write_tables

# Expected row counts for jobs that report on a fixed set of items.
FIXED_ROW_COUNTS = {
    "dashboard_headline": 1,
    "data_test_suite": 10,
    "raw_landing_resume": 11,
    "source_database_backfill": 8,
    "source_freshness": 7,
    "sources_to_warehouse": 11,
    "stream_typed_tables": 7,
    "value_tier_report": 5,
    "warehouse_build": 11,
    "warehouse_refresh": 44,
}
SELF_CONTAINED_JOBS = sorted(
    name for name, job in discover_jobs().items() if not get_required_options(job)
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_jobs(
        spark, SELF_CONTAINED_JOBS, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", SELF_CONTAINED_JOBS)
def test_job_runs_on_empty_tables(results, name):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
