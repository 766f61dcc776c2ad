"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SKEW_SETTINGS,
    assert_same_rows,
    run_expected_sql,
    new_session,
    records,
    sample_dir,
    started_together,
    write_inputs,
)
from wardstar.expected import has_expected_sql
from wardstar.jobs import find_jobs
from wardstar.sources.scratch import temporary_scratch

JOBS = {name: job for name, job in find_jobs().items() if has_expected_sql(name)}

# Jobs with a separate code path for skewed keys.
SKEW_HANDLING_JOBS = (
    "audit_sample",
    "boarding_finding",
    "correlation_by_peer_group",
    "ed_measure_trends",
    "hospital_history",
    "hospital_mart",
    "hospital_peers",
    "incremental_mart_refresh",
    "link_facility_ids",
    "measure_domain_correlations",
    "paged_hospital_export",
    "reading_outliers",
    "recover_missing_ids",
    "reporting_gaps",
    "serve_list_requests",
    "serve_peer_requests",
    "serve_profile_requests",
    "state_measure_benchmarks",
    "stream_tier_changes",
    "validate_requests",
)

# Jobs that intentionally fail when the care export is empty.
JOBS_REQUIRING_ROWS = (
    "ingest_care_export",
    "standardize_hospitals",
    "standardize_readings",
    "refresh_from_exports",
)

SETTINGS = {
    "crowded": SKEW_SETTINGS,
    "odd": {"spark.sql.session.timeZone": "America/Los_Angeles"},
}

CASES = [
    *(("crowded", name) for name in SKEW_HANDLING_JOBS),
    *((tables, name) for tables in ("odd", "sample") for name in JOBS),
    *(("empty", name) for name in JOBS if name not in JOBS_REQUIRING_ROWS),
]


@pytest.fixture(scope="module")
def job_runs(request, spark, odd_dir, tmp_path_factory):
    data_dirs = {
        "crowded": write_inputs(
            tmp_path_factory.mktemp("crowded"), **generate_edge_case_tables(seed=1)
        ),
        "odd": odd_dir,
        "sample": sample_dir("sf0.01"),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }

    def run_case(tables, name):
        session = new_session(spark, SETTINGS.get(tables, {}))
        with temporary_scratch(session):
            return records(JOBS[name](session, data_dirs[tables])), run_expected_sql(
                data_dirs[tables], name
            )

    with started_together(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_output_matches_expected_sql(request, job_runs, tables, name):
    assert_same_rows(*job_runs.pop(request.node.nodeid).result())
