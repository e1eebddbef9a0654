"""Tests that every job with reference SQL matches it on realistic, edge-case and empty feeds."""

import pytest

from lotwatch.catalog import JOBS
from lotwatch.plans import (
    buildings_sql,
    cleaning_sql,
    diagnostics_sql,
    exploration_sql,
    files_sql,
    maintenance_sql,
    maps_sql,
    modelling_sql,
    quality_sql,
    spatial_sql,
    steps_sql,
    timing_sql,
)
from lotwatch.streaming import jobs_sql
from tests.support import assert_matches_sql

SQL_MODULES = (
    cleaning_sql,
    files_sql,
    quality_sql,
    exploration_sql,
    maps_sql,
    buildings_sql,
    spatial_sql,
    timing_sql,
    diagnostics_sql,
    modelling_sql,
    steps_sql,
)

# Most queries are named after their job. For jobs that maintain a table, they are named after the table.
SQL_BY_JOB = {
    **{
        name.lower(): sql
        for module in SQL_MODULES
        for name, sql in vars(module).items()
        if name.lower() in JOBS
    },
    "merge_ticket_updates": maintenance_sql.CURRENT_TICKETS,
    "refresh_building_features": maintenance_sql.REFRESHED_BUILDING_FEATURES,
    "publish_incidents": maintenance_sql.PUBLISHED_INCIDENT_COUNTS,
    "stream_file_ingest": jobs_sql.INGESTED_RECORDS,
    "stream_building_features": buildings_sql.BUILDING_FEATURES,
    "stream_enrich_calls": jobs_sql.ENRICHED_CALLS,
    "stream_crime_density": jobs_sql.WEEKLY_CRIME_DENSITY,
    "stream_repeat_violations": jobs_sql.REPEAT_VIOLATIONS,
}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(JOBS[job](spark, data_dir), data_dir, SQL_BY_JOB[job])
