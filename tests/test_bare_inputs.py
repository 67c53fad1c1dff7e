"""Test every job against empty tables and rows with only the required columns populated."""

import pytest

from countywise.jobs import JOBS
from countywise.plans import stages
from countywise.sources.inputs import SCHEMAS
from tests.support import Inputs, assert_matches_statement
from tests.test_statements import JOBS_WITH_SQL

MAIN_JOBS = [name for name, job in JOBS.items() if job.__module__ != stages.__name__]
# These jobs report on a fixed set of items, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_sources": 4,
    "profile_county_records": 11,
    "case_count_model": 2,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return Inputs(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    inputs = Inputs(tmp_path_factory.mktemp("nulls"))
    required_values = {
        "population_pages": {"country": "usa"},
        "state_codes": {"fips_code": "", "state_name": ""},
    }
    for table in SCHEMAS:
        inputs.add(table, [required_values.get(table, {})] * 2)
    return inputs.path


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_empty_tables(job_rows, empty_dir, name):
    assert job_rows(name, empty_dir).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_handles_nulls_in_optional_columns(job_rows, null_dir, name):
    result = job_rows(name, null_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_statement(result, null_dir, name)
