"""Test that every job with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

import countywise
from countywise.jobs import JOBS
from countywise.statements import load_statement
from tests.support import assert_matches_statement

JOBS_WITH_SQL = sorted(
    path.stem
    for path in Path(countywise.__file__).parent.glob("*/sql/*.sql")
    if path.stem in JOBS
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job_rows, data_dir, name):
    assert_matches_statement(job_rows(name, data_dir), data_dir, name)


def test_unknown_statement_raises_lookup_error():
    with pytest.raises(LookupError):
        load_statement("no_such_job")
