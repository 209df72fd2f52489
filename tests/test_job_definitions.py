"""Check that each job with an SQL definition returns the same result as that query."""

import pytest

from tests.support import assert_same_rows, run_sql
from tierwell.jobs.catalog import discover_jobs
from tierwell.jobs.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, data_dir, name):
    actual = discover_jobs()[name](spark, str(data_dir)).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(DEFINITIONS[name], data_dir))
