"""Tests that each job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from quoteloom.catalog import get_all_jobs, load_sql_definitions
from tests.support.tables import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, data_dir, name):
    result = get_all_jobs()[name](spark, data_dir)
    expected = run_sql(data_dir, DEFINITIONS[name])
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
