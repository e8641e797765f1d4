"""Check that each query with reference SQL matches DuckDB's result on the same tables."""

import pytest

from skyledger.queries.statements import build_statement, list_statement_names
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(build_statement(name), data_dir))
