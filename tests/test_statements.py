"""Test that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from terranest.catalog import get_named_queries
from terranest.statements import statement_names
from tests.support import assert_same_rows, run_statement

QUERIES_WITH_SQL = [name for name in get_named_queries() if name in statement_names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(request, results, name, folder):
    actual = results[name, folder].result()
    expected = run_statement(name, request.getfixturevalue(folder))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
