"""Test that every query handles empty tables, as on the first run or for a region with no data."""

import pytest

from terranest.catalog import get_named_queries
from tests.support import write_folder

FIXED_ROW_COUNTS = {"check_hierarchy": 13, "table_sizes": 8, "orphan_counts": 5}


@pytest.fixture(scope="module")
def empty_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables, ())
    )


@pytest.mark.parametrize("name", get_named_queries())
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_handles_empty_input(results, name, folder):
    assert results[name, folder].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
