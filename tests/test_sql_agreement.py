"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from __future__ import annotations

import pytest

from termlens.plans.catalog import named_queries
from tests.support import assert_same_rows, run_sql, get_query_sql

QUERIES_WITH_SQL = [name for name in named_queries() if get_query_sql(name)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected_columns, expected_rows = run_sql(get_query_sql(name), data_dir)
    result_df = named_queries()[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)
