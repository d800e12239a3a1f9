"""Validate each deterministic query against its reference SQL statement."""

import pytest

from moodmill.plans import sql
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize("query", sql.list_sql_queries())
def test_query_matches_reference_sql(query, result, data_dir):
    assert_same_rows(result.table, run_sql(sql.load_query_sql(query), data_dir))
