import pytest

from moodmill.llm import queries, sql
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.contamination_report,
        queries.near_duplicate_groups,
        queries.exact_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    statement = getattr(sql, query.__name__.upper())
    assert_same_rows(query(spark, corpus_dir), run_sql(statement, corpus_dir))
