import re
from collections import defaultdict
from hashlib import sha256

from moodmill.llm import exact_duplicates
from moodmill.llm.exact_duplicates import find_exact_duplicates
from tests.llm.corpora import make_documents, sort_rows, collect_sorted_rows


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id or 0)
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((sort_key, doc_id))
    for content, members in groups.items():
        ids = [doc_id for _, doc_id in sorted(members, key=lambda member: member[0])]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(
                content.encode()
            ).hexdigest()


def test_duplicate_groups_match_reference_on_edge_cases_and_hot_key(spark):
    long_text = "a long start " * 100_000
    rows = [
        *enumerate(
            [
                None,
                "",
                " \t\n\v\f\r",
                "a b",
                "ab",
                "a  b",
                "a\xa0b",
                "AB",
                "😀 😀",
                "é é ",
            ]
        ),
        *[
            (20, "twice"),
            (20, "twice"),
            (None, "twice"),
            (None, "alone"),
            (-5, "x\0"),
            (-6, "x"),
        ],
        *[(30, long_text + "x"), (31, long_text + "y"), (32, long_text + " x")],
        *[(1000 + n, "hot text" + " " * (n % 3)) for n in range(900)],
        *[
            (5000 + n, f"the same beginning of many texts {n % 700}")
            for n in range(1500)
        ],
    ]
    actual_df = find_exact_duplicates(make_documents(spark, rows))
    assert collect_sorted_rows(actual_df) == sort_rows(reference_exact_duplicates(rows))


def test_hot_key_is_split_across_ranges(spark):
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    bounds = exact_duplicates._sample_range_bounds(documents_df, 60)
    bucketed_df = exact_duplicates._with_range_id(
        exact_duplicates._with_sort_key(documents_df), bounds
    )
    assert (
        max(row["count"] for row in bucketed_df.groupBy("range").count().collect())
        < 400
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents(spark, [])).count() == 0
