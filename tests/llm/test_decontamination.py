from random import Random

import duckdb
import pytest

from moodmill.llm import decontamination, sql
from moodmill.llm.decontamination import find_contained_items, flag_contaminated
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    random_words,
    collect_sorted_rows,
    make_shingles,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("threshold, block_bytes", [(0.8, 2**20), (0.4, 8_000)])
def test_containment_matches_all_pairs_reference(
    spark, monkeypatch, threshold, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = Random(3)
    items = [
        random_words(rng, rng.choice([5, 6, 9, 14, 30, 70, 300])) for _ in range(40)
    ]
    texts = [[word for item in items for word in item] + random_words(rng, 200_000)]
    for item in items * 3:
        item_prefix = item[: rng.randint(len(item) // 3, len(item))]
        texts.append(
            random_words(rng, rng.randrange(2000)) + item_prefix + random_words(rng, 9)
        )
    items, rows = (
        [*enumerate(map(" ".join, word_lists))] for word_lists in (items, texts)
    )

    shingles_by_item = {item_id: make_shingles(text, 5) for item_id, text in items}
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in (
            (doc_id, make_shingles(text, 5)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingles_by_item.items()
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    ]
    matches_df = find_contained_items(
        make_documents(spark, rows), make_benchmark(spark, items), 5, threshold
    )
    assert collect_sorted_rows(matches_df) == sort_rows(expected)
    assert len(expected) > 50


def test_finds_items_shorter_than_shingle_width(spark):
    # The items and documents are synthetic.
    items = [
        (1, "rye"),
        (2, "oak wheel"),
        (3, "a b c"),
        (4, "p q r s"),
        (5, "v w x y z"),
    ]
    rows = [
        (1, "they ground RYE under the oak\nwheel all day"),
        (2, "a b c then v w x y z then p q r s"),
        (3, "ryegrass by the wheel oak and a b d c and p q r"),
        (4, "oak"),
    ]
    expected = [(1, True, 1.0, [1, 2]), (2, True, 1.0, [3, 4, 5])]
    expected += [(doc_id, False, 0.0, []) for doc_id in (3, 4)]
    documents_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, items)
    matches_df = find_contained_items(documents_df, benchmark_df)
    assert collect_sorted_rows(flag_contaminated(documents_df, matches_df)) == expected
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("doc_id", "text").toArrow()
        )
        connection.register(
            "benchmark", benchmark_df.select("item_id", "text").toArrow()
        )
        assert sorted(connection.sql(sql.CONTAMINATION_REPORT).fetchall()) == expected


def test_handles_null_blank_and_duplicate_rows(spark):
    question = "what is the sum of two and three"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, None),
        (4, " "),
        (None, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, f"So {question.upper()}\nthen"),
        (3, f"So {question.upper()}\nthen"),
        (None, question),
        (4, "this is too short to count"),
        (5, "too short"),
    ]
    documents_df = make_documents(spark, rows)
    matches_df = find_contained_items(documents_df, make_benchmark(spark, items))
    assert collect_sorted_rows(
        flag_contaminated(documents_df, matches_df)
    ) == sort_rows(
        [
            *[(doc_id, False, 0.0, []) for doc_id in (1, 2)],
            *[(doc_id, True, 1.0, [1, 2]) for doc_id in (3, 3, None)],
            *[(doc_id, True, 1.0, [None]) for doc_id in (4, 5)],
        ]
    )


def test_returns_no_matches_when_either_input_is_empty(spark):
    rows = [(1, "one two three four five")]
    assert (
        find_contained_items(
            make_documents(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )
    assert (
        find_contained_items(
            make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 0
    )
