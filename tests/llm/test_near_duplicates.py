from itertools import combinations
from random import Random

from moodmill.llm import near_duplicates
from moodmill.llm.near_duplicates import find_near_duplicates
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    random_words,
    collect_sorted_rows,
    make_shingles,
    smallest_reachable,
)


def reference_near_duplicates(rows, shingle_size):
    shingles = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    groups = smallest_reachable(shingles, edges)
    return sort_rows((n, len(shingles[n]), groups[n], groups[n] == n) for n in shingles)


def make_near_duplicate_corpus():
    """Build a corpus of variants around the threshold, a transitive chain, duplicates and a shared passage."""
    rng, texts = Random(7), []
    for length in (12, 60, 125, 400):
        base = random_words(rng, length)
        for _ in range(40):
            variant = base.copy()
            for _ in range(rng.randrange(2 + length // 20)):
                variant[rng.randrange(length)] = random_words(rng, 1)[0]
            texts.append(variant)
    chain = random_words(rng, 500)
    passage = random_words(rng, 100)
    texts += [chain[start : start + 200] for start in range(0, 300, 20)]
    texts += [passage + random_words(rng, rng.randrange(5, 80)) for _ in range(60)]
    rng.shuffle(texts)
    return [(n - 10, " ".join(words)) for n, words in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, rows), 4)
    ) == reference_near_duplicates(rows, 4)


def test_tiled_groups_match_brute_force(spark, monkeypatch, either_join_plan):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 6 * near_duplicates.DOCUMENT_WEIGHT
    )
    rows = make_near_duplicate_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, rows))
    ) == reference_near_duplicates(rows, 5)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    expected = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Just two", 1, 4),
        (5, "JUST\ttwo ", 1, 4),
        (5, "JUST\ttwo ", 1, 4),
        (None, "just two", 1, None),
        (6, "just two more", 1, 6),
        (7, make_text("a", 1000), 1000, 7),
        (8, make_text("a", 800), 800, 7),
        (9, make_text("b", 1000), 1000, 9),
        (10, make_text("b", 799), 799, 10),
        (11, make_text("c", 300_000), 300_000, 11),
        (12, make_text("c", 290_000), 290_000, 11),
    ]
    result_df = find_near_duplicates(
        make_documents(spark, [row[:2] for row in expected])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, num_shingles, group, doc_id == group)
        for doc_id, _, num_shingles, group in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0
