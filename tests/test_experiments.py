"""Tests for the naive Bayes sweeps: results on edge-case rows and shuffle behaviour at scale."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.functions import text
from moodmill.functions.labels import is_labelled
from moodmill.operators import experiments, joins, ranking, rebatching
from moodmill.sources.tables import read_posts
from moodmill.storage.reuse import checkpoint
from moodmill.storage.tables import create_small_table
from tests import bruteforce as brute
from tests import event_log, odd_tables
from tests.helpers import get_physical_plan, collect_sorted_tuples

POSTS_SCHEMA = "row_id long, batch_no long, label int, text string"

STOP_LISTS = {"all": (), "no_good": ("good",), "no_bad": ("bad",)}
CLEANING_VARIANTS = {
    name: lambda raw_text, stop_words=stop_words: text.extract_terms(
        raw_text, stop_words
    )
    for name, stop_words in STOP_LISTS.items()
}


def make_edge_case_rows(seed):
    """Generate synthetic posts, including null and duplicate ids and null and empty texts."""
    rows = [
        (n, 1, *record)
        for n, record in enumerate(odd_tables.records(random.Random(seed), 40))
    ]
    edge_cases = [
        (None, 1, 4, "good"),
        (None, 1, 4, "bad bad"),
        (50, 1, 0, None),
        (51, 1, 4, ""),
    ]
    return [
        *rows,
        *rows[:3],
        *edge_cases,
        (52, 1, None, "good"),
        (53, None, 0, f"unseen{seed}"),
    ]


def make_labelled_table(spark, rows):
    return create_small_table(spark, rows, POSTS_SCHEMA).filter(is_labelled())


def filter_usable_rows(rows):
    return [row for row in rows if row[2] in (0, 4) and row[3] is not None]


def make_reference_posts(rows, stop_words=(), bits=18):
    return [
        brute.Post(batch_no, row_id, label, brute.vector(raw_text, stop_words, bits))
        for row_id, batch_no, label, raw_text in filter_usable_rows(rows)
    ]


def reference_confusion_counts(model, posts):
    """Return the four confusion matrix counts.

    Test rows with the same id and label count once, with their margins summed.
    """
    margins = Counter()
    for post in posts:
        margins[post.key, post.label] += model.margin(post.vector)
    counts = Counter(
        (label, 4 if margin > 1e-9 else 0) for (_, label), margin in margins.items()
    )
    return [counts[label, prediction] for label in (0, 4) for prediction in (0, 4)]


def make_unique_word_posts(spark, n_posts):
    """Create posts of ten words each, with every word unique across all posts."""
    words = F.concat_ws(
        " ", *(F.concat(F.lit(letter), "id") for letter in "abcdefghij")
    )
    return spark.range(n_posts).select(
        F.col("id").alias("row_id"),
        F.expr("int(id % 2 * 4) AS label"),
        words.alias("text"),
    )


def capture_plan_nodes(spark, tag, build_df):
    """Return the nodes of every plan executed to build and collect `build_df()`."""
    spark.sparkContext.addJobTag(tag)
    try:
        build_df().collect()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return event_log.read_plan_nodes_by_tag(spark)[tag]


def get_shuffle_keys(plan_nodes):
    """Return the key column names of each hash-partitioned shuffle."""
    shuffles = (
        node for node in plan_nodes if node.startswith("Exchange hashpartitioning")
    )
    return sorted(re.findall(r"(\w+)#\d+", node) for node in shuffles)


def test_cleaning_ablation_matches_reference_on_edge_cases(spark):
    train = make_edge_case_rows(1)
    test = make_edge_case_rows(2)
    expected = []
    for name, stop_words in sorted(STOP_LISTS.items()):
        term_counts = [
            len(brute.terms(row[3], stop_words)) for row in filter_usable_rows(train)
        ]
        model = brute.NaiveBayes().learn_all(make_reference_posts(train, stop_words))
        counts = reference_confusion_counts(
            model, make_reference_posts(test, stop_words)
        )
        expected.append((name, sum(term_counts), term_counts.count(0), *counts))
    tables = make_labelled_table(spark, train), make_labelled_table(spark, test)
    assert (
        collect_sorted_tuples(
            experiments.cleaning_ablation(*tables, CLEANING_VARIANTS).drop("accuracy")
        )
        == expected
    )


def test_cleaning_ablation_shuffles_one_row_per_bucket_and_post_at_high_bucket_occupancy(
    spark,
):
    tables = make_unique_word_posts(spark, 60_000), make_unique_word_posts(
        spark, 300
    ).coalesce(2)
    plan_nodes = capture_plan_nodes(
        spark,
        "cleanings",
        lambda: experiments.cleaning_ablation(*tables, CLEANING_VARIANTS),
    )
    large_shuffles = [keys for keys in get_shuffle_keys(plan_nodes) if keys != ["way"]]
    assert large_shuffles == [["feature"], ["row_id", "label"]]


@pytest.mark.parametrize(
    "widths, can_broadcast", [((1, 3, 20), True), ((14, 24), True), ((3, 12), False)]
)
def test_hash_width_sweep_matches_reference_on_edge_cases(
    spark, monkeypatch, widths, can_broadcast
):
    if not can_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    train = make_edge_case_rows(1)
    test = make_edge_case_rows(2)
    expected = []
    for bits in widths:
        model = brute.NaiveBayes(bits=bits).learn_all(
            make_reference_posts(train, bits=bits)
        )
        counts = reference_confusion_counts(
            model, make_reference_posts(test, bits=bits)
        )
        expected.append((bits, len(model.mass[0] | model.mass[4]), *counts))
    tables = make_labelled_table(spark, train), make_labelled_table(spark, test)
    assert (
        collect_sorted_tuples(
            experiments.hash_width_sweep(*tables, (), widths).drop("accuracy")
        )
        == expected
    )


def test_hash_width_sweep_avoids_shuffling_test_features_and_per_width_sums_at_scale(
    spark,
):
    tables = make_unique_word_posts(spark, 60_000), make_unique_word_posts(
        spark, 300
    ).coalesce(2)
    plan_nodes = capture_plan_nodes(
        spark,
        "widths",
        lambda: experiments.hash_width_sweep(*tables, (), (12, 14, 16, 18, 20)),
    )
    large_shuffles = [
        keys for keys in get_shuffle_keys(plan_nodes) if keys != ["feature_bits"]
    ]
    assert set(map(tuple, large_shuffles)) == {
        ("bits", "feature"),
        ("lane",),
        ("row_id", "label"),
    }


@pytest.mark.parametrize("max_sorted_rows", [ranking.MAX_SORTED_ROWS, 1])
def test_batch_size_sweep_matches_reference_on_edge_cases(
    spark, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", max_sorted_rows)
    monkeypatch.setattr(rebatching, "MIN_SEGMENT_ROWS", 1)
    monkeypatch.setattr(rebatching, "STRETCH_BITS", 2)
    sparse_id_rows = [
        (-(2**50), 2, 4, "good"),
        (7, 2, 0, None),
        (2**50, 2, 0, "bad"),
        (0, 3, 4, ""),
    ]
    rows = [
        row for row in make_edge_case_rows(3) + sparse_id_rows if row[2] is not None
    ]
    # Rows with a null id, batch or text keep their sort position but are not trained on or scored.
    rows.sort(key=lambda row: [(key is not None, key) for key in (row[1], row[0])])

    def make_non_null_posts(input_rows):
        return make_reference_posts([row for row in input_rows if None not in row])

    expected = []
    for size in (2, 3):
        for step, start in enumerate(range(size, len(rows), size), 2):
            model = brute.NaiveBayes().learn_all(make_non_null_posts(rows[:start]))
            if batch := make_non_null_posts(rows[start : start + size]):
                expected.append((size, step, len(batch), model.n_correct(batch)))
    actual = rebatching.sweep_batch_sizes(
        create_small_table(spark, rows[::-1], POSTS_SCHEMA), (), (2, 3)
    )
    assert (
        collect_sorted_tuples(actual, "batch_size", "step", "n_rows", "n_correct")
        == expected
    )


def test_batch_size_sweep_reads_each_post_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        n_read.add(1)
        return row

    rows = filter_usable_rows(make_edge_case_rows(4))
    posts = spark.sparkContext.parallelize(rows, 2).map(count_read).toDF(POSTS_SCHEMA)
    assert rebatching.sweep_batch_sizes(posts, (), (10,)).collect()
    assert n_read.value == len(rows)


def test_batch_size_sweep_shuffles_posts_not_exploded_features(
    spark, monkeypatch, handmade_dir
):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(rebatching, "checkpoint", checkpoint_spy)
    posts = read_posts(spark, f"{handmade_dir}/train_tweets.parquet").filter(
        is_labelled()
    )
    rebatching.sweep_batch_sizes(posts, (), (10,))
    plan_above_union, union, _ = plans[-1].partition("Union")
    assert union and re.findall(r"Exchange \w+\((\w+)", plan_above_union) == [
        "batch_size"
    ]
