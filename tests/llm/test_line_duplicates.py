from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from moodmill.llm import edit_distance, line_duplicates
from moodmill.llm.edit_distance import (
    banded_distance,
    is_within_distance,
    may_be_within_distance,
    parity_signature,
)
from moodmill.llm.line_duplicates import remove_repeated_lines
from moodmill.storage.staging import Workspace, workspace
from moodmill.storage.tables import create_small_table
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    levenshtein,
    random_words,
    collect_sorted_rows,
    smallest_reachable,
)

LETTERS = "abcdefgh é😀"


def apply_random_edits(rng, text, num_edits, alphabet=LETTERS):
    for _ in range(num_edits):
        pos, (removed, added) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * added + text[pos + removed :]
    return text


def reference_line_duplicates(rows, max_edits, min_chars):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(line, (doc_id, line_no))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(
            (line for line in first_seen if len(line) >= min_chars), 2
        )
        for allowed_edits in [max(max_edits, len(a) // 20, len(b) // 20)]
        if abs(len(a) - len(b)) <= allowed_edits and levenshtein(a, b) <= allowed_edits
    ]
    representatives = smallest_reachable(first_seen.values(), edges)
    for doc_id, text in rows:
        lines = [
            (n, line, representatives[first_seen[line]])
            for n, line in enumerate(text.split("\n"))
        ]
        deduplicated_text = "\n".join(
            line for n, line, canonical in lines if canonical == (doc_id, n)
        )
        yield doc_id, deduplicated_text, [
            (n, *canonical) for n, _, canonical in lines if canonical != (doc_id, n)
        ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_and_prefilter_has_no_false_negatives(
    spark, max_edits
):
    rng = Random(max_edits)
    pairs = [("", ""), ("", "ab"), ("a", "")]
    for alphabet in ["ab", LETTERS] * 500:
        text = "".join(rng.choices(alphabet, k=rng.randrange(90)))
        pairs.append((text, apply_random_edits(rng, text, rng.randrange(8), alphabet)))
    a, b = F.col("a"), F.col("b")
    length_diff = F.abs(F.length(a) - F.length(b))
    prefilter = may_be_within_distance(
        parity_signature(a), parity_signature(b), length_diff, max_edits
    )
    pairs_df = create_small_table(spark, pairs, "a string, b string")
    distances_df = pairs_df.select(a, b, banded_distance(a, b, max_edits), prefilter)
    for x, y, distance, passed in distances_df.collect():
        assert distance == min(levenshtein(x, y), max_edits + 1), (x, y)
        assert passed or distance > max_edits


def assert_matches_reference(spark, max_edits):
    rng = Random(max_edits)
    base_lines = [
        "".join(rng.choices(LETTERS, k=length))
        for length in (8, 16, 31, 32, 47, 49, 70)
    ]
    lines = [
        apply_random_edits(rng, base, rng.randrange(2 * max_edits + 2))
        for base in base_lines * 30
    ]
    rng.shuffle(lines)
    rows = [(n - 20, "\n".join(lines[n::50])) for n in range(50)]
    actual = remove_repeated_lines(
        make_documents(spark, rows), max_edits, min_chars=16
    ).collect()
    assert sorted(
        (row.doc_id, row.text, [*map(tuple, row.removed)]) for row in actual
    ) == sorted(reference_line_duplicates(rows, max_edits, 16))


def test_short_posting_lists_match_brute_force(spark):
    assert_matches_reference(spark, max_edits=3)


def test_tiled_long_posting_lists_match_brute_force(
    spark, monkeypatch, either_join_plan
):
    monkeypatch.setattr(line_duplicates, "SHORT_LIST", 4)
    monkeypatch.setattr(line_duplicates, "TILE_LINES", 3)
    assert_matches_reference(spark, max_edits=2)


@pytest.mark.parametrize("anchor_chars", [2, edit_distance.ANCHOR_CHARS])
def test_a_band_per_row_agrees_with_levenshtein(spark, monkeypatch, anchor_chars):
    monkeypatch.setattr(edit_distance, "ANCHOR_CHARS", anchor_chars)
    rng = Random(1)
    pairs = []
    for alphabet in ["ab", LETTERS] * 300:
        text = "".join(rng.choices(alphabet, k=rng.randrange(70)))
        edited_text = apply_random_edits(rng, text, rng.randrange(12), alphabet)
        pairs.append((text, edited_text, rng.randrange(9)))
    pairs_df = create_small_table(spark, pairs, "a string, b string, edits int")
    for a, b, edits, actual in pairs_df.select(
        "*", is_within_distance(*map(F.col, pairs_df.columns))
    ).collect():
        assert actual == (levenshtein(a, b) <= edits), (a, b, edits)


@pytest.mark.parametrize("anchor_chars", [2, edit_distance.ANCHOR_CHARS])
def test_long_line_fast_paths_agree_with_levenshtein(spark, monkeypatch, anchor_chars):
    monkeypatch.setattr(edit_distance, "DIRECT_CHARS", 0)
    test_a_band_per_row_agrees_with_levenshtein(spark, monkeypatch, anchor_chars)


def test_long_lines_allow_one_edit_per_twenty_characters(spark):
    # The lines and their corrupted copies are synthetic.
    rng = Random(2)
    words = random_words(rng, 70)
    cases = [(" ".join(words), " ".join([*words[:30], "different", *words[31:]]), 1)]
    for length in [*range(40, 420, 3), 1_000, 2_500]:
        for edit_type, excess in product(("replace", "insert", "delete"), (0, 1)):
            line = rng.choices(LETTERS, k=length)
            num_edits = length // 20 + excess
            evenly_spaced = [n * length // num_edits for n in range(num_edits)]
            positions = rng.choice(
                [evenly_spaced, range(num_edits), rng.sample(range(length), num_edits)]
            )
            replacement = "#" if edit_type == "replace" else ""
            pair = "".join(line), "".join(
                replacement if n in positions else c for n, c in enumerate(line)
            )
            cases.append((*(pair[::-1] if edit_type == "insert" else pair), 1 - excess))
    rows = [(n, f"{first}\n{second}") for n, (first, second, _) in enumerate(cases)]
    result_df = remove_repeated_lines(make_documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == sort_rows(
        enumerate(n for *_, n in cases)
    )


def test_lines_that_share_only_a_phrase_are_not_compared(spark):
    # The lines are synthetic.
    rng = Random(3)
    lines = [
        "as was said before: " + "".join(rng.choices(LETTERS, k=380))
        for _ in range(200)
    ]
    lines.append(apply_random_edits(rng, lines[0], 15))
    rows = [(number, line, len(line)) for number, line in enumerate(lines)]
    lines_df = create_small_table(spark, rows, "number long, line string, length int")
    with workspace(spark, "phrases") as staging:
        postings_df = line_duplicates._build_postings(
            lines_df, line_duplicates._EditThreshold(2, 32, 5), staging
        )
        assert {row.number for row in postings_df.collect()} == {0, 200}


def test_verifies_each_near_duplicate_once_and_skips_incidental_matches(
    spark, monkeypatch
):
    # The lines and their corrupted copies are synthetic.
    original_store = Workspace.store
    candidate_counts = []

    def spy_store(staging, df, purpose):
        stored_df = original_store(staging, df, purpose)
        candidate_counts.append(stored_df.count() if purpose == "candidates" else 0)
        return stored_df

    monkeypatch.setattr(Workspace, "store", spy_store)
    original, *others = ("".join(Random(n).choices(LETTERS, k=400)) for n in range(21))
    near_duplicates = [
        f"{original[:pos]}#{original[pos + 1 :]}" for pos in range(3, 160, 16)
    ]
    unrelated = [f"{line[:72]}as it has been said, too{line[96:]}" for line in others]
    rows = list(enumerate([original, *near_duplicates, *unrelated]))
    result_df = remove_repeated_lines(make_documents(spark, rows)).filter(
        "n_removed > 0"
    )
    assert collect_sorted_rows(result_df, "doc_id") == sort_rows(
        (n + 1,) for n in range(len(near_duplicates))
    )
    assert sum(candidate_counts) == len(near_duplicates)


def test_detects_near_duplicates_with_any_two_intact_segments(spark):
    # The lines and their corrupted copies are synthetic.
    rng, texts = Random(5), []
    for _, _, length, segments, width in line_duplicates._EditThreshold(
        2, 32, 5
    ).layouts(200):
        starts = [n * width for n in range((segments + 1) // 2)]
        starts += [length - (n + 1) * width for n in range(segments // 2)]
        for edited_starts, replacement in product(
            combinations(starts, segments - 2), ("#", "")
        ):
            line = [chr(0x4E00 + code) for code in rng.choices(range(2_000), k=length)]
            positions = {start + rng.randrange(width) for start in edited_starts}
            edited_line = [
                replacement if n in positions else character
                for n, character in enumerate(line)
            ]
            texts.append("".join([*line, "\n", *edited_line]))
    result_df = remove_repeated_lines(make_documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(result_df, "n_removed") == [(1,)] * len(texts)


def test_narrow_sharded_zones_find_all_lines_regardless_of_edit_positions(
    spark, monkeypatch
):
    # The lines and their corrupted copies are synthetic.
    monkeypatch.setattr(line_duplicates, "PARTITION_SEGMENTS", 4_000)
    monkeypatch.setattr(line_duplicates, "MAX_HASHED_SEGMENTS", 2_000)
    rng, lines = Random(4), []
    for length in (36, 46, 62, 78, 126) * 2_000:
        line = "".join(
            chr(0x4E00 + code) for code in rng.choices(range(2_000), k=length)
        )
        lines += [line, apply_random_edits(rng, line, max(2, length // 20))]
    rows = [(number, line, len(line)) for number, line in enumerate(lines)]
    lines_df = create_small_table(spark, rows, "number long, line string, length int")
    with workspace(spark, "placings") as staging:
        lines_df = staging.store(lines_df, "lines")
        postings_df = line_duplicates._build_postings(
            lines_df, line_duplicates._EditThreshold(2, 32, 5), staging
        )
        assert postings_df.select("number").distinct().count() == len(lines)


def test_segments_and_probes_share_one_text_shuffle(spark, monkeypatch):
    original_store = Workspace.store
    shuffle_counts = []

    def spy_store(staging, df, purpose):
        if purpose == "hits":
            df.collect()
            plan_lines = (
                get_physical_plan(df).partition("== Initial Plan ==")[0].splitlines()
            )
            shuffle_counts.append(
                sum("REPARTITION_BY_NUM" in s and "Reused" not in s for s in plan_lines)
            )
        return original_store(staging, df, purpose)

    monkeypatch.setattr(Workspace, "store", spy_store)
    # Some lines must match, or Spark optimizes the plan to an empty relation.
    rows = [
        (n, "".join(Random(n // 2).choices(LETTERS, k=400)), 400) for n in range(20)
    ]
    lines_df = create_small_table(spark, rows, "number long, line string, length int")
    with workspace(spark, "shuffles") as staging:
        lines_df = staging.store(lines_df, "lines")
        line_duplicates._build_postings(
            lines_df, line_duplicates._EditThreshold(2, 32, 5), staging
        )
    assert set(shuffle_counts) == {1}


@pytest.mark.parametrize("lines", [10, 10**6, 10**8])
def test_hashed_segments_per_partition_stay_bounded_as_line_count_grows(lines):
    partition_loads = Counter()
    layouts = [
        Row(layout=400, segments=24, lines=lines),
        Row(layout=450, segments=27, lines=lines),
    ]
    for partition, _, zone, last, _, shards in line_duplicates._assign_segment_zones(
        layouts, False, 8
    ):
        partition_loads[partition] += (last - zone + 1) * lines // shards
    assert partition_loads.total() == (12 + 14) * lines
    assert max(partition_loads.values()) <= line_duplicates.MAX_HASHED_SEGMENTS


def test_handles_nulls_blank_lines_duplicate_ids_and_long_lines(spark):
    long_line = "".join(Random(0).choices(LETTERS, k=200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "same\n\n \nsame\n\nother"),
        (4, "twice\nsame"),
        (4, "twice\nsame"),
        (None, "same\nunclaimed"),
        (5, "unclaimed"),
        (6, f"<{long_line}>"),
        (7, f"({long_line})\nrest"),
    ]
    result_df = remove_repeated_lines(make_documents(spark, rows), carry=("label",))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "n_removed"
    ) == sort_rows(
        [
            (1, None, 0, 0),
            (2, "", 1, 0),
            (3, "same\n\n \n\nother", 6, 1),
            (4, "twice", 2, 1),
            (4, "twice", 2, 1),
            (None, "same\nunclaimed", 2, 0),
            (5, "unclaimed", 1, 0),
            (6, f"<{long_line}>", 1, 0),
            (7, "rest", 2, 1),
        ]
    )
    assert result_df.columns[-1] == "label"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).count() == 0


def make_line_variants(rng, words, count, max_changes):
    """Yield synthetic variants of a line with randomly replaced words."""
    for _ in range(count):
        changed_indices = rng.sample(range(len(words)), rng.randint(1, max_changes))
        yield " ".join(
            (
                "".join(rng.choices("stuvwxyz", k=rng.randint(1, 4)))
                if n in changed_indices
                else word
            )
            for n, word in enumerate(words)
        )


def random_short_words(rng, count):
    return [
        "".join(rng.choices("abcdefghé😀", k=rng.randint(2, 4))) for _ in range(count)
    ]


def test_line_variants_produce_no_posting_entries_and_linear_candidate_count(
    spark, monkeypatch
):
    original_store = Workspace.store
    row_counts = Counter()

    def spy_store(staging, df, purpose):
        stored_df = original_store(staging, df, purpose)
        row_counts[purpose] += (
            stored_df.count() if purpose in ("entries", "candidates") else 0
        )
        return stored_df

    monkeypatch.setattr(Workspace, "store", spy_store)
    rng = Random(6)
    rows = list(enumerate(make_line_variants(rng, random_short_words(rng, 60), 200, 6)))
    result_df = remove_repeated_lines(make_documents(spark, rows))
    assert 0 < result_df.filter("n_removed > 0").count() < len(rows) - 20
    assert row_counts["entries"] == 0
    assert row_counts["candidates"] <= 2 * len(rows)


def test_family_members_and_non_members_match_brute_force(
    spark, monkeypatch, either_join_plan
):
    # This strict similarity threshold excludes many variants from families, so the search must find them.
    monkeypatch.setattr("moodmill.llm.line_families.MIN_LIKENESS", 0.87)
    monkeypatch.setattr(line_duplicates, "SHORT_LIST", 8)
    monkeypatch.setattr(line_duplicates, "FAMILY_TILE_LINES", 5)
    rng = Random(7)
    lines = [
        line
        for n in (14, 20, 28)
        for line in make_line_variants(rng, random_short_words(rng, n), 32, 3)
    ]
    lines += [apply_random_edits(rng, line, 3) for line in lines[::4]]
    rows = list(enumerate(lines))
    actual = remove_repeated_lines(make_documents(spark, rows)).collect()
    assert sorted(
        (row.doc_id, row.text, [*map(tuple, row.removed)]) for row in actual
    ) == sorted(reference_line_duplicates(rows, 2, 32))


def test_rejects_unrelated_long_lines_without_computing_distance(spark, monkeypatch):
    def failing_distance(a, b, edits):
        return F.raise_error(F.format_string("compared with a band of %d", edits)).cast(
            "int"
        )

    monkeypatch.setattr(edit_distance, "_capped_distance", failing_distance)
    # Synthetic pairs: the same words in a different order, and two lines without spaces.
    rng = Random(8)
    words = random_words(rng, 2_000)
    pairs = [
        (" ".join(words), " ".join(rng.sample(words, len(words)))),
        tuple("".join(rng.choices("abcdefghé😀", k=9_000)) for _ in "ab"),
    ]
    a, b = F.col("a"), F.col("b")
    is_match = is_within_distance(a, b, (F.length(a) / 20).cast("int"))
    assert (
        create_small_table(spark, pairs, "a string, b string")
        .filter(is_match)
        .isEmpty()
    )


def test_repeated_phrases_do_not_force_full_comparison_of_long_lines(
    spark, monkeypatch
):
    original_distance = edit_distance._capped_distance

    def length_limited_distance(a, b, edits):
        error = F.raise_error(F.format_string("compared %d characters", F.length(a)))
        return F.when(F.length(a) < 3_000, original_distance(a, b, edits)).otherwise(
            error
        )

    monkeypatch.setattr(edit_distance, "_capped_distance", length_limited_distance)
    # The line and its corrupted copy are synthetic.
    rng = Random(9)
    line = "".join(f"{' '.join(random_short_words(rng, 25))}. " * 4 for _ in range(30))
    pair_df = create_small_table(
        spark,
        [(line, apply_random_edits(rng, line, 40), 600)],
        "a string, b string, n int",
    )
    assert pair_df.select(is_within_distance(*map(F.col, pair_df.columns))).first()[0]


def test_family_distance_bound_prunes_most_distant_pairs_and_keeps_all_matches(spark):
    # The lines and their corrupted copies are synthetic.
    rng = Random(10)
    threshold = line_duplicates._EditThreshold(2, 32, 5)
    original = "".join(rng.choices(LETTERS, k=100))
    lines = [
        apply_random_edits(rng, original, num_edits)
        for num_edits in [*range(12), 20, 40] * 4
    ]
    lines += [apply_random_edits(rng, line, 5) for line in lines[::3]]
    members_df = create_small_table(
        spark,
        [
            (-1, n, n, 0, 1.0, 1 + (n == 0), line, len(line))
            for n, line in enumerate(lines)
        ],
        "group long, member long, label long, head long, likeness double, copies long, "
        "line string, length int",
    )
    allowed_edits = threshold.edits(F.greatest("x.length", "y.length"))
    with workspace(spark, "radii") as staging:
        members_df = staging.store(
            line_duplicates._with_distance_stats(members_df, threshold, staging),
            "members",
        )
        pairs_df = (
            members_df.alias("x")
            .join(members_df.alias("y"), "group")
            .filter("x.member < y.member")
        )
        pairs_df = pairs_df.select(
            "x.line",
            "y.line",
            allowed_edits,
            line_duplicates._exceeds_distance_bound(allowed_edits),
        )
        outcome_counts = Counter(
            (levenshtein(a, b) > n, is_pruned)
            for a, b, n, is_pruned in pairs_df.collect()
        )
    assert outcome_counts[False, False] > 0 == outcome_counts[False, True]
    assert outcome_counts[True, True] > outcome_counts[True, False]
