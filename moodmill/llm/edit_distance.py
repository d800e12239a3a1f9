"""Bounded edit distance over Unicode code points, implemented as Spark SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30

# Length, in code points, of the common substrings (anchors) used to align and segment two strings.
ANCHOR_CHARS = 16

# Maximum anchor drift, as a fraction of the distance from the previous anchor. A wider search
# window often matches the wrong occurrence of the same words.
ANCHOR_DRIFT = 1 / 8

# Number of character histogram buckets. Characters are bucketed by code point modulo this value.
CHARACTER_CLASSES = 32

# Segment length, in code points, at which unrelated strings have few segments in common.
PIECE_CHARS = 8

# Up to this length, computing the distance directly is cheaper than prefiltering.
DIRECT_CHARS = 1_000

# Step sizes, in code points, for the common prefix and suffix search. Any untrimmed remainder
# affects only performance.
TRIM_STEPS = (16_384, 4_096, 1_024, 512, 256, 128, 64, 32, 16, 8)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _split_chars(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "")
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of arrays `a` and `b`, then reverse so a second call strips the suffix."""
    a, b = pair["a"], pair["b"]
    mismatch = F.array_position(
        F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False
    ).cast("int")

    def slice_and_reverse(mismatch_pos: Column) -> Column:
        start = F.when(mismatch_pos > 0, mismatch_pos).otherwise(F.size(a) + 1)
        return F.struct(
            *(
                F.reverse(F.slice(pair[s], start, F.size(pair[s]))).alias(s)
                for s in "ab"
            )
        )

    return _let(mismatch, slice_and_reverse)


def _myers_banded_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Run Myers' bit-vector algorithm on a diagonal band (Hyyrö 2003), one step per element of `b`.

    Bit t represents the cell t - max_edits rows below the main diagonal. `vp` and `vn` (the `up` and
    `down` state fields) mark vertical deltas of +1 and -1, and `d0` marks diagonal deltas of zero.
    `distance` tracks the diagonal that ends in the last cell and never decreases.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = F.size(a) - F.size(b)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"up": vp, "down": vn, "distance": distance}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def bitwise_nor(x: Column, y: Column) -> Column:
        return x.bitwiseOR(y).bitwiseXOR(band_mask)

    def step(state: Column, col_idx: Column) -> Column:
        vp = state["up"]
        vn = state["down"]
        distance = state["distance"]
        match_mask = sum(
            F.when(
                F.get(a, col_idx + (bit - max_edits)) == F.get(b, col_idx), 1 << bit
            ).otherwise(0)
            for bit in range(band_width)
        )

        def compute_d0(eq: Column) -> Column:
            carry_bits = (eq.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carry_bits.bitwiseOR(eq).bitwiseOR(vn).bitwiseAND(band_mask)

        def advance_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            d0_shifted = F.shiftright(d0, 1)
            return make_state(
                vp.bitwiseAND(d0).bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                distance + 1 - F.getbit(d0, length_diff + max_edits),
            )

        next_state = _let(_let(match_mask.cast("long"), compute_d0), advance_state)
        return F.when(distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        F.lit(band_mask ^ above_first_row), F.lit(above_first_row), F.abs(length_diff)
    )
    return F.aggregate(F.transform(b, lambda _, col_idx: col_idx), initial_state, step)[
        "distance"
    ]


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two non-null strings, capped at `max_edits + 1`."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be between 0 and {MAX_EDITS}")
    pair = F.struct(_split_chars(left).alias("a"), _split_chars(right).alias("b"))
    trimmed_pair = _let(
        _let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    distance = _let(
        trimmed_pair, lambda p: _myers_banded_distance(p["a"], p["b"], max_edits)
    )
    return F.least(distance, F.lit(max_edits + 1)).cast("int")


def _capped_distance(a: Column, b: Column, edits: Column) -> Column:
    """Call Spark's `levenshtein` with threshold `edits`, returning `edits + 1` instead of -1."""
    return F.pmod(F.call_function("levenshtein", a, b, edits), edits + 2)


def _anchored_distance_upper_bound(a: Column, b: Column, edits: Column) -> Column:
    """Upper-bound the distance by splitting at common anchors. Results above `edits` are inconclusive."""

    def make_state(pos_a: Column, pos_b: Column, cost: Column) -> Column:
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), cost.alias("cost"))

    def add_segment(state: Column, pos_a: Column, pos_b: Column) -> Column:
        segment_a = F.substring(a, state["a"] + 1, pos_a - state["a"])
        segment_b = F.substring(b, state["b"] + 1, pos_b - state["b"])
        cost = F.when(segment_a == segment_b, 0).otherwise(
            _capped_distance(segment_a, segment_b, edits)
        )
        return make_state(pos_a, pos_b, state["cost"] + cost)

    def step(state: Column, pos_a: Column) -> Column:
        drift = F.least(((pos_a - state["a"]) * ANCHOR_DRIFT).cast("int"), edits)
        window_start = state["b"] + pos_a - state["a"] - drift
        search_window = F.substring(b, window_start + 1, 2 * drift + ANCHOR_CHARS)
        match_pos = F.instr(search_window, F.substring(a, pos_a + 1, ANCHOR_CHARS))
        next_state = _let(
            match_pos,
            lambda n: F.when(n > 0, add_segment(state, pos_a, window_start + n - 1)),
        )
        return F.coalesce(F.when(state["cost"] <= edits, next_state), state)

    zero = F.lit(0)
    stride = (2 * F.sqrt(F.length(a)) + 1).cast("int")
    return F.aggregate(
        F.sequence(zero, F.greatest(F.length(a) - ANCHOR_CHARS, zero), stride),
        make_state(zero, zero, zero),
        step,
        lambda state: add_segment(state, F.length(a), F.length(b))["cost"],
    )


def _count_unshared_words(a: Column, b: Column) -> Column:
    """Count distinct words in only one string. An edit adds at most three, by a word split or merge."""

    def count_symmetric_difference(words: Column) -> Column:
        x, y = words[0], words[1]
        return F.size(F.array_except(x, y)) + F.size(F.array_except(y, x))

    return _let(F.array(F.split(a, " "), F.split(b, " ")), count_symmetric_difference)


def _count_missing_segments(a: Column, b: Column) -> Column:
    """Count distinct non-overlapping segments of `a` missing from `b`. An edit affects at most one."""

    def split_segments(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(rf"(?s)\G.{{{PIECE_CHARS}}}"), 0)

    b_ngrams = F.concat(
        *(split_segments(F.substr(b, F.lit(n + 1))) for n in range(PIECE_CHARS))
    )
    return F.size(F.array_except(split_segments(a), b_ngrams))


def _trim_common_affixes(left: Column, right: Column) -> Column:
    """Trim most of the common prefix and suffix from both strings, preserving their edit distance."""

    def find_affix_length(
        pair: Column, get_affix: Callable, has_affix: Callable
    ) -> Column:
        def step(length: Column, step_size: Column) -> Column:
            is_common = (length + step_size <= max_length) & has_affix(
                pair[1], get_affix(pair[0], length + step_size)
            )
            return F.when(is_common, length + step_size).otherwise(length)

        max_length = F.octet_length(pair[0])
        return F.length(
            get_affix(pair[0], F.aggregate(F.lit(list(TRIM_STEPS)), F.lit(0), step))
        )

    def trim_prefix(pair: Column) -> Column:
        prefix_length = find_affix_length(pair, F.left, F.startswith)
        return _let(
            prefix_length,
            lambda n: F.transform(pair, lambda text: F.substr(text, n + 1)),
        )

    def trim_suffix(pair: Column) -> Column:
        suffix_length = find_affix_length(pair, F.right, F.endswith)
        return _let(
            suffix_length,
            lambda n: F.transform(pair, lambda t: F.left(t, F.length(t) - n)),
        )

    return _let(_let(F.array(left, right), trim_prefix), trim_suffix)


def is_within_distance(left: Column, right: Column, edits: Column) -> Column:
    """Check whether two non-null strings are within edit distance `edits`, for any band width.

    The common prefix and suffix are trimmed first. If the remainder is long, word and segment
    filters reject unrelated pairs in linear time, and the anchored upper bound accepts most similar
    pairs. All other pairs fall back to a full Levenshtein comparison.
    """

    def check_pair(pair: Column) -> Column:
        a, b = pair[0], pair[1]
        is_long = F.length(a) > DIRECT_CHARS
        passes_filters = (_count_unshared_words(a, b) <= 3 * edits) & (
            _count_missing_segments(a, b) <= edits
        )
        is_candidate = ~is_long | passes_filters
        passes_upper_bound = is_long & (
            _anchored_distance_upper_bound(a, b, edits) <= edits
        )
        return is_candidate & (
            passes_upper_bound | (_capped_distance(a, b, edits) <= edits)
        )

    return _let(_trim_common_affixes(left, right), check_pair)


def radius(
    text: Column, centre: Column, exact_above: Column, max_distance: Column
) -> Column:
    """Return the edit distance from `text` to `centre`, capped at `max_distance + 1`.

    Results up to `exact_above` may be overestimates, which avoids most of the computation. Given
    the same `centre` and `max_distance`, two texts whose radii differ by more than `exact_above`
    are at least that far apart.
    """

    def compute_distance(pair: Column) -> Column:
        exact_distance = _capped_distance(pair[0], pair[1], max_distance)
        upper_bound = _anchored_distance_upper_bound(pair[0], pair[1], exact_above)
        return _let(
            upper_bound, lambda n: F.when(n <= exact_above, n).otherwise(exact_distance)
        )

    return _let(_trim_common_affixes(text, centre), compute_distance)


def character_counts(text: Column) -> Column:
    """Return a character histogram of `text` with `CHARACTER_CLASSES` buckets."""

    def build_histogram(buckets: Column) -> Column:
        bucket_ids = F.sequence(F.lit(0), F.lit(CHARACTER_CLASSES - 1))
        return F.transform(
            bucket_ids, lambda n: F.size(buckets) - F.size(F.array_remove(buckets, n))
        )

    return _let(
        F.transform(_split_chars(text), lambda c: F.ascii(c) % CHARACTER_CLASSES),
        build_histogram,
    )


def distance_lower_bound(left: Column, right: Column, length_diff: Column) -> Column:
    """Return a lower bound on the edit distance from two `character_counts` histograms.

    A substitution changes two counts by one, while an insertion or deletion changes only one. At
    least `length_diff` insertions or deletions are required.
    """
    count_diffs = F.zip_with(left, right, lambda x, y: F.abs(x - y))
    return F.aggregate(count_diffs, length_diff, lambda acc, x: acc + x) / 2


def parity_signature(text: Column) -> Column:
    """Return two 64-bit masks marking the character and bigram hash buckets with odd counts."""

    def compute_parity(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            one - 1,
            lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", one, h)),
        )

    def build_signature(codes: Column) -> Column:
        bigram_hashes = F.zip_with(
            codes, F.slice(codes, 2, F.size(codes)), lambda x, y: F.hash(x, y)
        )
        return F.struct(
            compute_parity(codes).alias("singles"),
            compute_parity(bigram_hashes).alias("pairs"),
        )

    return _let(
        F.transform(_split_chars(text), lambda character: F.ascii(character)),
        build_signature,
    )


def may_be_within_distance(
    left: Column, right: Column, length_diff: Column, max_edits: int | Column
) -> Column:
    """Prefilter by parity signature, returning false only if the distance exceeds `max_edits`.

    A substitution flips at most two character bits and four bigram bits, while an insertion or
    deletion flips one fewer of each. At least `length_diff` insertions or deletions are required.
    """
    char_flips, bigram_flips = (
        F.bit_count(left[s].bitwiseXOR(right[s])) for s in ("singles", "pairs")
    )
    return (
        (length_diff <= max_edits)
        & (char_flips + length_diff <= 2 * max_edits)
        & (bigram_flips + length_diff <= 4 * max_edits)
    )
