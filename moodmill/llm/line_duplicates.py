"""Exact and near-duplicate line removal using only built-in Spark SQL functions.

This implements the partition-based edit similarity join of Li et al. (Pass-Join, 2011). The edit
threshold grows with line length. Each line is split into k + 2 disjoint segments, where k is the
threshold of its length bucket. Any similar line must contain one of these segments unchanged and
near its original position, along with half of the preceding segment, called its *context* (the
pigeonring principle of Qin and Xiao, 2018). Unrelated lines often share a segment, but rarely its
context too. Lines are indexed in posting lists by segment and context. Similar lines either match
on two segments or share a prefix or suffix; only these candidate pairs are joined to their text
and verified with a banded edit distance.

Exact duplicates are collapsed before the join. A line has roughly one probe substring per
character, so probes are never shuffled: search windows are sent to the partition that holds the
segments and expanded into probes there. The first pass compares each line with its most frequent
match in the short posting lists and with the most frequent line (the pivot) of each of its long
posting lists. The second pass compares only pairs that are still in different clusters; long
posting lists generate these pairs in tiles of bounded size.

Large groups of variants of one line form a *family*, and the segment search ignores matches within
a family. Each member is compared with the family's two most representative lines. Members left
outside the family's largest cluster are then paired once with every other member, which is
quadratic in their number. Character counts and distances from a central line prune many of these
pairs before the text is compared.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from moodmill.llm.components import connected_components
from moodmill.llm.edit_distance import (
    banded_distance,
    character_counts,
    distance_lower_bound,
    is_within_distance,
    may_be_within_distance,
    parity_signature,
    radius,
)
from moodmill.llm.line_families import find_families
from moodmill.llm.tiles import tile_skewed_groups
from moodmill.operators.joins import broadcast_if_small, skew_aware_join
from moodmill.storage.staging import (
    SINGLE_PARTITION_BYTES,
    Workspace,
    changed_settings,
    get_shuffle_partitions,
    store,
    workspace,
)
from moodmill.storage.tables import create_small_table

# Lines in the same length bucket share a segment layout, which eliminates most probes.
# A bucket spans this many code points or this fraction of the length, whichever is larger.
LENGTH_STEP = 16
STEP_SHARE = 1 / 8

# Above this limit, segments are so short that nearly every pair becomes a candidate.
MAX_EDIT_PERCENT = 25

# Adjacent segments are searched together as a zone. Zones are widened to limit their number.
ZONE_SEGMENTS = 8
MAX_ZONES = 8

# Target and maximum number of segments hashed per partition. Zones are narrowed to fit.
PARTITION_SEGMENTS = 500_000
MAX_HASHED_SEGMENTS = 2_500_000

# Maximum line length for signatures. Longer lines allow too many edits for signatures to prune.
SIGNED_CHARS = 128

# Maximum posting list size for a direct self-join, and the side length of a tile in lines.
SHORT_LIST = 32
TILE_LINES = 512

# Family tiles are smaller because they compare text, which is much slower than generating pairs.
FAMILY_TILE_LINES = 48

# Minimum clusters in a family for per-member distance stats to cost less than the pairs they prune.
MEASURED_FROM = 16

# Distances from a family's centre are computed up to this multiple of the centre's edit threshold.
RADIUS_REACH = 3

# Long posting lists tracked per line, used to skip pairs already generated by an earlier list.
REMEMBERED_LISTS = 4

# Avoid reshuffling tables already partitioned by a subset of the join keys. Null filter inference
# is disabled because a filter on only one side of a self-join would prevent exchange reuse.
JOINS_IN_PLACE = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# The text hash distinguishes rows with the same id.
DOCUMENT_KEY = ["doc_id", "text_hash"]
PAIR = ["a", "b", "edits"]
ENTRY = ["member", "family", "is_segment", "length", "signature"]
TILE = ["group", "tile_row", "tile_column"]
LAYOUT_SCHEMA = "layout int, shortest int, longest int, segments int, width int"
ZONE_SCHEMA = "part int, layout int, zone int, last int, shard int, shards int"
REMOVED_TYPE = "array<struct<line_no int, kept_doc_id long, kept_line_no int>>"


class _EditThreshold(NamedTuple):
    """Edit distance threshold for treating two lines as near duplicates."""

    max_edits: int
    min_chars: int
    edit_percent: int

    def edits(self, longer_length: Column) -> Column:
        relative_edits = F.floor(
            longer_length.cast("long") * self.edit_percent / 100
        ).cast("int")
        return F.greatest(relative_edits, F.lit(self.max_edits))

    def links(self, a: Column, b: Column, edits: Column) -> Column:
        base_edits = self.max_edits
        is_similar = banded_distance(a, b, base_edits) <= base_edits
        return F.when(edits == base_edits, is_similar).otherwise(
            is_within_distance(a, b, edits)
        )

    def layouts(self, max_length: int) -> Iterator[tuple[int, ...]]:
        """Yield a `LAYOUT_SCHEMA` row for each length bucket, from `layout` to `longest`.

        `shortest` is the minimum length of a line that can match a line in the bucket.
        """

        def get_allowed_edits(length: int) -> int:
            return max(length * self.edit_percent // 100, self.max_edits)

        start = self.min_chars
        while start <= max_length:
            end = start + max(LENGTH_STEP, int(start * STEP_SHARE)) - 1
            num_segments = get_allowed_edits(end) + 2
            yield start, start - get_allowed_edits(
                start
            ), end, num_segments, start // num_segments
            start = end + 1

    def narrowest_segment(self) -> int:
        return min(width for *_, width in self.layouts(2**31))


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank `line` with its position (`place`) and a 128-bit `digest`."""
    lines = documents.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(
        F.col("doc_id").isNotNull() & F.col("line").rlike(r"\S")
    ).select(
        F.struct("doc_id", "line_no", "text_hash").alias("place"),
        F.unhex(F.md5("line")).alias("digest"),
        "line",
    )


def _with_family(lines: DataFrame, families: DataFrame | None) -> DataFrame:
    """Add the `family` column, which is null for most lines."""
    if families is None:
        return lines.withColumn("family", F.lit(None).cast("long"))
    return lines.join(
        broadcast_if_small(families.select("number", "family")), "number", "left"
    )


def _assign_segment_zones(
    layouts: Sequence[Row], from_end: bool, min_partitions: int
) -> list[tuple[int, ...]]:
    """Assign the segments indexed from one end to partitions, returning `ZONE_SCHEMA` rows.

    Each row of `layouts` includes its line count (`lines`). A layout with too many lines to hash
    one segment per line is split into `shards`, and every line probes every shard.
    """
    total_segments = sum(layout.lines * layout.segments for layout in layouts) / 2
    capacity = min(PARTITION_SEGMENTS, total_segments / min_partitions)
    zones, partition_id, partition_size = [], 0, 0
    for layout in layouts:
        num_segments = (layout.segments + (not from_end)) // 2
        num_shards = math.ceil(layout.lines / MAX_HASHED_SEGMENTS)
        # Single-segment zones are a last resort because their search windows mostly overlap.
        min_step = 2 if 2 * layout.lines <= MAX_HASHED_SEGMENTS else 1
        max_step = max(ZONE_SEGMENTS, math.ceil(num_segments / MAX_ZONES))
        step = max(min_step, min(max_step, PARTITION_SEGMENTS // layout.lines))
        for zone_start, shard in product(
            range(0, num_segments, step), range(num_shards)
        ):
            zone_end = min(zone_start + step, num_segments)
            zone_size = (zone_end - zone_start) * layout.lines / num_shards
            if partition_size and partition_size + zone_size > capacity:
                partition_id, partition_size = partition_id + 1, 0
            partition_size += zone_size
            zones.append(
                (
                    partition_id,
                    layout.layout,
                    zone_start,
                    zone_end - 1,
                    shard,
                    num_shards,
                )
            )
    return zones


def _earliest_segment_start(slot: Column) -> Column:
    """Return the earliest offset at which the segment in `slot` can occur in a similar line."""
    return slot * F.greatest(F.col("width") - 1, F.lit(0))


def _search_window_start() -> Column:
    """Return the earliest offset of a zone's first context. Negative offsets wrap to the end."""
    return _earliest_segment_start(F.col("zone")) - F.col("width") - 1


def _extract_search_windows(
    lines: DataFrame, layouts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Extract each line's search window (`stretch`) for a layout's segments `zone` to `last`.

    Half of the segments are indexed from each end of the line. Whenever the running segment count
    minus the running edit count reaches a new maximum at segment j, that segment is unchanged, is
    shifted by at most j, and follows a segment with at most one edit. The two extra segments
    guarantee that this happens twice. If it happens only at the two outermost segments, each
    serves as the other's context.
    """
    line, length, width = map(F.col, ("line", "length", "width"))
    start = _search_window_start()
    end = F.col("last") * (width + 1) + width
    wrapped = F.when(start < 0, F.concat(F.right(line, -start), F.left(line, end)))
    search_window = wrapped.otherwise(F.substring(line, start + 1, end - start)).alias(
        "stretch"
    )
    in_shard = F.pmod(F.xxhash64("number"), "shards") == F.col("shard")
    is_own = ((length >= F.col("layout")) & in_shard).alias("is_own")
    return (
        lines.join(
            F.broadcast(layouts), length.between(F.col("shortest"), F.col("longest"))
        )
        .join(F.broadcast(zones), "layout")
        .select(
            "part",
            "layout",
            "zone",
            "last",
            "width",
            "number",
            "family",
            is_own,
            search_window,
        )
    )


def _find_segment_matches(windows: DataFrame, from_end: bool) -> DataFrame:
    """Return postings for lines (`number`) that may contain another line's segment and context.

    If a segment belongs to at most two lines, the matching line forms a two-entry posting list
    (`group`) with each `owner`, shared by all their common segments. Otherwise there is one posting
    list per context. `first_spot` and `last_spot` distinguish the segments that produced a posting.
    A match `is_foreign` if an owner is outside the matching line's family; other matches only add
    the owners to the list.
    """
    zone, last_slot, width, slot, byte_pos = map(
        F.col, ("zone", "last", "width", "slot", "at")
    )
    line_id, is_own, owner, drift = map(F.col, ("number", "is_own", "owner", "drift"))
    slots = F.sequence(zone, last_slot)
    half_width = F.shiftright(width, 1)
    family_key = F.coalesce("family", line_id)
    # UTF-32 uses four bytes per code point, so substrings can be located without scanning.
    windows = windows.withColumn(
        "stretch", F.explode(F.array(F.encode("stretch", "UTF-32")))
    )
    windows = windows.withColumns(
        {
            "origin": 1 - 4 * _search_window_start(),
            "size": 4 * width,
            "reach": 4 * (width + 1),
        }
    )

    def with_segment_key(df: DataFrame) -> DataFrame:
        """Add the join `key` of the substring at byte `at` and `width + 1` code points `before` it."""
        digest = F.xxhash64(
            "layout", "zone", F.substring("stretch", byte_pos, F.col("size"))
        )
        # `part` and the key pack into one long, which Spark joins on much faster than a row key.
        key = F.shiftright(digest, 32).cast("int")
        preceding = F.substring("stretch", byte_pos - F.col("reach"), F.col("reach"))
        return df.withColumns({"key": key, "before": preceding})

    def hash_context(start: Column, size: Column) -> Column:
        digest = F.xxhash64(F.substring("before", 4 * start + 1, 4 * size))
        # With a quarter of the bits set, a few masks ORed together still reject nearly all others.
        return digest.bitwiseAND(F.xxhash64(digest))

    def hash_far_half(offset: Column) -> Column:
        return hash_context(offset + 1, width - half_width)

    def to_byte_pos(offset: Column) -> Column:
        return F.col("origin") + 4 * offset

    near_mask = hash_context(width + 1 - half_width, half_width)
    own_slots = windows.withColumn("slot", F.explode(F.when(is_own, slots)))
    segment_index = (
        with_segment_key(own_slots.withColumn("at", to_byte_pos(slot * width)))
        .groupBy("part", "key", slot.alias("segment"))
        .agg(
            F.min(line_id).alias("lowest"),
            F.max(line_id).alias("highest"),
            F.min(family_key).alias("lowest_kin"),
            F.max(family_key).alias("highest_kin"),
            (F.count("*") <= 2).alias("is_rare"),
            F.bit_or(near_mask).alias("near"),
            F.bit_or(hash_far_half(F.lit(0))).alias("far"),
        )
    )
    # Probe each position only once where the ranges of adjacent segments overlap.
    earliest = _earliest_segment_start(slot)
    latest = slot * (width + 1)
    probe_end = F.when(slot == last_slot, latest).otherwise(
        F.least(latest, earliest + width - 2)
    )
    positions = F.sequence(
        to_byte_pos(earliest), to_byte_pos(F.greatest(earliest, probe_end)), F.lit(4)
    )
    probes = with_segment_key(
        windows.withColumn("slot", F.explode(slots)).withColumn(
            "at", F.explode(positions)
        )
    )
    shift = F.abs(byte_pos - to_byte_pos(F.col("segment") * width))
    is_rare = F.col("is_rare")
    is_cross_family = (F.col("lowest_kin") != family_key) | (
        F.col("highest_kin") != family_key
    )
    is_candidate = is_cross_family | (~is_rare & is_own & (shift == 0))
    # After one edit, either the near half is in place or the far half has a `drift` of at most one.
    context_mask = F.when(drift.isNull(), near_mask).otherwise(hash_far_half(drift))
    indexed_mask = F.when(drift.isNull(), F.col("near")).otherwise(F.col("far"))
    pair_key = F.xxhash64(
        F.lit(from_end), F.least(line_id, owner), F.greatest(line_id, owner)
    )
    context_key = F.xxhash64(F.lit(from_end), "segment", "key", context_mask)
    is_aligned = is_own & (shift == 0) & (F.coalesce(drift, F.lit(0)) == 0)
    return (
        probes.join(segment_index.hint("shuffle_hash"), ["part", "key"])
        .filter((shift <= 4 * F.col("segment")) & is_candidate)
        .withColumn("drift", F.explode(F.lit([None, -1, 0, 1])))
        .filter(
            (is_cross_family | is_aligned)
            & (context_mask.bitwiseOR(indexed_mask) == indexed_mask)
        )
        .withColumn(
            "owner", F.explode_outer(F.when(is_rare, F.array("lowest", "highest")))
        )
        .filter(~owner.eqNullSafe(line_id))
        .select(
            F.when(is_rare, pair_key).otherwise(context_key).alias("group"),
            F.explode(F.array(line_id, owner)).alias("listed"),
            (is_rare | is_aligned).alias("is_segment"),
            is_cross_family.alias("is_foreign"),
            (2 * F.col("segment") + int(from_end)).alias("spot"),
        )
        .dropna(subset="listed")
        .groupBy("group", F.col("listed").alias("number"))
        .agg(
            F.bool_or("is_segment").alias("is_segment"),
            F.bool_or("is_foreign").alias("is_foreign"),
            F.min("spot").alias("first_spot"),
            F.max("spot").alias("last_spot"),
        )
    )


def _build_postings(
    distinct_lines: DataFrame,
    threshold: _EditThreshold,
    work: Workspace,
    families: DataFrame | None = None,
) -> DataFrame:
    """Build posting lists that have a cross-family segment match, flagging long ones `is_long`."""
    spark = distinct_lines.sparkSession
    length = F.col("length")
    lines = distinct_lines.filter(length >= threshold.min_chars)
    max_length = lines.select(F.max(length)).first()[0] or threshold.min_chars
    layouts = create_small_table(
        spark, list(threshold.layouts(max_length)), LAYOUT_SCHEMA
    )
    bucketed = lines.join(
        F.broadcast(layouts), length.between(F.col("layout"), F.col("longest"))
    )
    layout_counts = sorted(
        bucketed.groupBy("layout", "segments")
        .agg(F.count("*").alias("lines"))
        .collect()
    )
    lines = _with_family(lines, families)

    def find_matches(from_end: bool) -> DataFrame:
        zones = _assign_segment_zones(
            layout_counts, from_end, get_shuffle_partitions(spark)
        )
        # Explode a one-element array so each line is reversed once rather than once per zone.
        line = F.explode(F.array(F.reverse("line"))) if from_end else F.col("line")
        windows = _extract_search_windows(
            lines.withColumn("line", line),
            layouts,
            create_small_table(spark, zones, ZONE_SCHEMA),
        )
        num_partitions = 1 + max(
            (partition_id for partition_id, *_ in zones), default=0
        )
        with changed_settings(spark, JOINS_IN_PLACE):
            return work.store(
                _find_segment_matches(
                    windows.repartitionById(num_partitions, "part"), from_end
                ),
                "hits",
            )

    postings = find_matches(from_end=False).union(find_matches(from_end=True))
    aggs = {
        "size": F.count("*"),
        "has_segment": F.bool_or("is_segment"),
        "has_foreigner": F.bool_or("is_foreign"),
    }
    # Pre-aggregate the few long posting lists. The rest are small enough for a window function.
    list_stats = postings.groupBy("group").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    list_stats = work.store(list_stats.filter(F.col("size") > SHORT_LIST), "lists")
    postings = skew_aware_join(postings, list_stats, "group", "number", "left")
    group_window = Window.partitionBy("group")
    short_postings = postings.filter("size IS NULL").withColumns(
        {name: agg.over(group_window) for name, agg in aggs.items()}
    )
    shared_postings = (
        short_postings.unionByName(postings.filter("size IS NOT NULL"))
        .filter("size > 1 AND has_segment AND has_foreigner")
        .withColumn("is_long", F.col("size") > SHORT_LIST)
    )
    return work.store(shared_postings.drop("is_foreign", *aggs), "shared")


def _enrich_postings(
    postings: DataFrame,
    distinct_lines: DataFrame,
    families: DataFrame | None,
    threshold: _EditThreshold,
    work: Workspace,
) -> DataFrame:
    """Add features for pruning pairs without their text, and rename `number` to `member`."""
    line = F.col("line")
    width = F.lit(threshold.narrowest_segment())
    features = distinct_lines.select(
        "number",
        "length",
        "copies",
        F.hash(F.left(line, width)).alias("head"),
        F.hash(F.right(line, width)).alias("tail"),
        F.when(F.col("length") <= SIGNED_CHARS, line).alias("line"),
    )
    line_ids = work.store(postings.select("number").distinct(), "wanted")
    features = _with_family(
        features.join(broadcast_if_small(line_ids), "number", "semi"), families
    )
    features = features.withColumn(
        "signature", F.when(line.isNotNull(), parity_signature(line))
    )
    entries = postings.join(
        broadcast_if_small(work.store(features.drop("line"), "traits")), "number"
    )
    return work.store(entries.withColumnRenamed("number", "member"), "entries")


def _passes_signature_filter(allowed_edits: Column) -> Column:
    """Return false only if `x` and `y` differ by over `allowed_edits` in length or signature."""
    length_diff = F.abs(F.col("x.length") - F.col("y.length"))
    may_match = may_be_within_distance(
        F.col("x.signature"), F.col("y.signature"), length_diff, allowed_edits
    )
    return F.coalesce(may_match, length_diff <= allowed_edits)


def _filter_candidate_pairs(
    entry_pairs: DataFrame, threshold: _EditThreshold, *extra_cols: Column | str
) -> DataFrame:
    """Return line pairs `a` < `b` from entries `x` and `y` that may be within the allowed `edits`.

    Pairs within a family are handled by `_find_family_edges`.
    """
    allowed_edits = threshold.edits(F.greatest("x.length", "y.length"))
    return entry_pairs.filter(
        (F.coalesce("x.family", "x.member") != F.coalesce("y.family", "y.member"))
        & (F.col("x.is_segment") | F.col("y.is_segment"))
        & _passes_signature_filter(allowed_edits)
    ).select(
        F.least("x.member", "y.member").alias("a"),
        F.greatest("x.member", "y.member").alias("b"),
        allowed_edits.alias("edits"),
        *extra_cols,
    )


def _generate_short_list_pairs(
    entries: DataFrame, threshold: _EditThreshold
) -> DataFrame:
    """Generate candidate pairs from short posting lists, with the number of `lists` they share.

    Similar lines have two unchanged segments (see `_extract_search_windows`). Each produces a match
    unless it is an outermost segment, in which case the lines share a prefix or suffix. If either
    match is in a long posting list, the pair is generated from that list.
    """
    short_entries = entries.filter(~F.col("is_long"))
    entry_pairs = (
        short_entries.alias("x")
        .join(short_entries.alias("y"), "group")
        .filter("x.member < y.member")
    )
    shares_end = F.expr("x.head = y.head OR x.tail = y.tail").alias("shares_end")
    is_candidate = F.bool_or("shares_end") | (F.min("first_spot") < F.max("last_spot"))
    # These values are constant within a list, but reading them on both sides allows exchange reuse.
    first_segment = F.least("x.first_spot", "y.first_spot").alias("first_spot")
    last_segment = F.greatest("x.last_spot", "y.last_spot").alias("last_spot")
    return (
        _filter_candidate_pairs(
            entry_pairs, threshold, first_segment, last_segment, shares_end
        )
        .groupBy(PAIR)
        .agg(F.count("*").alias("lists"), is_candidate.alias("is_likely"))
        .filter("is_likely")
        .drop("is_likely")
    )


def _select_top_pairs(pairs: DataFrame) -> DataFrame:
    """Select, for each line, the pair that shares the most posting lists."""
    endpoints = pairs.withColumn("member", F.explode(F.array("a", "b")))
    top_pairs = endpoints.groupBy("member").agg(
        F.max(F.struct("lists", *PAIR)).alias("best")
    )
    return top_pairs.select("best.*").select(PAIR)


def _generate_pivot_pairs(
    entries: DataFrame, threshold: _EditThreshold, work: Workspace
) -> DataFrame:
    """Pair each entry of a long posting list with the list's pivot, its most frequent line."""
    entry = F.struct(*ENTRY)
    long_entries = entries.filter("is_long")
    pivots = long_entries.groupBy("group").agg(
        F.max_by(entry, F.struct("is_segment", "copies", "member")).alias("y")
    )
    pivots = work.store(pivots, "pivots")
    pivot_pairs = skew_aware_join(
        long_entries.select("group", entry.alias("x")), pivots, "group", spread_by="x"
    )
    return _filter_candidate_pairs(pivot_pairs, threshold)


def _generate_family_pairs(
    families: DataFrame, threshold: _EditThreshold, work: Workspace
) -> DataFrame:
    """Pair each member with its family's representative (`head`) and the member most similar to it.

    The representative may contain edits of its own, in which case its nearest line has very few.
    """
    entry = F.struct("number", "length")
    is_head = F.col("number") == F.col("head")
    pivots = families.groupBy("family", is_head.alias("is_head")).agg(
        F.max_by(entry, F.struct("likeness", "copies", "number")).alias("y")
    )
    pivots = pivots.groupBy("family").agg(F.collect_list("y").alias("pivots"))
    members = families.select("family", entry.alias("x"))
    allowed_edits = threshold.edits(F.greatest("x.length", "y.length"))
    return (
        skew_aware_join(
            members, work.store(pivots, "family-pivots"), "family", spread_by="x"
        )
        .withColumn("y", F.explode("pivots"))
        .filter("x.number != y.number")
        .select(
            F.least("x.number", "y.number"),
            F.greatest("x.number", "y.number"),
            allowed_edits,
        )
        .toDF(*PAIR)
    )


def _with_distance_stats(
    members: DataFrame, threshold: _EditThreshold, work: Workspace
) -> DataFrame:
    """Add character `counts` and distance to the centre (`radius`) for families with many clusters.

    A family's centre is the most representative line of its largest cluster.
    """
    line, centre, length = map(F.col, ("line", "centre", "length"))
    rank = F.struct("copies", F.col("member") != F.col("head"), "likeness", "line")
    clusters = members.groupBy("group", "label").agg(
        F.struct(F.count("*").alias("size"), F.max(rank)["line"].alias("line")).alias(
            "class"
        )
    )
    centres = (
        clusters.groupBy("group")
        .agg(F.count("*").alias("classes"), F.max("class")["line"].alias("centre"))
        .filter(F.col("classes") >= MEASURED_FROM)
        .select("group", "centre", character_counts(centre).alias("centre_counts"))
    )
    centres = work.store(centres, "centres")
    members = skew_aware_join(members, centres, "group", spread_by="member", how="left")
    members = members.repartition(
        get_shuffle_partitions(members.sparkSession), "member"
    )
    members = members.withColumn(
        "counts", F.when(centre.isNotNull(), character_counts(line))
    )
    max_radius = RADIUS_REACH * threshold.edits(F.length(centre))
    lower_bound = distance_lower_bound(
        F.col("counts"), F.col("centre_counts"), F.abs(length - F.length(centre))
    )
    computed_radius = radius(line, centre, threshold.edits(length), max_radius)
    distance = F.when(lower_bound > max_radius, max_radius + 1).when(
        centre.isNotNull(), computed_radius
    )
    return members.withColumn("radius", distance).drop("centre", "centre_counts")


def _exceeds_distance_bound(allowed_edits: Column) -> Column:
    """Check whether `_with_distance_stats` shows `x` and `y` are more than `allowed_edits` apart."""
    length_diff = F.abs(F.col("x.length") - F.col("y.length"))
    radius_bound = F.abs(F.col("x.radius") - F.col("y.radius"))
    counts_bound = distance_lower_bound(
        F.col("x.counts"), F.col("y.counts"), length_diff
    )
    return F.coalesce(
        (radius_bound > allowed_edits) | (counts_bound > allowed_edits), F.lit(False)
    )


def _find_family_edges(
    families: DataFrame, classes: DataFrame, threshold: _EditThreshold, work: Workspace
) -> DataFrame | None:
    """Return edges (`a`, `b`) between clusters within each family, or None if each is one cluster.

    Line text is shuffled to the tiles and compared there, so candidate pairs are never shuffled
    or materialised.
    """
    signature = F.when(F.col("length") <= SIGNED_CHARS, parity_signature(F.col("line")))
    members = families.withColumnsRenamed({"family": "group", "number": "member"})
    members = members.join(broadcast_if_small(classes), "member", "left").withColumns(
        {
            "label": F.coalesce("label", "member"),
            "weight": F.lit(1),
            "signature": signature,
        }
    )
    members = _with_distance_stats(members, threshold, work)
    members = work.store(members.drop("head", "likeness", "copies"), "family-members")
    tiles = tile_skewed_groups(members, FAMILY_TILE_LINES, work)
    if tiles is None:
        return None
    # Tiles are small but expensive to process, so AQE must not coalesce their partitions by size.
    x, y = (
        side.repartition(get_shuffle_partitions(side.sparkSession), *TILE)
        for side in tiles
    )
    allowed_edits = threshold.edits(F.greatest("x.length", "y.length"))
    needs_comparison = ~F.col("y.is_straggler") | (F.col("x.label") < F.col("y.label"))
    is_match = threshold.links(F.col("x.line"), F.col("y.line"), allowed_edits)
    edges = (
        x.alias("x")
        .join(y.hint("merge").alias("y"), TILE)
        .filter(needs_comparison & _passes_signature_filter(allowed_edits))
        .filter(~_exceeds_distance_bound(allowed_edits) & is_match)
        .select(F.col("x.label").alias("a"), F.col("y.label").alias("b"))
    )
    return work.store(edges.distinct(), "family-links")


def _get_long_list_members(
    entries: DataFrame, classes: DataFrame, work: Workspace
) -> DataFrame:
    """Return long-list entries with their cluster (`class`) and some `earlier` posting lists.

    Near duplicates share most of their posting lists but only need to be paired in the first, so
    `earlier` tracks preceding lists of the line's own segments. Entries with the same `label` need
    no pairing at all. The label is the entry's cluster, or its family if that outnumbers every
    cluster in the list.
    """
    long_entries = entries.filter("is_long").select("group", *ENTRY)
    own_lists = F.sort_array(
        F.collect_list(F.when(F.col("is_segment"), F.col("group")))
    )
    lines = long_entries.groupBy("member").agg(
        F.slice(own_lists, 1, REMEMBERED_LISTS).alias("earlier")
    )
    lines = work.store(lines.join(classes, "member", "left"), "long-listed")
    members = long_entries.join(broadcast_if_small(lines), "member")
    members = members.withColumn("class", F.coalesce("label", "member"))
    subgroups = members.select(
        "group", F.explode(F.array("class", "family")).alias("part")
    ).dropna()
    largest = F.max(F.struct("count", "part"))["part"].alias("largest")
    dominant = subgroups.groupBy("group", "part").count().groupBy("group").agg(largest)
    dominant = work.store(dominant.filter("largest < 0"), "leading-families")
    in_dominant_family = F.col("family") == F.col("largest")
    return skew_aware_join(
        members, dominant, "group", spread_by="member", how="left"
    ).withColumns(
        {
            "label": F.when(in_dominant_family, F.col("family")).otherwise(
                F.col("class")
            ),
            "weight": F.lit(1),
            "earlier": F.filter("earlier", lambda group: group < F.col("group")),
        }
    )


def _find_unresolved_pairs(
    short_pairs: DataFrame,
    entries: DataFrame,
    classes: DataFrame,
    threshold: _EditThreshold,
    work: Workspace,
) -> DataFrame:
    """Return pairs from short and long posting lists not yet known to be in the same cluster."""
    classes = broadcast_if_small(classes)
    for side in "ab":
        short_pairs = short_pairs.join(
            classes.toDF(side, f"label_{side}"), side, "left"
        )
    is_unresolved = F.coalesce("label_a", "a") != F.coalesce("label_b", "b")
    pairs = short_pairs.filter(is_unresolved).select(PAIR)

    tiles = tile_skewed_groups(
        _get_long_list_members(entries, classes, work), TILE_LINES, work
    )
    if tiles is None:
        return pairs
    x, y = (side.repartition(*TILE) for side in tiles)
    entry_pairs = x.alias("x").join(y.alias("y"), TILE)
    entry_pairs = entry_pairs.filter(
        (~F.col("y.is_straggler") | (F.col("x.label") < F.col("y.label")))
        & (F.col("x.class") != F.col("y.class"))
        & ~F.arrays_overlap("x.earlier", "y.earlier")
    )
    return pairs.union(_filter_candidate_pairs(entry_pairs, threshold))


def _verify_pairs(
    pairs: DataFrame,
    distinct_lines: DataFrame,
    threshold: _EditThreshold,
    work: Workspace,
) -> DataFrame:
    """Verify the materialised `pairs` by edit distance and return matches as edges (`a`, `b`).

    Pairs are hash-partitioned over a square grid by their two line ids. Each line's text is
    shuffled once to each `cell` that needs it, regardless of how many pairs it appears in.
    """
    spark = pairs.sparkSession
    grid_size = math.ceil(math.sqrt(get_shuffle_partitions(spark)))
    grid_row, grid_col = (F.pmod(F.hash(side), F.lit(grid_size)) for side in "ab")
    pairs = pairs.withColumn("cell", grid_row * grid_size + grid_col)
    endpoints = pairs.select("cell", F.explode(F.array("a", "b")).alias("number"))
    line_cells = work.store(
        endpoints.groupBy("number").agg(F.collect_set("cell").alias("cells")), "needs"
    )
    texts = (
        distinct_lines.join(broadcast_if_small(line_cells), "number")
        .select(F.explode("cells").alias("cell"), "number", "line")
        .repartitionById(grid_size**2, "cell")
    )
    pairs = pairs.repartitionById(grid_size**2, "cell")
    for side in "ab":
        side_texts = texts.withColumnsRenamed({"number": side, "line": f"line_{side}"})
        pairs = pairs.join(side_texts.hint("merge"), ["cell", side])
    is_match = threshold.links(F.col("line_a"), F.col("line_b"), F.col("edits"))
    edges = pairs.filter(is_match).select("a", "b")
    with changed_settings(spark, JOINS_IN_PLACE):
        return work.store(edges, "links")


def _cluster_similar_lines(
    distinct_lines: DataFrame, threshold: _EditThreshold, work: Workspace
) -> DataFrame:
    """Map each line id (`member`) to the lowest id in its cluster (`label`), omitting that id."""
    families = find_families(
        distinct_lines.filter(F.col("length") >= threshold.min_chars), work
    )
    postings = _build_postings(distinct_lines, threshold, work, families)
    entries = _enrich_postings(postings, distinct_lines, families, threshold, work)
    short_pairs = work.store(
        _generate_short_list_pairs(entries, threshold), "short-pairs"
    )

    initial_pairs = _select_top_pairs(short_pairs).union(
        _generate_pivot_pairs(entries, threshold, work)
    )
    if families is not None:
        initial_pairs = initial_pairs.union(
            _generate_family_pairs(families, threshold, work)
        )
    initial_pairs = work.store(initial_pairs.distinct(), "candidates")
    edges = _verify_pairs(initial_pairs, distinct_lines, threshold, work)
    clusters = connected_components(edges, work).toDF("member", "label")

    remaining_pairs = _find_unresolved_pairs(
        short_pairs, entries, clusters, threshold, work
    )
    remaining_pairs = work.store(
        remaining_pairs.distinct().join(initial_pairs, PAIR, "anti"), "candidates"
    )
    edges = (
        None
        if families is None
        else _find_family_edges(families, clusters, threshold, work)
    )
    if not remaining_pairs.isEmpty():
        verified_edges = _verify_pairs(remaining_pairs, distinct_lines, threshold, work)
        edges = verified_edges if edges is None else edges.union(verified_edges)
    if edges is None:
        return clusters
    return connected_components(edges.union(clusters), work).toDF("member", "label")


def _find_first_occurrences(
    distinct_lines: DataFrame, classes: DataFrame, work: Workspace
) -> DataFrame:
    """Map the `digest` of each line with exact or near duplicates to its cluster's first position."""
    members = classes.toDF("number", "label").union(
        classes.select("label", "label").distinct()
    )
    lines = (
        distinct_lines.join(broadcast_if_small(members), "number", "left")
        .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
        .select("digest", "first_place", F.coalesce("label", "number").alias("label"))
    )
    first_by_cluster = lines.groupBy("label").agg(F.min("first_place").alias("keeper"))
    first_occurrences = skew_aware_join(
        lines, work.store(first_by_cluster, "firsts"), "label", spread_by="digest"
    )
    return work.store(first_occurrences.select("digest", "keeper"), "keepers")


def _find_lines_to_remove(documents: DataFrame, threshold: _EditThreshold) -> DataFrame:
    """Return the duplicate lines to remove (`removed`) for each affected document."""
    with workspace(
        documents.sparkSession, "line-duplicates", SINGLE_PARTITION_BYTES
    ) as work:
        occurrences = _explode_lines(documents)
        distinct_lines = occurrences.groupBy("digest").agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("copies"),
            F.first("line").alias("line"),
        )
        distinct_lines = distinct_lines.withColumns(
            {"number": F.monotonically_increasing_id(), "length": F.length("line")}
        )
        distinct_lines = work.store(distinct_lines, "distinct-lines")
        first_occurrences = _find_first_occurrences(
            distinct_lines,
            _cluster_similar_lines(distinct_lines, threshold, work),
            work,
        )
        duplicates = skew_aware_join(occurrences, first_occurrences, "digest", "place")
        removal = F.struct(
            "place.line_no",
            F.col("keeper.doc_id").alias("kept_doc_id"),
            F.col("keeper.line_no").alias("kept_line_no"),
        )
        removals = (
            duplicates.filter(F.col("place") != F.col("keeper"))
            .groupBy("place.doc_id", "place.text_hash")
            .agg(F.sort_array(F.collect_set(removal)).alias("removed"))
        )
        return store(removals, "removed-lines")


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 32,
    carry: tuple[str, ...] = (),
    edit_percent: int = 5,
) -> DataFrame:
    """Deduplicate similar lines within and across documents, keeping the first of each cluster.

    Text is split on line feeds. Two lines match if they are equal, or if both have at least
    `min_chars` code points and their edit distance is at most `max_edits` or `edit_percent` percent
    of the longer line's length, whichever is larger. Clusters are the connected components of
    these matches. Occurrences are ordered by `doc_id`, then by line number.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_lines`, `n_removed` and
    `removed`, followed by the pass-through columns in `carry`. `removed` maps each removed line to
    the line kept for its cluster (`line_no`, `kept_doc_id`, `kept_line_no`; line numbers are
    zero-based).

    Blank lines are always kept, and null text stays null with a line count of zero. Rows with a
    null id pass through unchanged and do not affect other rows. Duplicate rows count as one and
    get the same result. Lines and texts are compared in full, without truncation.
    """
    if not 0 <= max_edits < LENGTH_STEP <= min_chars:
        raise ValueError(
            f"max_edits must be below {LENGTH_STEP}, and min_chars at least that"
        )
    if not 0 <= edit_percent <= MAX_EDIT_PERCENT:
        raise ValueError(f"edit_percent must be between 0 and {MAX_EDIT_PERCENT}")
    keyed_docs = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct(*carry).alias("carried"),
    )
    removals = _find_lines_to_remove(
        keyed_docs.drop("carried"), _EditThreshold(max_edits, min_chars, edit_percent)
    )

    lines, removed = F.col("lines"), F.col("removed")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed["line_no"]
    )
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda i: lines[i]), "\n"
    )
    removed_or_empty = F.coalesce(removed, F.array().cast(REMOVED_TYPE))
    return (
        keyed_docs.join(broadcast_if_small(removals), DOCUMENT_KEY, "left")
        .withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
        .select(
            "doc_id",
            F.when(removed.isNull(), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.size(removed_or_empty).cast("long").alias("n_removed"),
            removed_or_empty.alias("removed"),
            "carried.*",
        )
    )
