"""Near-duplicate detection with bottom-k MinHash sketches (Broder 1997; Cohen and Kaplan 2007).

A sketch holds the k smallest hashes of a document's shingles. An inverted index on these hashes
generates candidate pairs, the k smallest hashes of two sketches' union estimate their Jaccard
similarity, and the full shingle sets verify each edge.

* Identical shingle sets are deduplicated before indexing.
* Similar sketches share most of their hashes, so only the rarest are indexed (prefix filtering). A
  widely quoted passage therefore only pairs documents that contain little else.
* Posting lists whose hashes first occur in the same document are processed as one group.
* Each task skips pairs it has already connected and returns a spanning forest instead of all pairs.
* A group too large for one task is first clustered within random blocks. Only documents outside its
  largest component are then compared with the rest, in tiles of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.components import connected_components
from moodmill.llm.tiles import tile_skewed_groups
from moodmill.llm.words import count_overlap, build_shingle_sets, iter_text_chunks
from moodmill.operators.joins import MAX_HOT_KEYS, broadcast_if_small, skew_aware_join
from moodmill.storage.staging import SINGLE_PARTITION_BYTES, Workspace, store, workspace

# Target block size in shingles. A fixed extra weight per document bounds the pairs in a block.
BLOCK_WEIGHT = 500_000
DOCUMENT_WEIGHT = 2_000

# Sampling settings for detecting high-frequency hashes. They affect the plan, never the result.
SAMPLE_ONE_IN = 64
FREQUENT_FROM = 512

# Candidates are estimated in batches, since one match lets us skip the rest of its component.
ESTIMATE_BATCH = 32


@dataclass(frozen=True)
class _Rule:
    """A Jaccard threshold and the minimum number of union-sketch hashes a candidate must share."""

    threshold: Fraction
    sketch_size: int
    min_shared: int

    @classmethod
    def of(cls, threshold: float, k: int, miss_probability: float) -> "_Rule":
        binomial_pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k + 1)
        )
        min_shared = sum(tail <= miss_probability for tail in accumulate(binomial_pmf))
        if not (0 < threshold <= 1 and min_shared):
            raise ValueError(
                "the threshold must be in (0, 1] and the sketch large enough for it"
            )
        return cls(Fraction(str(threshold)), k, min_shared)

    def may_link(
        self, sketch: np.ndarray, candidates: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that pass the union-sketch similarity estimate.

        `candidates` has one padded sketch per row, and `sizes` gives their shingle set sizes.
        """
        n_smaller = sketch.searchsorted(candidates)
        is_shared = sketch.take(n_smaller, mode="clip") == candidates
        cumulative_shared = is_shared.cumsum(axis=1)
        rank_in_union = (
            np.arange(1, self.sketch_size + 1) + n_smaller - cumulative_shared
        )
        n_shared = (is_shared & (rank_in_union < self.sketch_size)).sum(axis=1)
        union_size = np.minimum(
            len(sketch) + sizes - cumulative_shared[:, -1], self.sketch_size
        )
        return n_shared * self.sketch_size >= self.min_shared * union_size

    def links(self, one: np.ndarray, other: np.ndarray) -> bool:
        n_shared = count_overlap(one, other)
        union_size = len(one) + len(other) - n_shared
        return (
            n_shared * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _build_bottom_k_sketches(
    documents: DataFrame, width: int, limit: int | None
) -> DataFrame:
    """Return each shingle set's size, `digest` and `limit` smallest hash `values` (all if None)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "values": pa.array(
                        [hashes[:limit] for hashes in sets], pa.list_(pa.int64())
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, values array<long>"
    return documents.mapInArrow(sketch_batches, schema)


def _find_tile_edges(rule: _Rule, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the matches between the tile's probe rows and indexed rows."""
    sets = [row.values.to_numpy() for row in tile["values"]]
    keys = [row.values.to_numpy().tolist() for row in tile["keys"]]
    sizes = np.array([len(hashes) for hashes in sets])
    sketches = np.full((len(sets), rule.sketch_size), np.iinfo(np.int64).max)
    postings = defaultdict(list)
    is_indexed = tile["is_listed"].to_numpy()
    is_probe = tile["probes"].to_numpy()
    for row in np.flatnonzero(is_indexed):
        sketches[row, : sizes[row]] = sets[row][: rule.sketch_size]
        for key in keys[row]:
            postings[key].append(row)
    postings = {key: np.array(rows) for key, rows in postings.items()}

    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    has_probed = np.zeros(len(sets), bool)
    for row in np.flatnonzero(is_probe):
        is_candidate = np.zeros(len(sets), bool)
        for key in postings.keys() & keys[row]:
            is_candidate[postings[key]] = True
        min_size = np.minimum(sizes, sizes[row])
        max_size = np.maximum(sizes, sizes[row])
        is_candidate &= (
            min_size * rule.threshold.denominator >= max_size * rule.threshold.numerator
        )
        pending = np.flatnonzero(is_candidate & ~has_probed)
        while len(pending := pending[labels[pending] != labels[row]]):
            batch = pending[:ESTIMATE_BATCH]
            pending = pending[ESTIMATE_BATCH:]
            may_match = rule.may_link(
                sets[row][: rule.sketch_size], sketches[batch], sizes[batch]
            )
            for candidate in batch[may_match]:
                min_label, max_label = sorted((labels[row], labels[candidate]))
                if min_label != max_label and rule.links(sets[row], sets[candidate]):
                    labels[labels == max_label] = min_label
        has_probed[row] = True
    return pa.table(
        {"a": old_labels[labels != old_labels], "b": labels[labels != old_labels]}
    )


def _find_edges_by_tile(tiles: DataFrame, rule: _Rule) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(rule, tile)

    tile_key = ["group", "tile_row", "tile_column"]
    return (
        tiles.repartition(*tile_key)
        .groupBy(tile_key)
        .applyInArrow(find_edges, "a long, b long")
    )


def _with_document_frequency(sketches: DataFrame, staging: Workspace) -> DataFrame:
    """Return each sketch `value` with its document frequency (`holders`) and lowest id (`group`).

    Any ordering and grouping of hashes yields the same edges, provided all documents with a given
    hash agree on them. Hot hashes therefore take both from a sample and are salted to avoid skew.
    """
    posting_cols = "doc_id", F.explode("values").alias("value")
    sampled = (
        sketches.sample(1 / SAMPLE_ONE_IN, seed=0)
        .select(*posting_cols)
        .groupBy("value")
    )
    frequent = sampled.agg(
        (F.count("*") * SAMPLE_ONE_IN).alias("about"), F.min("doc_id").alias("seen")
    )
    frequent = staging.store(
        frequent.filter(F.col("about") >= FREQUENT_FROM), "frequent-values"
    )
    total_frequency = frequent.select(F.sum("about")).first()[0] or 0
    hot_hashes = F.broadcast(
        frequent.filter(F.col("about") >= total_frequency / MAX_HOT_KEYS)
    )

    hash_window = Window.partitionBy("value", "salt")
    return (
        sketches.select(*posting_cols)
        .join(hot_hashes, "value", "left")
        .withColumn("salt", F.when(F.col("about").isNotNull(), F.col("doc_id")))
        .select(
            "doc_id",
            "value",
            F.coalesce("about", F.count("*").over(hash_window)).alias("holders"),
            F.coalesce("seen", F.min("doc_id").over(hash_window)).alias("group"),
        )
    )


def _build_prefix_index(
    sketches: DataFrame, rule: _Rule, staging: Workspace
) -> DataFrame:
    """Return the index `keys` for each distinct shingle set and `group`.

    If two sketches share m hashes, the rarest of them is not among the m - 1 most frequent in
    either sketch. Most documents share too few hashes with others to be indexed at all.
    """
    by_rarity = F.sort_array(
        F.collect_list(F.struct("holders", "value", "group"))
    ).alias("shared")
    shared_hashes = (
        _with_document_frequency(sketches, staging)
        .filter("holders > 1")
        .groupBy("doc_id")
        .agg(by_rarity)
    )

    # No margin for sampling error is needed if every similar set also fits entirely in its sketch.
    is_exact = F.col("n_shingles") <= math.floor(rule.threshold * rule.sketch_size)
    ratio = F.when(is_exact, float(rule.threshold)).otherwise(
        rule.min_shared / rule.sketch_size
    )
    min_overlap = F.floor(ratio * F.least("n_shingles", F.lit(rule.sketch_size)))
    prefix_length = F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int")
    doc_cols = ["doc_id", "digest", "n_shingles"]
    return (
        shared_hashes.join(sketches.select(doc_cols), "doc_id")
        .select(*doc_cols, F.inline(F.slice("shared", 1, prefix_length)))
        .groupBy(*doc_cols, "group")
        .agg(F.collect_list("value").alias("keys"))
        .withColumn("weight", F.col("n_shingles") + DOCUMENT_WEIGHT)
        .select("group", F.col("doc_id").alias("member"), "digest", "weight", "keys")
    )


def _find_components(
    documents: DataFrame,
    sketches: DataFrame,
    width: int,
    rule: _Rule,
    staging: Workspace,
) -> DataFrame:
    """Return the component `label` of each distinct set (`member`) connected to a smaller id."""
    entries = staging.store(_build_prefix_index(sketches, rule, staging), "entries")
    groups = entries.groupBy("group").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"),
    )
    groups = staging.store(groups.filter("size > 1").drop("size"), "groups")
    members = skew_aware_join(entries, groups, "group", spread_by="member")

    member_ids = staging.store(
        members.select(F.col("member").alias("doc_id")).distinct(), "wanted"
    )
    sets = _build_bottom_k_sketches(
        documents.join(broadcast_if_small(member_ids), "doc_id"), width, None
    )
    sets = staging.store(sets.select("digest", "values"), "sets").dropDuplicates(
        ["digest"]
    )

    # Hash large groups into blocks twice, so the blocks overlap and their components can merge.
    hash_rounds = F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int"))
    blocks = (
        members.join(sets, "digest")
        .withColumn("tile_row", F.explode(hash_rounds))
        .withColumn(
            "tile_column", F.pmod(F.xxhash64("member", "group", "tile_row"), "blocks")
        )
        .withColumns(
            {"label": F.col("member"), "probes": F.lit(True), "is_listed": F.lit(True)}
        )
    )
    components = connected_components(_find_edges_by_tile(blocks, rule), staging).toDF(
        "member", "label"
    )

    oversized = members.filter("blocks > 1").join(
        broadcast_if_small(components), "member", "left"
    )
    oversized = oversized.withColumn("label", F.coalesce("label", "member"))
    sides = tile_skewed_groups(oversized, BLOCK_WEIGHT, staging)
    if sides is None:
        return components
    probe_side, index_side = (
        side.withColumns({"probes": F.lit(is_probe), "is_listed": F.lit(not is_probe)})
        for side, is_probe in zip(sides, (True, False))
    )
    edges = _find_edges_by_tile(
        probe_side.unionByName(index_side).join(sets, "digest"), rule
    )
    return connected_components(edges.union(components), staging).toDF(
        "member", "label"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 128,
    miss_probability: float = 1e-7,
) -> DataFrame:
    """Cluster documents that are transitively connected by Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest
    id) and `kept`. There are no false positives. A pair exactly at the threshold is missed with
    probability at most `miss_probability`, and more similar pairs far less often.

    Null or wordless texts match nothing. Rows with a null id also match nothing; they are kept and
    have no component. A text with fewer than `shingle_words` words forms a single shingle, and long
    texts are not truncated. Duplicate rows get the same result. Rows sharing an id are compared
    individually.
    """
    rule = _Rule.of(threshold, sketch_size, miss_probability)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with workspace(
        documents.sparkSession, "near-duplicates", SINGLE_PARTITION_BYTES
    ) as staging:
        sketches = staging.store(
            _build_bottom_k_sketches(documents, shingle_words, sketch_size), "sketches"
        )
        deduped = (
            sketches.filter(is_eligible)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("values").alias("values"),
            )
        )
        deduped = staging.store(deduped, "distinct-sets")
        components = _find_components(documents, deduped, shingle_words, rule, staging)
        labels = (
            deduped.join(
                broadcast_if_small(components.toDF("doc_id", "label")), "doc_id", "left"
            )
            .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
            .select("digest", F.coalesce("label", "doc_id").alias("label"))
        )
        labelled = skew_aware_join(
            sketches, staging.store(labels, "labels"), "digest", "doc_id", how="left"
        )
        component_id = F.coalesce(F.when(is_eligible, F.col("label")), "doc_id")
        result = labelled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return store(result, "near-duplicate-groups")
