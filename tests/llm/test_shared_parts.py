from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import packets
from moodmill.llm.components import connected_components
from moodmill.llm.tiles import tile_skewed_groups
from moodmill.llm.words import build_shingle_sets, iter_text_chunks
from moodmill.storage.staging import SINGLE_PARTITION_BYTES, workspace
from moodmill.storage.tables import create_small_table
from tests.llm.corpora import collect_sorted_rows, make_shingles, smallest_reachable

TEXTS = st.lists(
    st.none() | st.text("abAÉé\x00\xa0 \t\n\v\f\r\x1c", max_size=25), max_size=6
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    unhashed = [make_shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a, b in product(hashed, hashed)] == [
        len(a & b) for a, b in product(unhashed, unhashed)
    ]


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["x" * 30, None, "", "y" * 500, *["z" * 40] * 9]
    chunks = list(iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes=100))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    # Only the last row of a chunk may push it over the size limit.
    assert all(
        len("".join(chunk["text"][:-1].drop_null().to_pylist())) < 100
        for chunk in chunks
    )
    assert [len(chunk) for chunk in chunks] == [4, 1, 2, 2, 3, 1]


def test_packets_round_trip_records_by_shard():
    dtype = np.dtype([("number", np.int64), ("share", float)])
    records = packets.build_records(
        dtype, number=np.arange(-50, 50), share=np.linspace(0, 1, 100)
    )
    for row in packets.partition_records(records, records["number"] % 7).to_pylist():
        expected = records[records["number"] % 7 == row["shard"]]
        assert (
            packets.deserialize_records(row["packet"], dtype).tolist()
            == expected.tolist()
        )


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 300)),
        *((rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    with workspace(spark, "test") as staging:
        actual = connected_components(
            create_small_table(spark, edges, "a long, b long"), staging
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (n, c) for n, c in expected.items() if n != c
    )


def test_tiling_pairs_each_minority_label_member_with_every_member_once(spark):
    members_df = spark.range(120).selectExpr(
        "1L AS group", "id AS member", "1 AS weight", "if(id < 100, 0, id) AS label"
    )
    with workspace(spark, "test") as staging:
        left_df, right_df = tile_skewed_groups(members_df, 8, staging)
        pairs_df = left_df.alias("x").join(
            right_df.alias("y"), ["group", "tile_row", "tile_column"]
        )
        assert sorted(collect_sorted_rows(pairs_df, "x.member", "y.member")) == [
            *product(range(100, 120), range(120))
        ]
        assert tile_skewed_groups(members_df.filter("member < 100"), 8, staging) is None


def test_only_small_tables_are_read_as_one_partition(spark):
    def make_random_df(num_rows):
        return spark.range(num_rows, numPartitions=4).selectExpr(
            "xxhash64(id) AS value"
        )

    with workspace(spark, "test", SINGLE_PARTITION_BYTES) as staging:
        small_df, large_df = (
            staging.store(make_random_df(n), "noise")
            for n in (100, SINGLE_PARTITION_BYTES // 4)
        )
        assert small_df.selectExpr("spark_partition_id()").distinct().count() == 1
        assert large_df.selectExpr("spark_partition_id()").distinct().count() > 1
