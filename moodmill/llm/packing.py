"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document
mask is the sum of the squared lengths. Pieces are placed longest first, each into the best-fitting
open sequence that satisfies all three (Panigrahy et al. 2011; Ding et al. 2024).

Best-fit is sequential, so pieces are hash-partitioned into groups of a fixed target size that are
packed independently. Each group follows the corpus's length distribution and adds an overhead of
about one partially filled sequence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.llm.tokenizing import TokenizerFile
from moodmill.llm.words import iter_text_chunks
from moodmill.operators.joins import broadcast_if_small, hot_keys
from moodmill.storage.staging import store

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for assigning pieces to sequences.

    `max_attention` defaults to the cost of one full-length document. `weights` apply to tokens,
    documents and attention, each normalised by its capacity. `RESIDUAL_NORM` selects the sequence
    with the least remaining capacity, and `DOT_PRODUCT` the one that maximises the dot product of
    its load and the piece's demand.
    """

    max_tokens: int = 2_048
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    selection: str = RESIDUAL_NORM

    def __post_init__(self) -> None:
        if self.selection not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(f"unknown selection {self.selection!r}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence and offset. Ties go to the earlier piece and sequence."""
        max_attention = self.max_attention or self.max_tokens**2
        capacity = np.array(
            [[self.max_tokens], [self.max_documents], [max_attention]], float
        )
        demands = np.array([lengths, np.ones(len(lengths)), lengths**2], float)
        if (demands > capacity).any():
            raise ValueError(
                f"a piece of {lengths.max()} tokens does not fit an empty sequence"
            )
        scale = np.array(self.weights) / capacity[:, 0] ** 2

        residual = np.repeat(capacity, len(lengths), axis=1)
        n_open = 0
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for piece in np.argsort(-lengths, kind="stable"):
            demand = demands[:, piece, None]
            feasible = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
            if not len(feasible):
                best, n_open = n_open, n_open + 1
            elif self.selection == RESIDUAL_NORM:
                best = feasible[
                    np.argmin(scale @ (residual[:, feasible] - demand) ** 2)
                ]
            else:
                best = feasible[
                    np.argmax(scale @ ((capacity - residual[:, feasible]) * demand))
                ]
            sequence_ids[piece], offsets[piece] = (
                best,
                self.max_tokens - residual[0, best],
            )
            residual[:, best] -= demand[:, 0]
        return sequence_ids, offsets


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 2_048, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append the EOS token `end_id`, and split it if it exceeds `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    Only a document's first piece can be shorter than `max_tokens`. A null or empty text yields just
    the EOS token. Null document ids are preserved, and duplicate rows produce duplicate pieces.
    """
    tokenizer = TokenizerFile(tokenizer_path)

    def split_document(doc_id: int | None, token_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(token_ids, end_id).astype("<u4")
        ends = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for chunk in iter_text_chunks(batches):
            encoded = zip(chunk["doc_id"].to_pylist(), encode(chunk["text"]))
            rows = [row for document in encoded for row in split_document(*document)]
            yield pa.record_batch(list(zip(*rows)), schema=PIECE_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))


def _assign_groups(sizes: DataFrame, n_groups: int) -> DataFrame:
    hashed = sizes.withColumn("draw", F.xxhash64("doc_id", "piece"))
    # Rows with a heavily repeated id would all land in one group, so hash their row number instead.
    if (hot_hashes := hot_keys(hashed, ["draw"])) is not None:
        row_hash = F.when(F.col("salts").isNotNull(), F.xxhash64("number"))
        hashed = hashed.join(F.broadcast(hot_hashes), "draw", "left")
        hashed = hashed.withColumn("draw", F.coalesce(row_hash, "draw"))
    return hashed.select(*sizes.columns, F.pmod("draw", F.lit(n_groups)).alias("group"))


def _pack_group(config: PackingConfig, group: pa.Table) -> pa.Table:
    group = group.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "number")]
    )
    sequence_ids, offsets = config.place(group["length"].to_numpy())
    sequence_ids += group["group"].to_numpy() << 32
    return pa.table(
        {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    group_pieces: int = 8_192,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Packing uses only the lengths; other columns, such as the token ids, are joined back afterwards.
    Existing `sequence_id` and `offset` columns are replaced. A null length counts as 0. Offsets are
    contiguous from 0. With unique ids, the result is independent of the input partitioning.
    """

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(config, group)

    row = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("number")
    numbered = store(pieces.drop("sequence_id", "offset").select(row, row_id), "pieces")
    n_pieces = numbered.count()
    length = F.coalesce("row.length", F.lit(0)).cast("long").alias("length")
    sizes = numbered.select("number", "row.doc_id", "row.piece", length)
    grouped = _assign_groups(sizes, max(math.ceil(n_pieces / group_pieces), 1)).groupBy(
        "group"
    )
    assignments = store(
        grouped.applyInArrow(pack, "number long, sequence_id long, offset long"),
        "places",
    )
    packed = numbered.join(broadcast_if_small(assignments, n_pieces), "number")
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with `doc_ids` and `lengths` for the attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
