"""Packing tokenised documents into as few training sequences as possible.

The whole corpus is treated as a single bin packing problem. Spark builds a histogram of piece
lengths, `bin_packing` plans the sequences from it, and each piece is assigned a slot by its rank
among pieces of the same length. The plan's size depends only on the capacity, so it can be broadcast.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starcast.errors import DataCheckError
from starcast.llm.arrays import binary_array, lengths_to_offsets, offsets_to_run_ids
from starcast.llm.bin_packing import BinPattern, plan_bins
from starcast.llm.ranking import Ranking, content_hash
from starcast.llm.tasks import CHUNK_BYTES, document_id, map_chunks, sanitized_text
from starcast.llm.tokenizer import TOKEN_ID_DTYPE, broadcast_encoder
from starcast.sources.files import ManagedFolder
from starcast.sources.scratch import materialize, temporary_scratch
from starcast.sources.tables import create_small_table
from starcast.sources.versions import current_path, new_version

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_SCHEMA = (
    "group BIGINT, low BIGINT, high BIGINT, sequence BIGINT, each BIGINT, indent BIGINT"
)
_ORIGIN_COLUMNS = ("doc_id", "piece", "start", "length", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, ids BINARY, pieces ARRAY<STRUCT<"
    "doc_id: BIGINT, piece: INT, start: BIGINT, length: BIGINT, offset: BIGINT>>"
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int, *, end_id: int
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split it only if it exceeds `capacity`.

    The first piece holds the remainder, so all later pieces are full. Each output row has `doc_id`,
    the `piece` index, its `start` token offset in the document, its `length`, and its token `ids`
    as little-endian uint32 values.

    A null or empty text produces one piece containing only `end_id`. Rows are split independently,
    including duplicates and rows with a shared or missing `doc_id`. Empty input produces empty
    output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Iterator[tuple]:
        token_ids, token_offsets = encoder.value.encode(chunk["text"], end_id)
        doc_lengths = np.diff(token_offsets)
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_idx = offsets_to_run_ids(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        piece_ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        piece_lengths = np.minimum(piece_ends, capacity)
        piece_tokens = binary_array(token_ids, lengths_to_offsets(piece_lengths))
        yield chunk["doc_id"].take(
            doc_idx
        ), piece_idx, piece_ends - piece_lengths, piece_lengths, piece_tokens

    return map_chunks(
        docs.select(document_id(), sanitized_text()),
        tokenize_and_split,
        _PIECE_SCHEMA,
        2 * CHUNK_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    Existing columns with those two names are overwritten, and all others are preserved. Pieces of
    equal length are assigned by content hash, so the result does not depend on partitioning.
    Duplicate rows each get their own slot, and empty input produces empty output. Raises
    `DataCheckError` if a length is null or outside the range 1 to `capacity`.
    """
    return _pack_materialized(materialize(pieces), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with concatenated `ids` and the origin and offset of its `pieces`."""
    piece_struct = struct("offset", struct(*_ORIGIN_COLUMNS).alias("origin"), "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece_struct)).alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "parts.origin AS pieces",
        )
    )


def split_sequences(sequences: DataFrame) -> DataFrame:
    """Invert `assemble_sequences`, returning `chunk_documents` pieces with `sequence_id` and `offset`."""
    token_bytes = TOKEN_ID_DTYPE.itemsize
    return sequences.select("sequence_id", "ids", inline("pieces")).selectExpr(
        *_ORIGIN_COLUMNS[:-1],
        f"substring(ids, int({token_bytes} * offset) + 1, int({token_bytes} * length)) AS ids",
        "sequence_id",
        "offset",
    )


@temporary_scratch()
def write_sequences(pieces: DataFrame, capacity: int, folder: str) -> None:
    """Pack the output of `chunk_documents` and publish the sequences as a new version in `folder`.

    The input is evaluated once. Full-length pieces are written directly to their final location, so
    only shorter ones are packed and shuffled. Sequence ids are unique but not consecutive. Duplicate
    rows and invalid lengths are handled as in `pack_pieces`. Empty input publishes an empty version.
    """
    spark = pieces.sparkSession
    single_piece_sequences = pieces.withColumn("offset", lit(0).cast("long")).select(
        (2 * monotonically_increasing_id() + 1).alias("sequence_id"),
        "ids",
        array(struct(*_ORIGIN_COLUMNS)).alias("pieces"),
        when(col("length") == capacity, "full").otherwise("loose").alias("kind"),
    )
    with new_version(spark, folder) as path:
        staging_folder = ManagedFolder(spark, f"{path}/kind=loose")
        single_piece_sequences.write.parquet(
            path, "append", partitionBy="kind", compression="zstd"
        )
        short_pieces = split_sequences(
            spark.read.schema(_SEQUENCE_SCHEMA).parquet(staging_folder.path)
        )
        packed = _pack_materialized(short_pieces, capacity).withColumn(
            "sequence_id", 2 * col("sequence_id")
        )
        assemble_sequences(packed).write.parquet(
            f"{path}/kind=packed", compression="zstd"
        )
        staging_folder.remove()


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of the sequences in `folder`, with the `assemble_sequences` schema."""
    return (
        spark.read.schema(_SEQUENCE_SCHEMA)
        .parquet(current_path(spark, folder))
        .drop("kind")
    )


def _pack_materialized(pieces: DataFrame, capacity: int) -> DataFrame:
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("long")
    group_key = when(length.between(1, capacity), length).alias("group")
    sort_key = content_hash(pieces).alias("lot")
    ranking = Ranking(pieces.select(struct("*").alias("row"), group_key, sort_key))
    if None in (histogram := ranking.counts):
        raise DataCheckError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = create_small_table(
        pieces.sparkSession,
        _iter_placements(plan_bins(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )
    return (
        ranking.ranked(sorted(histogram))
        .join(broadcast(placements), "group")
        .where("rank >= low AND rank < high")
        .selectExpr(
            "row.*",
            "sequence + (rank - low) DIV each AS sequence_id",
            "indent + (rank - low) % each * group AS offset",
        )
    )


def _iter_placements(plan: list[BinPattern]) -> Iterator[tuple]:
    """Yield the range of ranks assigned to each piece length in each bin pattern."""
    n_assigned, first_sequence_id = Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, pieces_per_sequence in pattern:
            start_rank = n_assigned[length]
            n_assigned[length] += pieces_per_sequence * n_sequences
            yield length, start_rank, n_assigned[
                length
            ], first_sequence_id, pieces_per_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence_id += n_sequences
