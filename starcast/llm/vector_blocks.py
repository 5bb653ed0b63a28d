"""Labelled vectors stored as Parquet blocks in Hilbert order, each with a zone map.

Each table row is one block, holding the `vec_ids`, `labels` and flattened `vectors` of neighbours
on the Hilbert curve. Its zone map consists of the per-dimension `low` and `high` and the label
range. These are separate columns, so they can be read without the vectors. Consecutive blocks form
a shard: a `shelf` partition directory small enough to fit in one task's memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starcast.errors import DataCheckError
from starcast.llm.arrays import binary_array, list_array, to_padded_matrix
from starcast.llm.hilbert import MAX_BITS, hilbert_keys
from starcast.llm.tasks import Batches, map_batches
from starcast.session import shuffle_partitions
from starcast.sources.versions import publish

SCALE = 256
BLOCK_ROWS = 256

ZONE_MAP_COLUMNS = ("low", "high", "least_label", "greatest_label")

# Approximate Hilbert key size in bits, split across dimensions with at least one bit each.
_KEY_BITS = 256

# A search replicates each anchor to every shard it needs, so shards are large. For parallelism, a
# small table is still split into up to the target number of shards, each with a few blocks or more.
_TARGET_SHARD_BYTES = 1 << 26
_TARGET_NUM_SHARDS = 128
_MIN_BLOCKS_PER_SHARD = 4

_COMPONENT_BYTES = {"SMALLINT": 2, "INT": 4, "BIGINT": 8}
_ID_AND_LABEL_BYTES = 16


class Block(NamedTuple):
    """A matrix of vectors, one per row, with their ids and labels."""

    vec_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def at(cls, blocks: pa.RecordBatch, row: int) -> "Block":
        """Unpack one row of the block table."""
        vec_ids, labels, flat = (
            np.asarray(blocks[name][row].values) for name in cls._fields
        )
        return cls(vec_ids, labels, flat.reshape(len(vec_ids), -1))


def write_vector_blocks(
    embeddings: DataFrame,
    path: str,
    *,
    scale: float = SCALE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Publish rows of `vec_id`, `embedding` and integer `label` as blocks, and read them back.

    Each component x is quantised to the integer `floor(scale * x)`, so that scores are exact; a
    value that overflows 64 bits raises `DataCheckError`. Rows with a null id, label, vector or
    component, or with a non-finite component, are dropped. Shorter vectors, including empty ones,
    are zero-padded. Duplicate rows are kept, empty input produces no blocks, and other columns
    are ignored.
    """
    if block_rows < 1:
        raise ValueError("A block must hold at least one row")
    rows = embeddings.selectExpr(
        "bigint(vec_id)", "bigint(label)", "CAST(embedding AS ARRAY<DOUBLE>)"
    ).dropna()
    n_rows, mins, maxs = _compute_vector_stats(rows, scale)
    max_abs = max(-mins.min(), maxs.max())
    n_dims = len(mins)
    sql_type = next(
        (name for name, size in _COMPONENT_BYTES.items() if max_abs < 256**size / 2),
        None,
    )
    if sql_type is None:
        raise DataCheckError(
            f"A scaled component of {max_abs} is too large for exact scores"
        )
    bits = min(max(_KEY_BITS // n_dims, 1), MAX_BITS)

    def add_hilbert_keys(batches: Batches) -> Iterator[tuple]:
        for vec_ids, labels, vectors in _quantise_batches(batches, scale, n_dims):
            cells = (vectors - mins) / (maxs - mins + 1) * 2**bits
            keys = hilbert_keys(cells.clip(max=2**bits - 1), bits)
            row_offsets = np.arange(len(keys) + 1)
            vector_array = list_array(
                vectors.astype(np.int64).ravel(), row_offsets * n_dims
            )
            yield binary_array(
                keys.ravel(), row_offsets * keys.shape[1]
            ), vec_ids, labels, vector_array

    def build_blocks(batches: Batches) -> Iterator[list]:
        shard_id = TaskContext.get().partitionId()
        for block_id, block in enumerate(_rebatch(batches, block_rows)):
            vec_ids = np.asarray(block["vec_id"])
            labels = np.asarray(block["label"])
            vectors = np.asarray(block["vector"].flatten()).reshape(-1, n_dims)
            zone_map = vectors.min(0), vectors.max(0), labels.min(), labels.max()
            row = block_id, *zone_map, vec_ids, labels, vectors.ravel(), shard_id
            yield [[value] for value in row]

    n_full_shards = (
        n_rows
        * (n_dims * _COMPONENT_BYTES[sql_type] + _ID_AND_LABEL_BYTES)
        // _TARGET_SHARD_BYTES
    )
    n_partitions = shuffle_partitions(rows.sparkSession)
    min_shards = min(
        n_rows // (_MIN_BLOCKS_PER_SHARD * block_rows), n_partitions, _TARGET_NUM_SHARDS
    )
    schema = f"place BINARY, vec_id BIGINT, label BIGINT, vector ARRAY<{sql_type}>"
    # Salt the range key with the input partition id so heavily duplicated rows can be split up.
    sorted_rows = (
        map_batches(rows, add_hilbert_keys, schema)
        .withColumn("part", spark_partition_id())
        .repartitionByRange(
            max(n_full_shards + 1, min_shards), "place", "vec_id", "part"
        )
        .sortWithinPartitions("place", "vec_id")
    )
    schema = (
        f"block INT, low ARRAY<{sql_type}>, high ARRAY<{sql_type}>, least_label BIGINT,"
        " greatest_label BIGINT, vec_ids ARRAY<BIGINT>, labels ARRAY<BIGINT>,"
        f" vectors ARRAY<{sql_type}>, shelf INT"
    )
    return publish(
        map_batches(sorted_rows, build_blocks, schema), path, partition_by=["shelf"]
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of all left and right rows. Raise if they could exceed 61 bits."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    upper_bound = (np.abs(left_float) @ np.abs(right_float).max(axis=0, initial=0)).max(
        initial=0
    )
    if upper_bound < 2.0**52:
        return (left_float @ right_float.T).astype(np.int64)
    if upper_bound < 2.0**61:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError(
        "The vectors are too long for exact scores; choose a smaller scale"
    )


def compute_score_bounds(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum inner product of each vector with any point in each zone."""
    by_sign = np.hstack([vectors.clip(min=0), vectors.clip(max=0)])
    corners = np.hstack([low, high]), np.hstack([high, low])
    return inner_products(by_sign, corners[0]), inner_products(by_sign, corners[1])


def _compute_vector_stats(
    rows: DataFrame, scale: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the valid row count and the per-dimension min and max, extended to include zero."""

    def compute_batch_stats(batches: Batches) -> Iterator[tuple]:
        for _, _, vectors in _quantise_batches(batches, scale, 1):
            n_dims = vectors.shape[1]
            yield np.arange(n_dims), np.full(n_dims, len(vectors)), vectors.min(
                0
            ), vectors.max(0)

    batch_stats = map_batches(
        rows, compute_batch_stats, "dimension BIGINT, n BIGINT, low DOUBLE, high DOUBLE"
    )
    ranges = (
        batch_stats.groupBy("dimension")
        .agg(F.sum("n"), F.min("low"), F.max("high"))
        .collect()
    )
    _, counts, low, high = zip(*sorted(ranges) or [(0, 0, 0.0, 0.0)])
    return counts[0], np.minimum(low, 0), np.maximum(high, 0)


def _quantise_batches(batches: Batches, scale: float, min_dims: int) -> Iterator[Block]:
    """Yield each batch's valid rows as integer-valued doubles, padded to at least `min_dims`."""
    for batch in batches:
        components = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
        is_valid = np.ones(len(batch), bool)
        is_valid[
            np.asarray(batch["embedding"].value_parent_indices())[
                ~np.isfinite(components)
            ]
        ] = 0
        if len(rows := batch.filter(is_valid)):
            vectors = np.floor(
                scale * to_padded_matrix(rows["embedding"], 0.0, min_dims)
            )
            yield Block(np.asarray(rows["vec_id"]), np.asarray(rows["label"]), vectors)


def _rebatch(batches: Batches, size: int) -> Batches:
    """Regroup rows into batches of `size`. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        cutoff = len(rows) - len(rows) % size
        yield from (rows[start : start + size] for start in range(0, cutoff, size))
        remainder = [rows[cutoff:]]
    yield from filter(len, remainder)
