"""Executor-side steps for counting column frequencies in the incidence matrix.

Rows are grouped into batches, identified by the `pack` column. A cell encodes a matrix column
followed by a compact batch-local row index, so full row ids are shuffled only once. Each batch's
sorted cells are range-partitioned into coarse buckets by their leading bits and delta-encoded, at
about six bytes each. The receiving task splits a bucket into stripes that fit in memory, so the
shuffle size does not depend on the number of stripes.

Hot columns are not counted. Their cells, like the row ids, can be routed through any bucket.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.llm.arrays import (
    binary_array,
    run_start_mask,
    equal_run_slices,
    lengths_to_offsets,
    offsets_to_run_ids,
    delta_encode,
    string_buffers,
    mix64,
    delta_decode,
)
from starcast.llm.incidence import (
    COLUMN_BITS,
    ROW_ID_DTYPE,
    Rows,
    encode_entries,
    shingle_rows,
)
from starcast.llm.tasks import Batches, group_sorted_batches

SHUFFLE_BLOCK_SCHEMA = "bucket INT, pack BIGINT, kind INT, payload BINARY"
STRIPE_SCHEMA = "stripe INT, numbers BINARY, payload BINARY"
ENTRY_SCHEMA = "number BIGINT, row BINARY, size BIGINT, entry BIGINT"

# Shuffle block types. The last two also serve as sentinel stripe ids.
_CELLS, _HOT_CELLS, _NAMES = 0, -1, -2

_ROW_METADATA_DTYPE = np.dtype([("name", ROW_ID_DTYPE), ("size", "<u4")])
_ROW_BITS = 64 - COLUMN_BITS
_HOT_CELLS_PER_BLOCK = 1 << 14

# A batch is flushed at this many entries or rows. Its last chunk may add as many rows again.
_MAX_BATCH_ENTRIES = 1 << 21
_MAX_BATCH_ROWS = 1 << _ROW_BITS - 1


class ColumnFrequencies(NamedTuple):
    """A sorted set of matrix columns and the number of rows containing each."""

    columns: np.ndarray
    counts: np.ndarray

    def of(self, columns: np.ndarray) -> np.ndarray:
        """Look up the frequency of each column, returning 0 for unknown columns."""
        if not len(self.columns):
            return np.zeros(len(columns), np.int64)
        indices = np.searchsorted(self.columns[:-1], columns)
        return self.counts[indices] * (self.columns[indices] == columns)


def build_deduplicated_batches(
    chunks: Iterable[pa.Array], shingle_words: int
) -> Iterator[Rows]:
    """Shingle text chunks into batches of matrix rows, deduplicating within each batch."""
    buffer, seen_ids = [], set()
    for texts in (
        c[n : n + _MAX_BATCH_ROWS]
        for c in chunks
        for n in range(0, len(c), _MAX_BATCH_ROWS)
    ):
        buffer.append(shingle_rows(texts, shingle_words).without(seen_ids))
        if (
            len(seen_ids) >= _MAX_BATCH_ROWS
            or sum(len(rows.columns) for rows in buffer) >= _MAX_BATCH_ENTRIES
        ):
            yield _concat_rows(buffer)
            buffer, seen_ids = [], set()
    if buffer:
        yield _concat_rows(buffer)


def split_into_shuffle_blocks(
    rows: Rows, batch_id: int, hot_columns: ColumnFrequencies, n_buckets: int
) -> Iterable[tuple]:
    """Encode one batch as shuffle blocks, returned as the columns of `SHUFFLE_BLOCK_SCHEMA`."""
    cells = np.sort(
        (rows.columns << _ROW_BITS | offsets_to_run_ids(rows.offsets)).view(np.uint64)
    )
    is_hot = hot_columns.of(_columns(cells)) > 0
    cells, hot_cells = cells[~is_hot], cells[is_hot]
    bucket_ids = _get_range_bucket(cells, n_buckets)
    blocks = [
        (bucket_ids[run.start], batch_id, _CELLS, delta_encode(cells[run]))
        for run in equal_run_slices(bucket_ids)
    ]
    metadata = np.rec.fromarrays(
        [rows.names, np.diff(rows.offsets)], _ROW_METADATA_DTYPE
    )
    passthrough_blocks = [(_NAMES, metadata.tobytes())]
    for start in range(0, len(hot_cells), _HOT_CELLS_PER_BLOCK):
        passthrough_blocks.append(
            (_HOT_CELLS, delta_encode(hot_cells[start:][:_HOT_CELLS_PER_BLOCK]))
        )
    for salt, content in enumerate(
        passthrough_blocks, start=mix64(np.array([batch_id])).item()
    ):
        blocks.append((salt % n_buckets, batch_id, *content))
    return zip(*blocks)


def partition_into_stripes(blocks: pa.RecordBatch, n_stripes: int) -> Iterator[list]:
    """Yield single `STRIPE_SCHEMA` rows pairing global row numbers with columns or row metadata."""
    parts = []
    for batch_id, kind, payload in zip(
        *blocks.drop_columns("bucket").to_pydict().values()
    ):
        if kind == _NAMES:
            row_numbers = batch_id << _ROW_BITS | np.arange(
                len(payload) // _ROW_METADATA_DTYPE.itemsize
            )
            yield [[kind], [row_numbers.tobytes()], [payload]]
        else:
            cells = delta_decode(payload)
            stripe_ids = (
                _get_range_bucket(cells, n_stripes)
                if kind == _CELLS
                else np.full(len(cells), kind)
            )
            row_numbers = (
                batch_id << _ROW_BITS | cells.view(np.int64) & (1 << _ROW_BITS) - 1
            )
            parts.append((stripe_ids, row_numbers, _columns(cells)))
    if parts:
        stripe_ids, row_numbers, columns = map(np.concatenate, zip(*parts))
        order = np.argsort(stripe_ids, kind="stable")
        for indices in (order[run] for run in equal_run_slices(stripe_ids[order])):
            yield [
                [stripe_ids[indices[0]]],
                [row_numbers[indices].tobytes()],
                [columns[indices].tobytes()],
            ]


def extract_shared_entries(
    batches_by_stripe: Batches, hot_columns: ColumnFrequencies
) -> Iterator[tuple]:
    """Yield `ENTRY_SCHEMA` batches: each row number's id and size, and its hot or shared entries."""
    for (stripe_id,), stripe_batches in group_sorted_batches(
        batches_by_stripe, "stripe"
    ):
        for batch in (
            stripe_batches if stripe_id < 0 else [pa.concat_batches(stripe_batches)]
        ):
            row_numbers, payload = (
                string_buffers(batch[name])[0] for name in ("numbers", "payload")
            )
            row_numbers = row_numbers.view(np.int64)
            if stripe_id == _NAMES:
                metadata = payload.view(_ROW_METADATA_DTYPE)
                row_ids = binary_array(
                    metadata["name"], np.arange(len(row_numbers) + 1)
                )
                yield row_numbers, row_ids, metadata["size"].astype(np.int64), pa.nulls(
                    len(row_numbers)
                )
            else:
                columns = payload.view(np.int64)
                frequency = (
                    hot_columns
                    if stripe_id == _HOT_CELLS
                    else _count_repeated_columns(columns)
                ).of(columns)
                shared_indices = np.flatnonzero(frequency)
                entries = encode_entries(
                    columns[shared_indices], frequency[shared_indices]
                )
                yield row_numbers[shared_indices], *[
                    pa.nulls(len(shared_indices))
                ] * 2, entries


def _concat_rows(parts: list[Rows]) -> Rows:
    row_ids, columns, offsets = zip(*parts)
    lengths = np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
    return Rows(
        np.concatenate(row_ids), np.concatenate(columns), lengths_to_offsets(lengths)
    )


def _count_repeated_columns(columns: np.ndarray) -> ColumnFrequencies:
    sorted_columns = np.sort(columns)
    repeated, duplicate_counts = np.unique(
        sorted_columns[~run_start_mask(sorted_columns)], return_counts=True
    )
    return ColumnFrequencies(repeated, duplicate_counts + 1)


def _columns(cells: np.ndarray) -> np.ndarray:
    return (cells >> _ROW_BITS).view(np.int64)


def _get_range_bucket(cells: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each cell to one of `n_ranges` equal-width column ranges."""
    return ((cells >> 32) * n_ranges >> 32).view(np.int64)
