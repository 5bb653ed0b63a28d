"""Executor-side steps of the Jaccard join, each on one bounded block of the incidence matrix.

A matrix row is a distinct set of shingles, identified by a 96-bit digest. A column is the leading
48 bits of a shingle's hash. An entry is a column with its log frequency packed into the higher
bits, so that sorting entries puts the rarest first.

Two rows may be assigned to several of the same hosts. The pair is linked at their `home` if they
share one, and otherwise at the first common host where either row is inner.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    string_buffers,
)
from starcast.llm.words import WordSpans

ROW_ID_DTYPE = np.dtype("V12")
COLUMN_BITS = 48

# A row's placement in a tile: its `block` within the `host`, and the `other` block in the pair.
PLACEMENT_COLUMNS = ("home", "host", "block", "other")

# The earlier hosts that a row is assigned to, and the subset where it is inner.
HOST_LIST_COLUMNS = ("hosts", "inner_hosts")

# The increase in an encoded entry when its column's frequency doubles.
_STEPS_PER_DOUBLING = 512
FREQUENCY_DOUBLING_OFFSET = _STEPS_PER_DOUBLING << COLUMN_BITS

# Sketch size in 64-bit words, enough to distinguish unrelated rows of up to about 3,500 entries.
_SKETCH_WORDS = 32

# Tiles are multiplied `_PANEL_SIZE` columns at a time. The dense product is used when it needs
# fewer than `_DENSE_SPEEDUP` times as many operations as the sparse product.
_PANEL_SIZE = 2048
_DENSE_SPEEDUP = 1024


class Rows(NamedTuple):
    """Full or partial matrix rows in compressed sparse row (CSR) layout."""

    names: np.ndarray
    columns: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Rows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[indices]
        columns = self.columns[concat_ranges(self.offsets[indices], lengths)]
        return Rows(self.names[indices], columns, lengths_to_offsets(lengths))

    def without(self, seen: set[bytes]) -> "Rows":
        """Deduplicate by row id, skipping ids already in `seen` and adding new ids to it."""
        unseen = {
            row_id: idx
            for idx, row_id in enumerate(self.names.tolist())
            if row_id not in seen
        }
        seen.update(unseen)
        return self.take(np.fromiter(unseen.values(), np.int64))

    def name_array(self) -> pa.Array:
        """Return the row ids as an Arrow binary array."""
        return binary_array(self.names, np.arange(len(self.names) + 1))


def shingle_rows(texts: pa.Array, shingle_words: int) -> Rows:
    """Convert each text to a matrix row of distinct shingle hashes."""
    words = WordSpans(pc.ascii_lower(texts))
    shingle_starts, hashes = words.shingles(shingle_words)
    offsets = np.searchsorted(shingle_starts, words.offsets)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes) | run_start_mask(words.text[shingle_starts])
    hashes, offsets = hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
    digests = (
        hashlib.sha256(hashes[start:end]).digest() for start, end in pairwise(offsets)
    )
    row_ids = np.frombuffer(
        b"".join(digest[: ROW_ID_DTYPE.itemsize] for digest in digests), ROW_ID_DTYPE
    )
    return Rows(row_ids, (hashes >> 64 - COLUMN_BITS).view(np.int64), offsets)


def encode_entries(columns: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Pack each column's quantized log frequency into the bits above the column hash."""
    log_frequencies = np.rint(np.log2(frequencies) * _STEPS_PER_DOUBLING).astype(
        np.int64
    )
    return log_frequencies << COLUMN_BITS | columns


def sketch_rows(entries: pa.Array) -> pa.Array:
    """Build a fixed-size XOR bitmap sketch per row, where each entry toggles one bit."""
    columns, offsets = flatten_lists(entries)
    words = np.zeros(len(entries) * _SKETCH_WORDS, np.int64)
    word_idx = (
        offsets_to_run_ids(offsets) * _SKETCH_WORDS + columns // 64 % _SKETCH_WORDS
    )
    np.bitwise_xor.at(words, word_idx, 1 << columns % 64)
    return binary_array(words, _SKETCH_WORDS * np.arange(len(entries) + 1))


def prefilter_tiles(tiles: pa.Array, threshold: Fraction) -> np.ndarray:
    """Return a mask over the flattened tiles of rows whose sketch allows a match in their tile.

    The Hamming distance between two sketches is a lower bound on the number of differing entries.
    Each row scans its tile circularly and stops at its first candidate match, so near-duplicates
    exit early.
    """
    rows = pa.RecordBatch.from_struct_array(tiles.flatten())
    lengths = np.asarray(tiles.value_lengths())
    size = np.asarray(rows["size"])
    n_entries = np.asarray(rows["n_entries"], np.int64)
    home, host, block, other_block = (
        np.asarray(rows[name]) for name in PLACEMENT_COLUMNS
    )
    sketches = (
        string_buffers(rows["sketch"])[0].view(np.uint64).reshape(-1, _SKETCH_WORDS)
    )
    tile_start, tile_length = (
        np.repeat(values, lengths)
        for values in (lengths_to_offsets(lengths)[:-1], lengths)
    )
    matched, step = np.zeros(len(rows), bool), 1
    pending = np.flatnonzero(tile_length > step)
    while len(pending):
        right = (
            tile_start[pending]
            + (pending - tile_start[pending] + step) % tile_length[pending]
        )
        eligible = (home[pending] != home[right]) | (home[right] == host[right])
        eligible &= other_block[pending] == block[right]
        left, right = pending[eligible], right[eligible]
        hamming = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (n_entries[left] + n_entries[right] - hamming) // 2
        is_candidate = _is_similar(max_overlap, size[left] + size[right], threshold)
        matched[left[is_candidate]] = matched[right[is_candidate]] = True
        step += 1
        pending = pending[~matched[pending] & (tile_length[pending] > step)]
    return matched


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply the row blocks `low` and `high` and aggregate the pairs that meet the threshold.

    Returns one record per linked `row`, with the number of documents it is linked to and its
    `root`, the minimum row id in its connected component within the tile.
    """
    tile = tile.sort_by("row").combine_chunks().to_batches()[0]
    size, copies, block = (
        np.asarray(tile[name]) for name in ("size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    matrix = Rows(block, *flatten_lists(tile["entries"]))
    overlaps = count_overlaps(matrix.take(left), matrix.take(right))
    similar = _is_similar(overlaps, size[left, None] + size[right], threshold)
    i, j = np.nonzero(similar & ~_belongs_to_other_host(tile, left, right))
    distinct_mask = (left[i] < right[j]) | (block[left[i]] != block[right[j]])
    src = left[i[distinct_mask]]
    dst = right[j[distinct_mask]]
    links = np.bincount(src, copies[dst], len(size)) + np.bincount(
        dst, copies[src], len(size)
    )
    roots = tile["row"].take(_min_component_labels(src, dst, len(size)))
    linked = pa.table(
        {"row": tile["row"], "root": roots, "links": links.astype(np.int64)}
    )
    return linked.filter(links > 0)


def count_overlaps(left: Rows, right: Rows) -> np.ndarray:
    """Count the shared columns for every pair of a left row and a right row."""
    shape = len(left.names), len(right.names)
    (left_row, left_column), (right_row, right_column) = _align_common_columns(
        left, right
    )
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, left_column.max(initial=-1) + 1, _PANEL_SIZE):
        left_panel = slice(*np.searchsorted(left_column, [start, start + _PANEL_SIZE]))
        right_panel = slice(
            *np.searchsorted(right_column, [start, start + _PANEL_SIZE])
        )
        left_idx = left_column[left_panel] - start
        right_idx = right_column[right_panel] - start
        right_counts = np.bincount(right_idx)
        if right_counts[left_idx].sum() * _DENSE_SPEEDUP > overlaps.size * len(
            right_counts
        ):
            left_dense, right_dense = (
                np.zeros((n_rows, len(right_counts)), np.float32) for n_rows in shape
            )
            left_dense[left_row[left_panel], left_idx] = right_dense[
                right_row[right_panel], right_idx
            ] = 1
            overlaps += (left_dense @ right_dense.T).astype(np.int64)
        else:
            matches = right_row[right_panel][
                concat_ranges(
                    lengths_to_offsets(right_counts)[left_idx], right_counts[left_idx]
                )
            ]
            flat_idx = (
                np.repeat(left_row[left_panel], right_counts[left_idx]) * shape[1]
                + matches
            )
            np.add.at(overlaps.ravel(), flat_idx, 1)
    return overlaps


def _is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Test for Jaccard similarity >= n / d, i.e. overlap >= n / (n + d) of the summed set sizes."""
    n, d = threshold.as_integer_ratio()
    return (n + d) * overlaps >= n * size_sums


def _align_common_columns(
    left: Rows, right: Rows
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Reindex the shared columns and return each side's (row, column) indices, sorted by column."""
    distinct, codes = np.unique(
        np.append(left.columns, right.columns), return_inverse=True
    )
    sides = np.split(codes, [len(left.columns)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(distinct)) for side in sides)
    )
    reindexed, result = np.cumsum(is_shared) - 1, []
    for rows, side in zip((left, right), sides):
        shared_idx = np.flatnonzero(is_shared[side])
        shared_idx = shared_idx[np.argsort(side[shared_idx])]
        result.append(
            (offsets_to_run_ids(rows.offsets)[shared_idx], reindexed[side[shared_idx]])
        )
    return result


def _min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of a small graph with the minimum node id in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _belongs_to_other_host(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that are handled by another host."""
    home = np.asarray(tile["home"])
    has_earlier_host = False
    if len(tile["inner_hosts"].flatten()):
        hosts, inner_hosts = (
            Rows(home, *flatten_lists(tile[name])) for name in HOST_LIST_COLUMNS
        )
        has_earlier_host = count_overlaps(inner_hosts.take(left), hosts.take(right)) > 0
        has_earlier_host |= (
            count_overlaps(hosts.take(left), inner_hosts.take(right)) > 0
        )
    has_other_home = home != np.asarray(tile["host"])
    return np.where(
        home[left, None] == home[right], has_other_home[right], has_earlier_host
    )
