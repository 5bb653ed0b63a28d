"""Patched frame-of-reference (PFOR) encoding of token ids, and its file format.

Each block of 128 ids stores its minimum and each id's delta from that minimum, bit-packed to the
width needed for a chosen percentile of the deltas. Larger deltas are exceptions, whose positions
and high bits are stored separately. A file has the following sections, all little-endian:

    header      magic bytes and the sizes of the other sections
    documents   id and token count of each document
    index       minimum, plane offset and exception offset of each block, then a sentinel entry
    planes      bit planes of each block, each holding one bit of all 128 deltas in 16 bytes
    places      position of each exception within its block, in one byte
    surpluses   high bits of each exception, in one, two or four bytes
"""

import math
from typing import BinaryIO, NamedTuple

import numpy as np

from starcast.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128

_MAGIC = b"STARPFOR"
_SIZE_FIELDS = ("documents", "blocks", "planes", "exceptions", "surplus_bytes")
_HEADER_DTYPE = np.dtype([("mark", "S8"), *((name, "<u4") for name in _SIZE_FIELDS)])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_DTYPE = np.dtype((np.uint8, BLOCK_SIZE // 8))


class Blocks(NamedTuple):
    """Consecutive encoded blocks. The first three fields have one element per block."""

    minima: np.ndarray
    widths: np.ndarray
    n_exceptions: np.ndarray
    planes: np.ndarray
    places: np.ndarray
    surpluses: np.ndarray


def encode_blocks(token_ids: np.ndarray, percentile: float) -> Blocks:
    """Encode uint32 token ids, padding the last block by repeating the last id."""
    block_matrix = np.append(
        token_ids, np.repeat(token_ids[-1:], -len(token_ids) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    sorted_ids = np.sort(block_matrix, axis=1)
    minima = sorted_ids[:, 0].copy()
    deltas = block_matrix - minima[:, None]
    bit_widths = np.frexp(
        sorted_ids[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minima
    )[1]
    plane_mask = np.arange(bit_widths.max(initial=0)) < bit_widths[:, None]
    planes = np.empty(plane_mask.shape, _PLANE_DTYPE)
    for bit in range(plane_mask.shape[1]):
        planes[:, bit] = np.packbits((deltas >> bit).astype(np.uint8) & 1, axis=1)
    high_bits = deltas >> bit_widths.astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    exception_bits = high_bits[block_idx, positions].astype(
        np.min_scalar_type(high_bits.max(initial=0))
    )
    n_exceptions = np.bincount(block_idx, minlength=len(block_matrix))
    return Blocks(
        minima,
        bit_widths,
        n_exceptions,
        planes[plane_mask],
        positions.astype(np.uint8),
        exception_bits,
    )


def decode_blocks(blocks: Blocks) -> np.ndarray:
    """Decode whole blocks into token ids, including any padding."""
    plane_mask = np.arange(blocks.widths.max(initial=0)) < blocks.widths[:, None]
    planes = np.zeros(plane_mask.shape, _PLANE_DTYPE)
    planes[plane_mask] = blocks.planes
    deltas = np.zeros((len(plane_mask), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(plane_mask.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1)
    block_idx = np.repeat(np.arange(len(plane_mask)), blocks.n_exceptions)
    deltas[block_idx, blocks.places] |= (
        blocks.surpluses << blocks.widths.astype(np.uint32)[block_idx]
    )
    return (deltas + blocks.minima[:, None]).ravel()


class TokenFileBuilder:
    """Encodes documents incrementally, buffering complete blocks in encoded form until written."""

    def __init__(self, percentile: float) -> None:
        self.n_tokens = 0
        self._percentile = percentile
        self._documents: list[np.ndarray] = []
        self._coded: list[Blocks] = []
        self._open_block = np.zeros(0, np.uint32)

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append `DOCUMENT_DTYPE` records and their token ids."""
        self.n_tokens += len(token_ids)
        self._documents.append(documents)
        pending = np.concatenate([self._open_block, token_ids])
        full_blocks, self._open_block = np.split(
            pending, [len(pending) // BLOCK_SIZE * BLOCK_SIZE]
        )
        self._coded.append(encode_blocks(full_blocks, self._percentile))

    def write(self, file: BinaryIO) -> None:
        """Write all buffered documents to `file`."""
        parts = Blocks(
            *zip(*self._coded, encode_blocks(self._open_block, self._percentile))
        )
        documents = np.concatenate(self._documents)
        exception_bits = np.concatenate(parts.surpluses)
        index = np.zeros(sum(map(len, parts.minima)) + 1, _INDEX_DTYPE)
        index["minimum"][:-1] = np.concatenate(parts.minima)
        index["plane"] = lengths_to_offsets(np.concatenate(parts.widths))
        index["exception"] = lengths_to_offsets(np.concatenate(parts.n_exceptions))
        sizes = len(documents), len(index) - 1, index["plane"][-1], len(exception_bits)
        header = np.array([(_MAGIC, *sizes, exception_bits.itemsize)], _HEADER_DTYPE)
        for section in (
            header,
            documents,
            index,
            *parts.planes,
            *parts.places,
            exception_bits,
        ):
            file.write(section.tobytes())


class TokenFile:
    """Random-access token file reader that loads only the blocks it needs. Does not require Spark.

    `documents` holds the `DOCUMENT_DTYPE` records, and `offsets` holds their token offsets.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(0)
        header = file.read(_HEADER_DTYPE.itemsize)
        if len(header) < _HEADER_DTYPE.itemsize or not header.startswith(_MAGIC):
            raise ValueError("This is not a token file")
        _, n_documents, n_blocks, n_planes, n_exceptions, exception_width = (
            np.frombuffer(header, _HEADER_DTYPE).item()
        )
        self._sections = {}
        byte_offset = _HEADER_DTYPE.itemsize
        for name, dtype, count in (
            ("documents", DOCUMENT_DTYPE, n_documents),
            ("index", _INDEX_DTYPE, n_blocks + 1),
            ("planes", _PLANE_DTYPE, n_planes),
            ("places", np.dtype(np.uint8), n_exceptions),
            ("surpluses", np.dtype(f"<u{exception_width}"), n_exceptions),
        ):
            self._sections[name] = byte_offset, dtype
            byte_offset += count * dtype.itemsize
        self.documents = self._read("documents", 0, n_documents)
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from position `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start <= end <= self.offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}")
        index = self._read(
            "index", start // BLOCK_SIZE, math.ceil(end / BLOCK_SIZE) + 1
        )
        plane_offsets = index["plane"]
        exception_offsets = index["exception"]
        blocks = Blocks(
            index["minimum"][:-1],
            np.diff(plane_offsets),
            np.diff(exception_offsets),
            self._read("planes", plane_offsets[0], plane_offsets[-1]),
            self._read("places", exception_offsets[0], exception_offsets[-1]),
            self._read("surpluses", exception_offsets[0], exception_offsets[-1]),
        )
        return decode_blocks(blocks)[start % BLOCK_SIZE :][: end - start]

    def _read(self, section: str, start: int, end: int) -> np.ndarray:
        (byte_offset, dtype), count = self._sections[section], int(end) - int(start)
        self._file.seek(byte_offset + int(start) * dtype.itemsize)
        return np.frombuffer(self._file.read(count * dtype.itemsize), dtype, count)
