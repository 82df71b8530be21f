"""Words of Arrow text columns as 64-bit hashes, computed by numpy on the raw UTF-8 bytes.

Every function works on one block of rows inside a task.  ``blocks`` keeps a
block near ``BLOCK_BYTES`` of text, so memory follows the longest single text
and not the batch size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 512 << 10
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    row: np.ndarray     # row of each word within the block
    hash: np.ndarray    # 64-bit hash of its bytes
    start: np.ndarray   # byte range in the block's data
    end: np.ndarray
    bounds: np.ndarray  # words of row i are bounds[i]:bounds[i + 1]


def blocks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into runs of rows of about BLOCK_BYTES; yields (first row, slice)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and the offset of each row in them."""
    column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash factor and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        n = max(n, BLOCK_BYTES + 4096)
        for k, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


def words(column: pa.Array, inside: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """Maximal runs of bytes for which ``inside`` holds, never across rows."""
    data, offsets = utf8(pc.utf8_lower(column) if lower else column)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    member = inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(member & (edge[:-1] | ~np.concatenate(([False], member[:-1]))))
    end = np.flatnonzero(member & (edge[1:] | ~np.concatenate((member[1:], [False])))) + 1
    power, inverse = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    bounds = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), hashes, start, end, bounds)


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``width`` words within one row."""
    last = len(found.hash) - width + 1
    if last <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.row[:last] == found.row[width - 1:])
    rolled = found.hash[first]
    for k in range(1, width):
        rolled = mix(rolled) + found.hash[first + k]
    return first, mix(rolled)


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; 0 for a row without any."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def by_block(column: pa.Array, work, kind: pa.DataType) -> pa.Array:
    """Apply ``work`` (text slice -> numpy values) to each block and join the results."""
    parts = [pa.array(work(part), kind) for _, part in blocks(column)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def text_blocks(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Batches cut into blocks: (rows, their text column)."""
    for batch in batches:
        for first, part in blocks(batch.column(text)):
            yield batch.slice(first, len(part)), part
