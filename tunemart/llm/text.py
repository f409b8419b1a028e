"""Words, lines and hashes of whole UTF-8 texts, worked out for a block of documents at once.

Arrow hands a task its texts as one run of bytes with offsets.  The helpers here
find words and hash them with a few numpy passes over those bytes, so no text is
copied into Python strings and memory follows the block, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

# The byte values of ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given byte values."""
    flags = np.zeros(256, bool)
    flags[list(members)] = True
    return flags


def lower_table() -> np.ndarray:
    """A byte map that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


IS_SPACE = byte_set(WHITE_SPACE)
LOWER = lower_table()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to exponent n."""
    if len(_powers["up"]) <= n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Texts:
    """The bytes of a block of texts; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mapped(self, table: np.ndarray) -> Texts:
        """The same texts with every byte replaced through a table of 256 bytes."""
        return Texts(table[self.data], self.offsets)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of each text's bytes are flagged (one flag per byte of the block)."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes, and each text's first run.

        A run never crosses from one text into the next.  Text i has the runs
        first[i] to first[i + 1].
        """
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = np.unique(self.offsets)
        edges = edges[(edges > 0) & (edges < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        up, down = _powers_to(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into blocks of about ``max_bytes`` of whole texts.

    A text longer than that makes a block of its own.  A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        if not len(texts):
            continue
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            stop = min(stop, len(texts))
            yield batch.slice(at, stop - at), Texts(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
            at = stop


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` neighbouring words within each text.

    Returns the hash and first word of every window and each text's first window.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[at + k]
    return mix(total), at, offsets


def list_array(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A two-dimensional array as an Arrow column of lists, one per row."""
    offsets = np.arange(0, values.size + 1, max(values.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))
