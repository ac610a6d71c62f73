"""Whitespace-separated words of Arrow text columns as NumPy arrays, hashed without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: A slice of a batch holds about this many text bytes, which bounds the memory of the arrays made from it.
SLICE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Lower case with ASCII punctuation as white space, for words as a dictionary lists them.
PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in LOWER], dtype=np.uint8)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the len + 1 offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    if data is None or first == last:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[first:last], offsets - first


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about `limit` bytes of a text or binary column, one row at least."""
    for batch in batches:
        column = batch.column(text)
        offsets = np.r_[0, np.cumsum(pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """Words `[^\\x20\\x09-\\x0D]+` of each row of a text column: byte bounds and the row each word is in.

    ``letters`` maps each byte to another one first.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray | None = None) -> None:
        self.data, self.offsets = text_buffer(column)
        if letters is not None:
            self.data = letters[self.data]
        inside = ~IS_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[inner] = inside[inner]
        ends[inner - 1] = inside[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.zeros(len(self.starts), dtype=np.uint64)
        lengths = self.ends - self.starts
        which, at, step = slice(None), self.starts, 0
        while len(at):
            out[which] = out[which] * MULTIPLIER + BYTE_VALUES[self.data[at]]
            step += 1
            which = np.flatnonzero(lengths > step) if step == 1 else which[lengths[which] > step]
            at = self.starts[which] + step
        return mix(out + lengths.astype(np.uint64))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp polynomial of every run of `length` neighbouring hashes, modulo 2**64."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out *= MULTIPLIER
        out += hashes[i : i + n]
    return out
