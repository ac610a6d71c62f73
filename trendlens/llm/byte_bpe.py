"""Byte-level byte-pair encoding in two tiers, and decoding through an offset table.

A pattern splits a text into pieces, which are encoded one by one.  Most pieces
are tokens themselves: a minimal perfect hash, which holds every token of the
vocabulary in a table without gaps, answers these with one comparison.  All
others are merged from their bytes: the bytes form a linked list, and a heap
gives the neighbours whose joint token has the lowest rank, the leftmost first.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from trendlens.llm.words import slices

#: Contractions, words, numbers, other signs, white space at the end of a line or text, other white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between other white space, or after it at the end: here the pattern may take spaces together.
WIDE_SPACE = regex.compile(r"\s (?:\s|\Z)")
#: Each Python worker keeps the encodings of so many pieces and of so many stretches between spaces.
KEPT_PIECES, KEPT_STRETCHES = 400_000, 800_000
#: Seeds of the perfect hash are multiples of this odd number, so that each spreads a number anew.
SEED_STEP = 0x1E3779B97F4A7C15


class PerfectHash:
    """A read-only dictionary whose n keys fill a table of n places.

    A key's hash gives it a group and a number.  Each group has a seed that
    sends the numbers of all its keys to free places; groups of one key, which
    come last, name their place instead (as a negative number).
    """

    def __init__(self, items: dict[bytes, int]) -> None:
        self.size = len(items)
        self.seeds = [0] * self.size
        self.places: list[tuple[bytes, int] | None] = [None] * self.size
        groups = defaultdict(list)
        for key in items:
            number, group = divmod(xxh64_intdigest(key), self.size)
            groups[group].append((number, key))
        many = sorted((g for g in groups if len(groups[g]) > 1), key=lambda g: (-len(groups[g]), g))
        for group in many:
            seed, places = 0, []
            while len(set(places)) < len(groups[group]) or any(self.places[p] for p in places):
                seed += SEED_STEP
                places = [(number * seed >> 32) % self.size for number, _ in groups[group]]
            self.seeds[group] = seed
            for place, (_, key) in zip(places, groups[group]):
                self.places[place] = key, items[key]
        free = [p for p, item in enumerate(self.places) if item is None]
        for place, group in zip(free, sorted(groups.keys() - many)):
            key = groups[group][0][1]
            self.seeds[group], self.places[place] = -1 - place, (key, items[key])

    def get(self, key: bytes) -> int | None:
        """The key's value, None if it is none of the n keys."""
        number, group = divmod(xxh64_intdigest(key), self.size)
        seed = self.seeds[group]
        found, value = self.places[-1 - seed if seed < 0 else (number * seed >> 32) % self.size]
        return value if found == key else None


def _characters(pattern: str) -> set[str]:
    """All characters that the tiktoken library's own expressions count to a class."""
    single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return set(single.decode_bytes(single.encode_ordinary(every)).decode())


@lru_cache(maxsize=4)
def split_pattern(pattern: str = PATTERN) -> str:
    """The pattern for the regex library, without letters and numbers that only its newer Unicode tables know."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name in (r"\p{L}", r"\p{N}"):
        newer = sorted(map(ord, set(regex.findall(name, every)) - _characters(f"{name}+")))
        starts = [b for a, b in zip([-1, *newer], newer) if b != a + 1]
        ends = [a for a, b in zip(newer, [*newer[1:], -1]) if b != a + 1]
        if newer:
            ranges = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))
            pattern = pattern.replace(name, f"[{name}--[{ranges}]]")
    return pattern


class Encoder:
    """Encodes and decodes text with ranked tokens, given as lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        pairs = [line.split() for line in ranks.splitlines() if line]
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.whole, self.joint = PerfectHash(tokens).get, tokens.get
        self.split = regex.compile(pattern, regex.V1).findall
        self.pieces: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}
        names = {rank: token for token, rank in tokens.items()}
        ordered = [names.get(rank, b"") for rank in range(max(names) + 1)]
        self.bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self.offsets = np.cumsum([0, *map(len, ordered)])

    def merged(self, piece: bytes) -> list[int]:
        """Token ids of a piece by merging neighbours, the lowest rank first."""
        size, rank_of = len(piece), self.joint
        after, before = [*range(1, size + 1), size], [*range(-1, size)]  # where the next and the previous part start
        heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := rank_of(piece[at : at + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if middle < 0 or middle >= size or after[middle] != end:
                continue  # one of the two parts has been merged with another one
            after[start], after[middle], before[end] = end, -1, start
            if start and (rank := rank_of(piece[before[start] : end])) is not None:
                heappush(heap, (rank, before[start], end))
            if end < size and (rank := rank_of(piece[start : after[end]])) is not None:
                heappush(heap, (rank, start, after[end]))
        out, at = [], 0
        while at < size:
            out.append(rank_of(piece[at : after[at]]))
            at = after[at]
        return out

    def _split_ids(self, text: str) -> bytes:
        """Token ids of a text that the pattern splits."""
        pieces, known = self.split(text), self.pieces
        if len(known) >= KEPT_PIECES:
            known.clear()
        for piece in pieces:
            if piece not in known:
                data = piece.encode()
                rank = self.whole(data)
                ids = self.merged(data) if rank is None else (rank,)
                known[piece] = pack(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        A single space always begins a piece.  So the stretches that spaces
        separate can be split one by one, and are kept with their ids.
        """
        if WIDE_SPACE.search(text):
            return self._split_ids(text)
        first, *stretches = text.split(" ")
        known = self.stretches
        if len(known) >= KEPT_STRETCHES:
            known.clear()
        for stretch in set(stretches).difference(known):
            known[stretch] = self._split_ids(" " + stretch)
        return self._split_ids(first) + b"".join(map(known.__getitem__, stretches))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' bytes, one after the other."""
        found = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        lengths = self.offsets[found + 1] - self.offsets[found]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[found] - ends + lengths, lengths)
        return self.bytes[at].tobytes()


@lru_cache(maxsize=2)
def encoder(ranks: bytes, pattern: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(ranks, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names.

    The session's own machine reads it, and tasks get its content, a few MB.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_bytes(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Columns ``doc_id``, ``ids`` (BINARY, little-endian unsigned 32-bit token ids) and ``n_tokens``.

    One row per input row, whole texts; null and empty texts have no tokens,
    blank ones do.  Repeated rows and null ids stay as they are, other columns
    are left out.
    """
    pattern = split_pattern(pattern)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks, pattern)
        for batch in slices(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                names=["doc_id", "ids", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids binary, n_tokens long")


def decode_bytes(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """The columns of ``encode_bytes`` and ``decoded`` (BINARY), the bytes that the ids stand for; none for null ids."""
    pattern = split_pattern(pattern)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(ranks, pattern)
        for batch in slices(batches, "ids"):
            decoded = [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(rows, "doc_id long, ids binary, n_tokens long, decoded binary")
