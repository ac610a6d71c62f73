"""Byte-pair encoding by backtracking over longest token matches, and decoding through an offset table.

Merging pairs by rank costs a search per merge.  The encoder instead walks a
word from the left: an Aho-Corasick automaton over the vocabulary gives the
tokens that start at each place, and the longest one that may follow the token
before it is taken.  Two tokens may stand side by side if merging their joint
text gives back just these two; the answers are kept in a table.  Where nothing
fits, the last token is taken back and the next shorter one tried.  As every
prefix has one encoding only, no place is tried twice, and the result is what
the merges give.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trendlens.llm.words import slices

#: Stands for the vocabulary's end-of-word mark while a word is encoded; no byte is written with it.
END = "\n"
#: Python's own split takes these for white space, the vocabulary doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
SPACE = regex.compile(r"\s+")
#: Encodings of so many words and answers on so many pairs are kept by each Python worker.
KEPT_WORDS = 300_000
KEPT_PAIRS = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Encoder:
    """Encodes and decodes text with a vocabulary in the JSON format of the tokenizers library.

    Made for vocabularies of lower-case words with an end-of-word mark:
    normalised by composition, white space and case, split by a pattern, with
    bytes written as letters.
    """

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids = {self._inner(token): i for token, i in model["vocab"].items()}
        self.ranks = {(self._inner(a), self._inner(b)): rank for rank, (a, b) in enumerate(model["merges"])}
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.vocabulary = vocabulary
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token[::-1], token)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        names = {i: token for token, i in model["vocab"].items()} | {i: token for token, i in self.added.items()}
        pieces = [(names.get(i, "") + " ").encode() if i in names else b"" for i in range(max(names) + 1)]
        self.table = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.table_offsets = np.cumsum([0, *map(len, pieces)])

    def _inner(self, token: str) -> str:
        return token.removesuffix(self.suffix) + END if token.endswith(self.suffix) and token != self.suffix else token

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by plain merging: the pair of lowest rank first, from the left."""
        parts = list(text)
        if text.endswith(END):
            parts[-2:] = ["".join(parts[-2:])]
        rank, none = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank(pair, none) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, before: str, token: str) -> bool:
        """Whether `token` may follow `before`; with nothing before it, whether merges can make it."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        found = self.pairs[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return found

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, written in byte letters and closed by END."""
        last = len(word) - 1
        starts: list[list[str]] = [[] for _ in word]
        for end, token in self.automaton.iter(word[::-1]):
            starts[last - end].append(token)  # the automaton names the longest first
        choices = [iter(tokens) for tokens in starts]
        path, at, dead, known = [""], 0, set(), self.pairs.get
        while at <= last:
            before = path[-1]
            for token in choices[at]:
                fits = known((before, token))
                if (self.compatible(before, token) if fits is None else fits) and at + len(token) not in dead:
                    path.append(token)
                    at += len(token)
                    break
            else:
                if not at:
                    raise ValueError(f"the vocabulary can't write {word!r}")
                dead.add(at)
                at -= len(path.pop())
        return [self.ids[token] for token in path[1:]]

    def _word_ids(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            ids = self.encode_word(word.encode().decode("latin-1").translate(self.letters) + END)
            found = self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                out.append(np.uint32(self.added[part]).tobytes())
                continue
            # No word crosses white space, so what stands between white space is kept with its ids.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = SPACE.split(plain) if any(c in plain for c in SEPARATORS) else plain.split()
            for kept in (self.chunks, self.words):
                if len(kept) >= KEPT_WORDS:
                    kept.clear()
            new = set(chunks).difference(self.chunks)
            if any(unicodedata.category(c) == "Cn" for chunk in new if not chunk.isascii() for c in chunk):
                out.append(self._encode_unassigned(part))
                continue
            for chunk in new:
                self.chunks[chunk] = b"".join(map(self._word_ids, self.word_pattern.findall(chunk)))
            out.extend(map(self.chunks.__getitem__, chunks))
        return b"".join(out)

    def _encode_unassigned(self, text: str) -> bytes:
        """Encode a text with characters that Python's Unicode tables lack.

        Whether such a character is a letter depends on each library's Unicode
        version, so the library that the vocabulary is made for splits the words.
        """
        library = Tokenizer.from_str(self.vocabulary)
        words = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
        return np.array([i for letters, _ in words for i in self.encode_word(letters + END)], dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The tokens' names, with a space between them."""
        found = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        lengths = self.table_offsets[found + 1] - self.table_offsets[found]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.table_offsets[found] - ends + lengths, lengths)
        return self.table[at].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.

    The session's own machine reads it, and tasks get its content, a few MB.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Columns ``doc_id``, ``ids`` (BINARY, little-endian unsigned 32-bit token ids) and ``n_tokens``.

    One row per input row, whole texts; null and blank texts have no tokens.
    Repeated rows and null ids stay as they are, other columns are left out.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        for batch in slices(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())],
                names=["doc_id", "ids", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids binary, n_tokens long")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The columns of ``encode_texts`` and ``decoded``, the text that the ids stand for; null ids give an empty text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(vocabulary)
        for batch in slices(batches, "ids"):
            decoded = [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids", "n_tokens").mapInArrow(rows, "doc_id long, ids binary, n_tokens long, decoded string")
