"""Removal of passages that an earlier document already holds.

A passage is a window of consecutive words, hashed with a Rabin-Karp
polynomial.  Shuffling the hash of every window would move several times the
corpus, so windows are first narrowed down through anchors: of the 4-word runs
inside a window, the one with the smallest hash.  Equal windows have equal
anchors and neighbouring windows mostly share theirs, so the anchors are a
fifth as many.  Only windows whose anchor occurs twice can repeat; those are
counted one by one.

1. Documents whose whole text repeats that of a smaller ``doc_id`` are settled
   first; groups of copies take no part in what follows.
2. Anchors are counted, and each document gets the list of its repeated ones.
3. Windows under a repeated anchor are grouped by hash; the smallest ``doc_id``
   keeps the window, all others get it in their list of repeated windows.
4. Each document's repeated windows merge into maximal intervals of words,
   which are cut out.

The texts are partitioned by ``doc_id`` once; all steps read that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import Words, mix, rolling, slices

ANCHOR_WORDS = 4


def _starts(words: Words, window: int) -> np.ndarray:
    """Words at which a window starts that lies in one row."""
    n = max(0, len(words.rows) - window + 1)
    return np.flatnonzero(words.rows[:n] == words.rows[window - 1 :][:n])


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For the window at each word, the smallest hash of the short runs inside it."""
    size = min(ANCHOR_WORDS, window)
    least, wide, needed = mix(rolling(hashes, size)), 1, window - size + 1
    while wide < needed:  # the minimum over `wide` runs, doubled until it covers the window
        step = min(wide, needed - wide)
        least, wide = np.minimum(least[:-step], least[step:]), wide + step
    return least


def _keyed(ids: pa.Array, rows: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(keys.view(np.int64))], names=["doc_id", "key"])


def _originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the documents that have an id and aren't copies."""
    for batch in slices(batches):
        yield batch.filter(pa.compute.and_(batch.column("doc_id").is_valid(), batch.column("copy").is_null()))


def _anchors(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _originals(batches):
            words = Words(batch.column("text"))
            starts = _starts(words, window)
            at, anchors = words.rows[starts], _window_anchors(words.hashes(), window)[starts]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1])
            yield _keyed(batch.column("doc_id"), at[new], anchors[new])

    return rows


def _listed(lists: pa.Array, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key, given row by row in order, is in the list of its row."""
    found = np.zeros(len(keys), dtype=bool)
    for row in np.flatnonzero(lists.is_valid()):
        a, b = np.searchsorted(rows, [row, row + 1])
        found[a:b] = np.isin(keys[a:b], lists[row].values.to_numpy().view(np.uint64))
    return found


def _shared_windows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _originals(batches):
            batch = batch.filter(batch.column("keys").is_valid())
            words = Words(batch.column("text"))
            hashes, starts = words.hashes(), _starts(words, window)
            at = words.rows[starts]
            shared = _listed(batch.column("keys"), at, _window_anchors(hashes, window)[starts])
            yield _keyed(batch.column("doc_id"), at[shared], mix(rolling(hashes, window))[starts[shared]])

    return rows


def removed_words(words: Words, lists: pa.Array, copies: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a repeated window: the union of the windows is a set of maximal intervals."""
    starts = _starts(words, window)
    if lists.null_count < len(lists):
        starts = starts[_listed(lists, words.rows[starts], mix(rolling(words.hashes(), window))[starts])]
    else:
        starts = starts[:0]
    edges = np.bincount(starts, minlength=len(words.rows) + window + 1) - np.bincount(
        starts + window, minlength=len(words.rows) + window + 1)
    return (np.cumsum(edges)[: len(words.rows)] > 0) | (copies & (words.counts >= window))[words.rows]


def _cut(window: int, spacing: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            removed = removed_words(words, batch.column("keys"), batch.column("copy").is_valid().to_numpy(False), window)
            n_removed = np.bincount(words.rows[removed], minlength=batch.num_rows)
            kept = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if spacing and not n_removed[row]:
                    kept.append(text)
                    continue
                found = (text or "").encode().split()
                if n_removed[row]:
                    stay = ~removed[words.bounds[row] : words.bounds[row + 1]]
                    found = [found[i] for i in np.flatnonzero(stay)]
                kept.append(b" ".join(found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(words.counts.astype(np.int64)), pa.array(n_removed.astype(np.int64)),
                 pa.array(kept, pa.string())], names=["row", "n_words", "n_removed", "kept_text"])

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 13, spacing: bool = False) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller ``doc_id``.

    Returns one row per input row: ``row``, a struct of the input's columns
    but the text; ``n_words`` and ``n_removed``; ``kept_text``, the remaining
    words joined by one space.  With ``spacing``, texts that lose nothing stay
    as they are.  Windows are judged on the input, not on what is left.

    Null and blank texts have no words.  A row without ``doc_id`` keeps its
    text and removes nothing elsewhere; rows with the same ``doc_id`` don't
    remove each other's words.  Further columns travel inside ``row``, so no
    name can clash.
    """
    texts = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    hashed = docs.select("doc_id", F.sha2("text", 256).alias("whole"))
    owners = hashed.groupBy("whole").agg(F.min("doc_id").alias("owner"))
    copies = (hashed.join(owners, "whole").groupBy("doc_id").agg(F.min(F.col("doc_id") > F.col("owner")).alias("copy"))
              .where("copy"))
    texts = texts.join(copies, "doc_id", "left")

    # Each use reads all columns, so that the partitioned texts are one exchange and not three.
    anchors = texts.mapInArrow(_anchors(window), "doc_id long, key long")
    shared = anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    shared = anchors.join(shared, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    windows = texts.join(shared, "doc_id", "left").mapInArrow(_shared_windows(window), "doc_id long, key long")
    owners = windows.groupBy("key").agg(F.min("doc_id").alias("owner"))
    repeated = (windows.join(owners, "key").where("doc_id > owner")
                .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))

    row_type = texts.schema["row"].dataType.simpleString()
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _cut(window, spacing), f"row {row_type}, n_words long, n_removed long, kept_text string")
