"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

The binary Golay code of length 23 puts every 23-bit word within 3 bits of
exactly one codeword.  The key set of a word is all codewords within 4 bits of
it: one or six, and two words that differ in at most 2 bits always have one in
common.  A 64-bit fingerprint is cut into three segments.  When two
fingerprints differ in at most 2 bits, one segment is equal and the next one
differs in at most 2 bits, so they share a key made of that exact segment and
one codeword index of the next.  Fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.words import LOWER, slices, text_buffer
from trendlens.session import checkpoint_root

#: Coefficients of the code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CODE_BITS, INDEX_SHIFT = 23, 11
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints under one key that are compared pair by pair; larger groups meet through their neighbourhoods.
PAIRED_GROUP = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for codewords, else it tells the error pattern."""
    out = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, INDEX_SHIFT - 1, -1):
        out = np.where(out >> bit & 1, out ^ (GENERATOR << (bit - INDEX_SHIFT)), out)
    return out


def error_patterns() -> np.ndarray:
    """For each remainder, the one or six patterns of at most 4 bits that lead to a codeword; -1 fills up."""
    table = np.full((1 << INDEX_SHIFT, 6), -1, dtype=np.int64)
    filled = np.zeros(1 << INDEX_SHIFT, dtype=np.int64)
    for size in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_BITS), size)], dtype=np.int64)
        for pattern, rest in zip(patterns, remainders(patterns)):
            table[rest, filled[rest]] = pattern
            filled[rest] += 1
    return table


def code_keys(words: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, -1 where there are fewer than six."""
    found = patterns[remainders(words)]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> INDEX_SHIFT)


def _fingerprint(words: list[bytes], shingle: int) -> int:
    """Bit b is 1 if it is set in over half of the shingles' XXH64 values; no words give 0."""
    if not words:
        return 0
    text = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.r_[0, ends[:-1]][:n].tolist()
    ends = (ends[-n:] - 1).tolist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [text[a:b] for a, b in zip(starts, ends)], repeat(42)), dtype="<u8", count=n)
    columns = hashes.view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    """All columns but the text, and ``bits``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffer(batch.column("text"))
            data = LOWER[data].tobytes()
            found = [_fingerprint(data[a:b].split(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield batch.drop_columns("text").append_column("bits", pa.array(found, pa.int64()))

    return rows


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = error_patterns()
    for batch in batches:
        signed = batch.column("bits").to_numpy()
        bits = signed.view(np.uint64)
        parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i, exact in enumerate(parts):
            near = code_keys(parts[(i + 1) % len(parts)], patterns)
            row, column = np.nonzero(near >= 0)
            key = (exact[row] * len(parts) + i) << (CODE_BITS - INDEX_SHIFT) | near[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(signed[row])], names=["key", "bits"])


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``bits``) that join all within ``max_bits`` differing bits.

    Up to 64 fingerprints under a key are compared pair by pair.  In larger
    groups, each fingerprint names all values within half the distance of it
    and links to the smallest fingerprint that names the same value.  Every
    such link is true, they join the same fingerprints as all pairs would, and
    their number grows with the fingerprints, not with their square.
    """
    keyed = prints.mapInArrow(_keys, "key long, bits long")
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = keyed.join(groups, "key")
    few = grouped.where(F.col("n") <= PAIRED_GROUP).select("key", "bits")
    pairs = (few.join(few.select("key", F.col("bits").alias("other")), "key").where("bits < other")
             .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits).select("bits", "other"))
    many = grouped.where(F.col("n") > PAIRED_GROUP).select("bits").distinct()
    flips = [F.col("bits").bitwiseXOR(F.lit(_signed(bit))) for bit in range(64)]
    near = many.select("bits", F.explode(F.array("bits", *flips)).alias("value"))
    if max_bits == 1:
        hubs = many.select(F.col("bits").alias("value"), F.col("bits").alias("other"))
    else:
        hubs = near.groupBy("value").agg(F.min("bits").alias("other"))
    return pairs.unionByName(near.join(hubs, "value").where("bits != other").select("bits", "other"))


def _signed(bit: int) -> int:
    return 1 << bit if bit < 63 else -(1 << 63)


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns ``doc_id``, ``bits`` (the fingerprint) and ``component_id``, one row per input row.

    Texts are lower-cased (A-Z) and cut into runs of ``shingle`` words,
    repeats included; a shorter text is one run.  Documents whose fingerprints
    differ in at most ``max_bits`` bits (1 or 2) are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    Null and blank texts have fingerprint 0 and link like any other.  A row
    without ``doc_id`` gets the component of its fingerprint.  Rows with the
    same ``doc_id`` stay separate rows.
    """
    prints = _checked(docs.select("doc_id", "text"), "doc_id long", shingle, max_bits)
    owners, least = _firsts(prints, F.col("doc_id"), max_bits)
    groups = owners.join(least.withColumnRenamed("least", "component_id"), "root").select("bits", "component_id")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def surplus_rows(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Column ``row`` of all rows but one of each group that ``simhash_groups`` links.

    ``docs`` has ``doc_id``, ``text`` and ``row``, a struct that no two rows
    share.  The row with the smallest ``doc_id`` is spared, of several the one
    with the smallest ``row``; those without ``doc_id`` come last.
    """
    kind = docs.schema["row"].dataType.simpleString()
    prints = _checked(docs.select("doc_id", "row", "text"), f"doc_id long, row {kind}", shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    spared = _firsts(prints, order, max_bits)[1].select("least.row")
    return prints.select("row").join(spared, "row", "left_anti")


def _checked(docs: DataFrame, columns: str, shingle: int, max_bits: int) -> DataFrame:
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    checkpoint_root(docs.sparkSession)
    return docs.mapInArrow(_fingerprints(shingle), f"{columns}, bits long").checkpoint()


def _firsts(prints: DataFrame, order: Column, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The group (``root``) of each fingerprint, and the ``least`` value of `order` in each group."""
    owners = prints.groupBy("bits").agg(F.min(order).alias("first"))
    roots = connected_components(fingerprint_links(owners.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    owners = owners.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    return owners, owners.groupBy("root").agg(F.min("first").alias("least"))
