"""Prefix trie of conversations: which first turns are shared, by how many, and how many words sharing saves.

1. Each turn adds to a running digest of its conversation, so equal digests
   mean equal beginnings.  A conversation is handed on in blocks of a few turns,
   and those with the same block after the same beginning are counted together.
2. Only where different blocks follow the same beginning are they taken apart,
   to find the turn at which they part.  All other blocks are chains as they are.
3. Sums over subtrees double their reach each round: a node hands its sum to the
   ancestor 1, 2, 4, ... levels up.  Only nodes that conversations share take
   part; below them, every conversation is a chain of its own.

Texts are hashed where they lie.  What moves is a digest for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.packing import WORD
from trendlens.session import checkpoint_root

BLOCK_TURNS = 4
#: Digest of a beginning without turns.
ROOT = bytes(16)
#: Ids of conversations that end in the same node are first joined in ranges of so many.
ID_RANGE = 256
BLOCK = pa.schema([("conv_id", pa.int64()), ("parent", pa.binary()), ("node", pa.binary()), ("depth", pa.int64()), ("last", pa.bool_()),
                   ("turns", pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int64())])))])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each conversation, whose turns follow each other."""
    conv, parent, node, depth, turns = None, ROOT, ROOT, 0, []

    def block(last: bool) -> dict:
        return {"conv_id": conv, "parent": parent, "node": node, "depth": depth, "last": last, "turns": turns}

    for batch in batches:
        out = []
        for conv_id, digest, words in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != conv:
                if turns:
                    out.append(block(True))
                conv, parent, node, depth, turns = conv_id, ROOT, ROOT, 0, []
            elif len(turns) == BLOCK_TURNS:
                out.append(block(False))
                parent, depth, turns = node, depth + BLOCK_TURNS, []
            node = hashlib.md5(node + digest, usedforsecurity=False).digest()
            turns.append({"node": node, "words": words})
        yield pa.RecordBatch.from_pylist(out, BLOCK)
    yield pa.RecordBatch.from_pylist([block(True)] if turns else [], BLOCK)


def _taken_apart(blocks: DataFrame) -> DataFrame:
    """One row for each turn of the blocks: a node, its parent, depth and words, and the conversations behind it."""
    turns = blocks.select("*", F.posexplode("turns").alias("at", "turn"))
    before = F.when(F.col("at") == 0, F.col("parent")).otherwise(F.get("turns", F.col("at") - 1)["node"])
    return turns.select("turn.node", before.alias("parent"), (F.col("depth") + F.col("at") + 1).alias("depth"), "turn.words", "n_convs", "conv_id")


def _merged(rows: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in kept], F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over its subtree, itself included; ``parent`` is null for the root.

    After k rounds a node has the sum of all nodes less than 2^k levels below it
    and knows its ancestor 2^k levels up, so the rounds grow with the logarithm
    of the depth.
    """
    state = nodes.select("node", F.col("parent").alias("up"), *values).checkpoint()
    while not state.where("up IS NOT NULL").isEmpty():
        gained = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        higher = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = state.join(gained, "node", "left").join(higher, "up", "left").select(
            "node", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]).checkpoint()
    return state.drop("up")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose parts follow each other."""
    current, hashed = None, hashlib.sha256()

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["node", "ends_sha256"])

    for batch in batches:
        done = []
        for node, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if node == current:
                hashed.update(b",")
            else:
                if current is not None:
                    done.append((current, hashed.hexdigest()))
                current, hashed = node, hashlib.sha256()
            hashed.update(ids.encode())
        yield digests(done)
    yield digests([(current, hashed.hexdigest())] if current is not None else [])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, a digest of the ascending, comma-joined ``conv_id`` that end there."""
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ranges = ranges.select("node", "range", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    ordered = ranges.repartition("node").sortWithinPartitions("node", "range")
    return ordered.select("node", "ids").mapInArrow(_hash_lists, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``, which have no turns.  Two turns are equal if
    role and text are; null counts as empty.  Turns are ordered by number, those
    without one first, and by digest where numbers repeat.  Rows without
    ``conv_id`` are left out, as are other columns.  Without conversations there
    is no row.

    Returns ``conv_id``, the smallest that begins so, ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (words that
    needn't be repeated if each node of the subtree is stored once) and
    ``ends_sha256``, a digest of the conversations that end there.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary")))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    hashed = hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "words")
    blocks = hashed.mapInArrow(_blocks, "conv_id long, parent binary, node binary, depth long, last boolean, turns array<struct<node binary, words long>>")
    blocks = blocks.checkpoint()

    ends = blocks.where("last").select("node", "conv_id")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id"))

    # Blocks at the beginning nearly always have siblings; among the others, the parents with several blocks tell.
    distinct = _merged(blocks.withColumn("n_convs", F.lit(1)), ["parent", "node"], ["depth", "turns"]).checkpoint()
    first, later = distinct.where("depth = 0"), distinct.where("depth > 0")
    forks = later.groupBy("parent").count().where("count > 1").select("parent")
    parting = _taken_apart(first.unionByName(later.join(forks, "parent", "left_semi").select(first.columns)))
    chains = _taken_apart(later.join(forks, "parent", "left_anti").select(first.columns))
    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = reduce(DataFrame.unionByName, [_merged(parting, ["node"], ["parent", "depth", "words"]), chains, root])
    nodes = nodes.checkpoint()

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("chains"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children", "chains"])
    # A chain that only one conversation follows has one leaf and saves nothing.
    shared = nodes.where("n_convs > 1").select("node", "parent", (F.col("chains") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                                                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(shared, ["n_leaves", "saved_tokens"])
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, "node", "left").join(end_digests(ends), "node", "left").join(parents, "parent", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
