"""Repair of conversations whose turns are missing, repeated, empty or in the wrong role.

A sound conversation alternates between user and assistant, after at most one
system turn.  Each turn becomes a symbol for its role and its fault, so the
cheapest edits depend on the symbols' order alone.  For a run of symbols, a
matrix holds the least cost of getting from each state of a conversation to
each other one, with the edits that it takes.  Matrices of neighbouring runs
combine by a min-plus product, which is associative: Re-Pair turns the most
frequent pairs of symbols into rules, each rule's matrix is worked out once
from its two parts, and all conversations share it.

A conversation's turns are read as a stream in one task.  What stays in memory
is a few bytes for each of its turns, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: States of a conversation: at its beginning, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
ROLES = "sua"  # first letters of the roles, in the order of their states
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
FAULTS = 4
SYMBOLS = (len(ROLES) + 1) * FAULTS
#: Further symbols that stand for pairs.
RULES = 240
#: Conversations are solved together once they have so many turns.
BLOCK_TURNS = 500_000

Matrix = list[list[tuple[int, str] | None]]


def follows(state: int, role: int) -> bool:
    """Whether a turn in ``role`` (the state after it) may come next."""
    return state == START if role == SYSTEM else state == USER if role == ASSISTANT else state != USER


def product(one: Matrix, other: Matrix) -> Matrix:
    """Least cost and edits through both runs; of equal costs, the edits that come first in byte order."""
    out: Matrix = []
    for row in one:
        ways = [(k, way) for k, way in enumerate(row) if way]
        out.append([])
        for j in range(len(other)):
            found = [(way[0] + other[k][j][0], k) for k, way in ways if other[k][j]]
            least = min(found, default=(None,))[0]
            out[-1].append((least, min(row[k][1] + other[k][j][1] for cost, k in found if cost == least)) if found else None)
    return out


def _insertions() -> Matrix:
    """Inserted turns that lead from state to state; the next role follows from the state."""
    out: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for start in range(4):
        for state, edits in ((USER, "I"), (ASSISTANT, "II")) if start != USER else ((ASSISTANT, "I"),):
            if state != start:
                out[start][state] = len(edits) * INSERT_COST, edits
    return out


INSERTIONS = _insertions()


def turn_matrix(symbol: int) -> Matrix:
    """Turns inserted before a turn, and then what can be done with it."""
    role, fault = divmod(symbol, FAULTS)
    out: Matrix = [[(DELETE_COST, "D") if i == j else None for j in range(4)] for i in range(4)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        for state in range(4):
            new = ASSISTANT if state == USER else USER
            out[state][new] = REROLE_COST + extra, "R"
            if role + 1 <= ASSISTANT and follows(state, role + 1):
                out[state][role + 1] = extra, "K"
    return product(INSERTIONS, out)


def compress(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Re-Pair: replace the most frequent pair by a new symbol, again and again; -1 separates sequences."""
    rules: list[tuple[int, int]] = []
    base = SYMBOLS + RULES
    while len(rules) < RULES:
        inside = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
        pairs = symbols[inside] * base + symbols[inside + 1]
        counts = np.bincount(pairs, minlength=1)
        best = int(counts.argmax())
        if counts[best] < 2:
            break
        at = inside[pairs == best]
        a, b = divmod(best, base)
        if a == b:  # of a run of equal symbols, every other one starts a pair
            first = np.r_[True, np.diff(at) > 1]
            begins = at[first][np.cumsum(first) - 1]
            at = at[(at - begins) % 2 == 0]
        symbols[at] = SYMBOLS + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((a, b))
    return symbols, rules


def cheapest_edits(sequences: list[bytes]) -> dict[bytes, tuple[int, str]]:
    """Cost and edits of each distinct sequence of symbols: K keeps a turn, R changes its role, D deletes it, I inserts one."""
    distinct = sorted(set(sequences))
    parts = [part for s in distinct for part in (np.frombuffer(s, dtype=np.uint8).astype(np.int64), np.array([-1]))]
    symbols, rules = compress(np.concatenate([np.zeros(0, dtype=np.int64), *parts]))
    matrices = [turn_matrix(symbol) for symbol in range(SYMBOLS)]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    out, start = {}, 0
    for sequence, end in zip(distinct, np.flatnonzero(symbols < 0).tolist()):
        run = [matrices[symbol] for symbol in symbols[start:end].tolist()]
        while len(run) > 1:  # neighbours first, so that no long string of edits is copied for each symbol
            run = [product(*run[i : i + 2]) if i + 1 < len(run) else run[i] for i in range(0, len(run), 2)]
        whole = product(run[0], INSERTIONS) if run else INSERTIONS
        out[sequence] = min(way for state in COMPLETE if (way := whole[START][state]))
        start = end + 1
    return out


AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audited(ids: np.ndarray, symbols: np.ndarray, gaps: np.ndarray) -> pa.RecordBatch:
    """One row for each conversation of a block of whole ones."""
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    ends = np.r_[starts[1:], len(ids)]
    data = symbols.tobytes()
    sequences = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    edits = cheapest_edits(sequences)
    roles, faults = np.divmod(symbols, FAULTS)
    # Legal neighbours: system and user, user and assistant, assistant and user.
    legal = np.isin(roles[:-1] * 4 + roles[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]) | (ids[1:] != ids[:-1])
    counts = [np.add.reduceat(part.astype(np.int64), starts) for part in (
        gaps, faults == BLANK, faults == DUPLICATE, faults == TRUNCATED, np.r_[False, ~legal])]
    cost, audit = zip(*(edits[s] for s in sequences))
    return pa.RecordBatch.from_arrays([*map(pa.array, (ids[starts], *counts)), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                      names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []
    turns = 0
    for batch in batches:
        held.append(tuple(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        turns += batch.num_rows
        if turns >= BLOCK_TURNS and held[-1][0][-1] != held[0][0][0]:
            ids, symbols, gaps = map(np.concatenate, zip(*held))
            last = int(np.searchsorted(ids, ids[-1]))
            yield _audited(ids[:last], symbols[:last], gaps[:last])
            held, turns = [(ids[last:], symbols[last:], gaps[last:])], len(ids) - last
    if turns:
        yield _audited(*map(np.concatenate, zip(*held)))


def _clean(turns: DataFrame) -> DataFrame:
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out.  Returns one row per conversation: ``gaps`` (missing turn
    numbers), the ``blank``, ``duplicate`` and ``truncated`` turns, each counted
    by its first fault, the ``illegal`` neighbours, and ``cost`` and ``audit``,
    the edits' first letters in order: Delete, Insert, Keep, Rerole.  Blank turns
    and those that repeat an earlier one are always deleted.

    Turns are ordered by number, those without one first, then by role and text.
    A null role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = _clean(turns).repartition("conv_id").withColumn("copy", F.row_number().over(same))
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.left("role", F.lit(1))), F.lit(0)), F.lit(len(ROLES) + 1)) - 1
    role = F.when(F.col("role") == "", F.lit(len(ROLES))).otherwise(role)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    gap = F.greatest(F.col("turn") - F.lag("turn").over(order) - 1, F.lit(0))
    symbols = rows.select("conv_id", "turn", "role", "text", (role * FAULTS + fault).cast("byte").alias("symbol"),
                          F.coalesce(gap, F.lit(0)).alias("gap"))
    symbols = symbols.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "symbol", "gap")
    return symbols.mapInArrow(_audit, AUDITS)


REPAIRED = "conv_id long, position long, role string, text string, edit string"


class _Mender:
    """Applies the edits of one conversation after the other to its turns."""

    def __init__(self) -> None:
        self.conv_id, self.edits, self.at, self.position, self.state = None, "", 0, 0, START
        self.rows: list[tuple] = []

    def add(self, role: str, text: str, edit: str) -> None:
        self.rows.append((self.conv_id, self.position, role, text, edit))
        self.position += 1
        self.state = 1 + ROLES.index(role[0])

    def insert(self) -> None:
        """Turns that the edits put in at this place."""
        while self.edits[self.at : self.at + 1] == "I":
            self.add(self.next_role(), "", "I")
            self.at += 1

    def next_role(self) -> str:
        return "assistant" if self.state == USER else "user"

    def begin(self, conv_id: int, edits: str) -> None:
        self.insert()
        self.conv_id, self.edits, self.at, self.position, self.state = conv_id, edits, 0, 0, START

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit != "D":
            self.add(self.next_role() if edit == "R" else role, text, edit)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "position", "role", "text", "edit"])


def _mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mender = _Mender()
    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is None:
                mender.turn(role, text)
            else:
                mender.begin(conv_id, audit)
        yield mender.batch()
    mender.insert()
    yield mender.batch()


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended turns: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and the ``edit`` that each has been through.

    ``audits`` comes from ``audit_conversations`` for the same ``turns``.
    Deleted turns are missing, inserted ones have an empty text.  The turns of a
    conversation follow each other in one partition, in order.
    """
    none = F.lit(None)
    edits = audits.select("conv_id", "audit", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"))
    rows = edits.unionByName(_clean(turns).withColumn("audit", none.cast("string"))).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_mend, REPAIRED)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, hashed = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id == current:
                hashed.update(b"\n")
            else:
                done.append((current, hashed.hexdigest()))
                current, hashed = conv_id, hashlib.sha256()
            hashed.update(f"{role}:{text}".encode())
        yield _digests(done)
    yield _digests([(current, hashed.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    rows = [row for row in rows if row[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines ``role:text`` of each conversation that ``repair_conversations`` returns, joined by newlines."""
    return repaired.mapInArrow(_digest, "conv_id long, sha256 string")
