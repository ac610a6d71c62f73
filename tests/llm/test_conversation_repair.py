"""Conversation repair against a search through all edits, on invented turns."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from trendlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string"


def outcomes(rows, most):
    """Cost, edits and turns of every way to edit a list of (role, text, fault), with at most so many insertions in a row."""
    ways = [(0, "", [])]
    for role, text, fault in rows:
        new = []
        for cost, edits, turns in ways:
            for inserted in (x for n in range(most + 1) for x in product(("user", "assistant"), repeat=n)):
                before = (cost + 2 * len(inserted), edits + "I" * len(inserted), turns + [(r, "") for r in inserted])
                new.append((before[0] + 3, before[1] + "D", before[2]))
                if fault in (None, "truncated"):
                    extra = fault == "truncated"
                    new.append((before[0] + extra, before[1] + "K", before[2] + [(role, text)]))
                    new += [(before[0] + 2 + extra, before[1] + "R", before[2] + [(r, text)]) for r in ("user", "assistant")]
        ways = new
    for cost, edits, turns in ways:
        for inserted in (x for n in range(most + 1) for x in product(("user", "assistant"), repeat=n)):
            yield cost + 2 * len(inserted), edits + "I" * len(inserted), turns + [(r, "") for r in inserted]


def expected(turns):
    """Faults and the cheapest repair of one conversation's (turn, role, text)."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        words = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    legal = re.compile(r"(s?(ua)+)?")
    sound = [w for w in outcomes(rows, 2 if len(rows) < 3 else 1) if legal.fullmatch("".join(r[:1] or "?" for r, _ in w[2]))]
    cost, edits, mended = min(sound, key=lambda w: w[:2])
    initials = [r[:1] for r, _, _ in rows]
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, mended)


def test_repairs_are_the_cheapest(spark):
    rng, rows = random.Random(4), []
    for conv in range(250):  # made-up turns
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = rng.choice(["Yes.", "No! ", "And then", "Well?\n", "", None, " \t"])
            rows.append((conv, rng.choice([turn, turn, 2 * turn, None]), role, text))
    df = spark.createDataFrame(rows + [(None, 1, "user", "x")], SCHEMA).withColumns({"copy": F.lit(1), "audit": F.lit(2), "gap": F.lit(3)}).repartition(5)
    audits = repair.audit_conversations(df)
    got = {r.conv_id: r[1:] for r in audits.collect()}
    mended = {}
    repaired = repair.repair_conversations(df, audits)
    for r in repaired.orderBy("conv_id", "position").collect():
        mended.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(repaired).collect()}
    assert len(got) == 250 and digests.keys() == mended.keys()
    for conv in range(250):
        want = expected([r[1:] for r in rows if r[0] == conv])
        assert got[conv] == want[:7], conv
        assert mended.get(conv, []) == want[7]
        if conv in mended:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in want[7]).encode()).hexdigest()


def test_long_conversations(spark):
    turns = [(7, t, "user" if t % 2 else "assistant", f"Line {t}.") for t in range(30_001)]  # made up; starts with the assistant
    turns += [(8, t, "user", f"Question {t % 9_000}?") for t in range(10_000)]
    got = {r.conv_id: r for r in repair.audit_conversations(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert (got[7].cost, got[7].audit) == (2, "I" + "K" * 30_001)
    assert (got[8].duplicate, got[8].illegal, got[8].cost) == (1_000, 9_999, 4_500 * 2 + 1_000 * 3)


def test_blocks_end_between_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_TURNS", 3)
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", f"Made up {t}.") for c in range(40) for t in range(c % 7 + 1)]
    df = spark.createDataFrame(turns, SCHEMA).repartition(1, "conv_id").sortWithinPartitions("conv_id", "turn").toArrow()
    columns = [df["conv_id"].to_numpy(), (df["turn"].to_numpy() % 2 * 4 + 4).astype("int8"), df["turn"].to_numpy() * 0]
    parts = [repair.pa.RecordBatch.from_arrays([repair.pa.array(c[i : i + 5]) for c in columns], names=["conv_id", "symbol", "gap"]) for i in range(0, len(turns), 5)]
    got = [row for batch in repair._audit(iter(parts)) for row in zip(batch["conv_id"].to_pylist(), batch["audit"].to_pylist())]
    assert got == [(c, "K" * (c % 7 + 1) + "I" * (c % 7 % 2 == 0)) for c in range(40)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    audits = repair.audit_conversations(empty)
    assert audits.collect() == [] and repair.conversation_digests(repair.repair_conversations(empty, audits)).collect() == []
