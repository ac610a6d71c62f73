"""The prefix trie against a plain dictionary of beginnings, on invented turns."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from trendlens.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        turns = [(r or "", t or "") for r, t in turns]
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_matches_a_dictionary(spark):
    rng, conversations = random.Random(9), {}
    for conv in range(400):  # made-up turns
        before = list(conversations[rng.randrange(conv)]) if conv and rng.random() < 0.7 else []
        turns = before[: rng.randint(0, 14)] + [(rng.choice(["user", "assistant", None]), rng.choice(["Yes a", "No", "", None, f"x {conv} y"])) for _ in range(rng.randint(0, 6))]
        conversations[conv] = turns
    conversations |= {1000 + i: [("user", f"Line {t}") for t in range(70)] for i in range(300)}
    rows = [(conv, t or None, role, text) for conv, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit(1), "words": F.lit(2)}).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(conversation_trie(df, ids)) == expected(conversations)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).collect() == []
    assert found(conversation_trie(empty, spark.createDataFrame([(4,), (2,), (2,)], "conv_id long"))) == expected({2: [], 4: []})
    one = spark.createDataFrame([(3, 1, "user", "a"), (3, 1, "user", "a"), (None, 1, "user", "b")], SCHEMA)
    assert found(conversation_trie(one)) == expected({3: [("user", "a")] * 2})
