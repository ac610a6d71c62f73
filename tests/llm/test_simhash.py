"""SimHash groups against brute force on invented texts and fingerprints."""

import random
import re

import numpy as np
import xxhash

from tests.llm.texts import documents, prose
from trendlens.llm import simhash
from trendlens.llm.components import connected_components


def roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def test_words_two_bits_apart_share_a_code_key():
    patterns = simhash.error_patterns()
    assert set((patterns >= 0).sum(axis=1)) == {1, 6}
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 200)
    for a in range(23):
        for b in range(a, 23):
            x, y = (simhash.code_keys(w, patterns) for w in (words, words ^ (1 << a) ^ (1 << b) * (a != b)))
            shared = (x[:, :, None] == y[:, None, :]) & (x[:, :, None] >= 0)
            assert shared.any(axis=(1, 2)).all()


def test_groups_match_brute_force(spark):
    base = prose(400, 1)
    texts = [base, base.upper(), base + "x", base + "x y z", None, "", "  ", "One", "one", "one two", prose(400, 2), prose(3000, 3),
             *[base.replace("w7 ", f"v{i} ", 1) for i in range(20)], *[prose(6, i) for i in range(20)], "É é", "é É"]
    want = {i: fingerprint(t) for i, t in enumerate(texts)}
    groups = roots(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 2)
    got = simhash.simhash_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.bits % 2**64, r.component_id) for r in got} == {i: (want[i], groups[i]) for i in want}


def test_large_groups_of_near_fingerprints(spark):
    rng = random.Random(5)
    centre, values = rng.getrandbits(64), set()
    while len(values) < 400:
        values.add(centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) * rng.randrange(2))
    values = sorted(v - 2**64 * (v >> 63) for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    for most in (1, 2):
        links = simhash.fingerprint_links(prints, most)
        assert all(((a ^ b) % 2**64).bit_count() <= most for a, b in links.collect())
        want = roots(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= most)
        got = {v: v for v in values} | {r.node: r.root for r in connected_components(links).collect()}
        assert got == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)] + [(500, 501), (501, 500), (9, 9)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(101), 0) | {500: 500, 501: 500}


def test_odd_tables(spark):
    assert simhash.simhash_groups(documents(spark, [])).collect() == []
    df = documents(spark, ["same text"] * 3, [5, 5, None]).selectExpr("*", "1 AS bits", "2 AS first")
    assert sorted((str(r.doc_id), r.component_id) for r in simhash.simhash_groups(df).collect()) == [("5", 5), ("5", 5), ("None", 5)]
