"""Embedding operators and packing against brute force on invented rows."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.test_simhash import roots
from tests.llm.texts import documents
from trendlens.llm.near_vectors import near_vector_groups
from trendlens.llm.neighbours import nearest_neighbours
from trendlens.llm.packing import best_boundaries, pack_documents


def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * rng.uniform(0.05, 0.3, (60, 1))
    rows = [(i, [float(np.float32(x)) for x in v], i % 3) for i, v in enumerate(np.r_[base, near, base[:5], 2 * base[:5]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], 0), (2002, rows[0][1], 0)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def cosine(a, b):
    if not (a and b) or len(a) != len(b) or None in a + b:
        return None
    a, b = np.array(a), np.array(b)
    with np.errstate(all="ignore"):
        out = float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))
    return out if np.isfinite(out) else None


def test_near_vectors(spark):
    rows, df = vectors(spark)
    data = {i: (v, label) for i, v, label in rows}

    def linked(a, b):
        (v, x), (w, y) = data[a], data[b]
        return x is not None and x == y and (cosine(v, w) or 0) >= 0.93

    want = roots(list(data), linked)
    links = {i: sum(linked(i, j) for j in data if j != i) for i in data}
    got = near_vector_groups(df.withColumns({"first": F.lit(1), "cell": F.lit(2)})).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (links[i], want[i], want[i] == i) for i in data}
    assert near_vector_groups(df.limit(0)).collect() == []


def test_neighbours(spark):
    rows, df = vectors(spark)
    asked = [r for r in rows if r[0] % 10 == 0]
    want, got = [], nearest_neighbours(df, df.where("vec_id % 10 = 0")).collect()
    for i, v, _ in asked:
        near = sorted((-round(c, 9), j, c) for j, w, _ in rows if j != i and (c := cosine(v, w)) is not None)[:5]
        want += [(i, rank, j) for rank, (_, j, _) in enumerate(near, 1)]
    found = {(r.query_id, r.rank, r.vec_id) for r in got}
    assert len(got) == len(want) and len(found & set(want)) >= 0.9 * len(want)
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0][:4] == [210, 215, 2000, 2001]
    assert nearest_neighbours(df, df.limit(0)).collect() == []


def test_neighbours_far_from_all_others(spark):
    rng, rows = np.random.default_rng(6), []
    for length in range(8, 24):  # a tight cluster of each length, and one vector opposite to it
        rows += [(100 * length + i, (1 + rng.normal(size=length) / 50).tolist()) for i in range(3 + length % 8)] + [(100 * length + 99, [-1.0] * length)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = set()
    for i, v in rows:
        near = sorted((-c, j) for j, w in rows if i % 100 == 99 and j != i and (c := cosine(v, w)) is not None)[:5]
        want |= {(i, rank, j) for rank, (_, j) in enumerate(near, 1)}
    got = nearest_neighbours(df, df.where("vec_id % 100 = 99")).collect()
    assert len(got) == len(want) and {(r.query_id, r["rank"], r.vec_id) for r in got} == want


def test_visited_cells_are_not_broadcast(spark):
    rng = np.random.default_rng(8)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1000, 16)))], "vec_id long, embedding array<double>")
    limit = "spark.sql.maxBroadcastTableSize"
    spark.conf.set(limit, 16 << 20)  # each of the 1000 queries visits 320 cells: about 60 MB
    try:
        assert nearest_neighbours(df, df).count() == 5000
    finally:
        spark.conf.unset(limit)


def test_boundaries_are_the_best():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = sorted(rng.choice(40, 8, replace=False) + 1)
        counts = rng.integers(1, 30, 8)
        padding = lambda ends: sum(n * (min(e for e in ends if e >= size) - size) for size, n in zip(lengths, counts))
        for buckets in (1, 2, 3, 9):
            got = best_boundaries(lengths, counts, buckets)
            ways = [(*c, lengths[-1]) for c in combinations(lengths[:-1], min(buckets, 8) - 1)]
            assert got == sorted(got) and got[-1] == lengths[-1] and len(got) <= buckets and padding(got) == min(map(padding, ways))


def test_packing_keeps_every_token(spark):
    sizes = [0, 1, 5, 5, 7, 50, 99, 100, 101, 250, *range(1, 90)]
    df = documents(spark, ["w " * n for n in sizes] + [None], [*range(len(sizes) - 1), 3, None]).withColumn("bucket", F.lit(1))
    got = pack_documents(df, max_length=100, token_budget=400, buckets=4).collect()
    assert sum(r.length for r in got) == sum(sizes) and len({r.bucket for r in got if r.bucket}) == 4
    assert sorted((r.start, r.length) for r in got if r.doc_id == 9) == [(0, 100), (100, 100), (200, 50)]
    assert sorted((r.length, r.bucket, r.batch) for r in got if not r.length) == [(0, None, None)] * 2
    batches = {}
    for r in got:
        if r.length:
            assert r.length <= r.bucket
            batches.setdefault(r.batch, []).append(r.bucket)
    assert all(len(set(b)) == 1 and sum(b) <= 400 for b in batches.values())
    assert pack_documents(df.limit(0)).collect() == []
