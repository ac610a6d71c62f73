"""Nearest neighbours by multiprobe p-stable hashing.

A table puts each unit vector into a cell: its places on a few random lines,
cut into steps of equal width.  A neighbour of a query often lies just across a
step, so a query also visits the cells around its own, in the order in which
they are likely to hold neighbours: by the distance from the query to the cell.
The candidates of all tables are compared with the query in full.

How many cells to visit depends on the data.  With 64 independent components,
where the nearest vectors are at a cosine of 0.4 only, two tables and 160 cells
find 95 of 100 true neighbours; closer neighbours are found in fewer cells.
Queries that find too few vectors there, as in small tables or far from all
others, are compared with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.vectors import block, blocks_of, by_length, matrix, projections, units, usable
from trendlens.llm.words import mix
from trendlens.operators.ranking import top_k_per_group
from trendlens.session import checkpoint_root

LINES = 6
STEP = 2.0
SEED = 23
#: Steps that a visited cell may lie away from the query's on each line.
AROUND = np.array(list(product((-1, 0, 1), repeat=LINES)))


def places(vectors: np.ndarray, table: int) -> np.ndarray:
    """Where each vector lies on the table's lines, in steps."""
    lines = projections(vectors.shape[1] + 1, LINES, SEED + table)
    return vectors @ lines[:-1] / STEP + lines[-1]


def cell_keys(cells: np.ndarray, table: int, length: int) -> np.ndarray:
    out = np.full(cells.shape[:-1], mix(np.array([table << 32 | length], dtype=np.uint64))[0])
    for line in range(LINES):
        out = mix(out + cells[..., line].astype(np.int64).view(np.uint64))
    return out.view(np.int64)


def probed_cells(place: np.ndarray, table: int, length: int, probes: int) -> np.ndarray:
    """Keys of the `probes` cells nearest to each place, its own first."""
    own = np.floor(place)
    inside = place - own
    gaps = np.stack([inside, np.zeros_like(inside), 1 - inside], axis=2) ** 2
    distances = sum(gaps[:, line][:, AROUND[:, line] + 1] for line in range(LINES))
    order = np.argsort(distances, axis=1, kind="stable")[:, :probes]
    return cell_keys(own[:, None, :] + AROUND[order], table, length)


def _hashed(tables: int, probes: int):
    """Rows with their own cell of each table, or with the cells that a query visits."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for big in batches:
            for batch in (big.slice(at, 1024) for at in range(0, big.num_rows, 1024)):
                for chosen in by_length(batch.column("embedding")):
                    part = batch.take(pa.array(chosen))
                    vectors = units(matrix(part.column("embedding")))
                    for table in range(tables):
                        keys = probed_cells(places(vectors, table), table, vectors.shape[1], probes)
                        again = part.take(pa.array(np.repeat(np.arange(len(vectors)), keys.shape[1])))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *again.columns], names=["cell", *again.schema.names])

    return rows


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query, ids and cosines of the k nearest vectors but its own, ties to the smaller id."""
    queries, vectors = units(queries), units(vectors)
    rough = vectors @ queries.T
    for i, query in enumerate(query_ids):
        scores = np.where(ids == query, -np.inf, rough[:, i])
        # The product's rounding depends on a row's position; a sum of its own makes equal vectors tie.
        at = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k] if len(scores) > k else -2, -2) - 1e-9)
        exact = (vectors[at] * queries[i]).sum(axis=1)
        best = np.lexsort((ids[at], -exact))[:k]
        yield ids[at][best], exact[best]


def _search(k: int):
    def found(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(vectors) and len(queries):
            asked = queries["vec_id"].to_numpy()
            hits = nearest(matrix(queries["embedding"]), asked, matrix(vectors["embedding"]), vectors["vec_id"].to_numpy(), k)
            out = [(np.full(len(ids), query), ids, scores) for query, (ids, scores) in zip(asked, hits)]
        query_id, vec_id, score = (np.concatenate(column) for column in zip(*out))
        return pa.table({"query_id": query_id.astype(np.int64), "vec_id": vec_id.astype(np.int64), "score": score.astype(np.float64)})

    return found


def _sizes(index: DataFrame, asked: DataFrame) -> DataFrame:
    """For each cell that holds vectors and is visited, the number of blocks of both."""
    return blocks_of(index, "blocks").join(blocks_of(asked, "query_blocks").hint("merge"), "cell")


def _compared(index: DataFrame, asked: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """The nearest vectors of each query by block: every block of a cell's vectors meets every block of the queries that visit it.

    Spark takes ``asked`` for as small as the queries, though it repeats each of
    them in hundreds of cells; without a hint it may be sent to the driver whole.
    """
    index = (index.join(sizes, "cell").withColumn("own", block("vec_id", "blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))))
    asked = (asked.join(sizes, "cell").withColumn("with", block("vec_id", "query_blocks"))
             .withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    key, columns = ["cell", "own", "with"], ["cell", "own", "with", "vec_id", "embedding"]
    return index.select(columns).groupBy(key).cogroup(asked.select(columns).groupBy(key)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 5, tables: int = 2, probes: int = 160) -> DataFrame:
    """Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine), at most ``k`` rows per query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    id.  Equal cosines go to the smaller id.  Null, zero and non-finite vectors
    and rows without id take no part, and vectors of different lengths don't
    meet.  Of vectors that are exact copies, only the k + 1 smallest ids can be
    among a query's nearest, so only these are searched.  Repeated queries count
    once.  A query has fewer than ``k`` rows only if there are no more candidates.
    """
    kind = embeddings.schema["embedding"].dataType.simpleString()
    keyed = f"cell long, vec_id long, embedding {kind}"
    good = usable("embedding") & F.col("vec_id").isNotNull()
    searched = top_k_per_group(embeddings.where(good).select("vec_id", "embedding").distinct(), ["embedding"], k + 1, [F.col("vec_id")])
    queries = queries.where(good).select("vec_id", "embedding").distinct()
    index = searched.select("vec_id", "embedding").mapInArrow(_hashed(tables, 1), keyed)
    asked = queries.mapInArrow(_hashed(tables, probes), keyed)
    checkpoint_root(embeddings.sparkSession)
    found = _best(_compared(index, asked, _sizes(index, asked).hint("merge"), k), k).checkpoint()

    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    by_size = [F.size("embedding").cast("long"), "vec_id", "embedding"]
    short = queries.join(full, "vec_id", "left_anti").select(by_size).toDF("cell", "vec_id", "embedding").checkpoint()
    if short.isEmpty():
        return found
    # One cell for each length, so that these queries meet all vectors; the few sizes are broadcast, as a join by length would gather the vectors.
    index = searched.select(by_size).toDF("cell", "vec_id", "embedding")
    rest = _compared(index, short, F.broadcast(_sizes(index, short)), k)
    return _best(found.select("query_id", "vec_id", "score").unionByName(rest), k)
