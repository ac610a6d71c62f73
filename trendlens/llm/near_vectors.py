"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two vectors with a high cosine lie close to each other on every random line.
So each vector opens a window around its own place on each of 24 lines, and the
lines on which the other vector falls into it are counted.  A pair is compared
in full if the count reaches a level that all but one in 2,000 of the pairs at
the threshold reach.

Counting is needed only for vectors that may be close.  Further lines, cut at
zero, put each vector into one cell per table; a pair at the threshold shares
at least one of the 16 cells in all but one in 1,000 cases, and closer pairs
miss less often.  Large cells are split into blocks, and each pair of blocks is
a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, comb, erf, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.vectors import block, blocks_of, by_length, matrix, projections, units, usable
from trendlens.llm.words import mix

LINES = 24
#: Half the window's width, in standard deviations of the distance between two vectors at the threshold.
HALF_WINDOW = 2.0
CELL_LINES = 8
MISSED_COUNT, MISSED_CELL = 0.0005, 0.001
SEED = 11


def least_collisions(missed: float = MISSED_COUNT) -> int:
    """The highest count that all but a share `missed` of the pairs at the threshold reach."""
    chance = erf(HALF_WINDOW / sqrt(2))
    below = 0.0
    for count in range(LINES + 1):
        below += comb(LINES, count) * chance**count * (1 - chance) ** (LINES - count)
        if below > missed:
            return count
    return LINES


def tables_for(threshold: float) -> int:
    """How many tables of cells a pair at the threshold needs, to share a cell in all but few cases."""
    same = (1 - acos(threshold) / pi) ** CELL_LINES
    return max(1, int(np.ceil(np.log(MISSED_CELL) / np.log1p(-same)))) if same < 1 else 1


def _cells(tables: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chosen in by_length(batch.column("embedding")):
                part = batch.take(pa.array(chosen))
                vectors = units(matrix(part.column("embedding")))
                sides = vectors @ projections(vectors.shape[1], tables * CELL_LINES, SEED) > 0
                codes = sides.reshape(len(vectors), tables, CELL_LINES) @ (1 << np.arange(CELL_LINES))
                place = (codes + (np.arange(tables) << CELL_LINES)).astype(np.uint64) << np.uint64(32) | np.uint64(vectors.shape[1])
                label = part.column("label_hash").to_numpy().view(np.uint64)
                for table in range(tables):
                    cell = mix(mix(place[:, table]) + label)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell.view(np.int64)), *(part.column(c) for c in ("label", "vec_id", "embedding"))],
                        names=["cell", "label", "vec_id", "embedding"])

    return rows


def close_pairs(one: np.ndarray, other: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of vectors whose cosine reaches the threshold, found by collision counts."""
    one, other = units(one), units(other)
    lines = projections(one.shape[1], LINES, SEED + 1)
    places, others = one @ lines, other @ lines
    half = HALF_WINDOW * sqrt(2 - 2 * threshold)
    # Along the first line the others are sorted, so a window is one stretch of them.
    counts = np.zeros((len(one), len(other)), dtype=np.int8)
    for line in range(LINES):
        order = np.argsort(others[:, line])
        ranks = np.empty(len(other), dtype=np.int64)
        ranks[order] = np.arange(len(other))
        first = np.searchsorted(others[order, line], places[:, line] - half)
        last = np.searchsorted(others[order, line], places[:, line] + half, side="right")
        counts += (ranks >= first[:, None]) & (ranks < last[:, None])
    a, b = np.nonzero(counts >= least_collisions())
    close = np.einsum("ij,ij->i", one[a], other[b]) >= threshold
    return a[close], b[close]


def _links(threshold: float):
    def pairs(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        own = group["own"].to_numpy()
        left, right = group["left"][0].as_py(), group["right"][0].as_py()
        vectors = matrix(group["embedding"])
        one, other = np.flatnonzero(own == left), np.flatnonzero(own == right)
        a, b = close_pairs(vectors[one], vectors[other], threshold) if len(one) and len(other) else (np.zeros(0, int),) * 2
        a, b = ids[one[a]], ids[other[b]]
        new = a < b if left == right else a != b
        return pa.table({"a": np.minimum(a, b)[new], "b": np.maximum(a, b)[new]})

    return pairs


def near_vector_groups(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``, one row per input row.

    Vectors (``embedding``) with the same ``label`` are linked if their cosine
    is at least ``threshold``; ``n_links`` counts a row's linked rows,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks the row with that id.  Exact copies are compared once.

    Null, zero and non-finite vectors and those without label or ``vec_id``
    link with nothing, nor do vectors of different lengths.  Other columns are
    left out.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    good = rows.where(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    cells = distinct.select("label", "vec_id", "embedding", F.xxhash64("label").alias("label_hash")).mapInArrow(
        _cells(tables_for(threshold)), f"cell long, label {kinds['label']}, vec_id long, embedding {kinds['embedding']}")
    sized = cells.join(blocks_of(cells, "blocks"), "cell").withColumn("own", block("vec_id", "blocks"))
    sized = sized.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sized = sized.select("cell", "label", F.least("own", "with").alias("left"), F.greatest("own", "with").alias("right"),
                         "own", "vec_id", "embedding")
    links = sized.groupBy("cell", "label", "left", "right").applyInArrow(_links(threshold), "a long, b long").distinct().checkpoint()

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = distinct.select(F.col("vec_id").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others")).withColumnRenamed("a", "first")
    roots = connected_components(links).select(F.col("node").alias("first"), "root")
    groups = (distinct.withColumnRenamed("vec_id", "first").join(linked, "first", "left").join(roots, "first", "left")
              .select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "first").alias("component_id")))
    found = good.join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()))
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
