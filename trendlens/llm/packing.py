"""Batches of equally padded token sequences, in length buckets that waste the least padding.

The bucket boundaries are the best possible ones for the whole corpus: a
dynamic program runs over the histogram of all lengths, which has at most
``max_length`` entries.  Inside each bucket, sequences form batches of as many
as the token budget holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Batches are filled within shards of a bucket.  Each shard has about so many full ones, and one that may stay short.
SHARD_BATCHES = 20

WORD = r"[^\x20\x09-\x0D]+"


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """At most `buckets` ascending boundaries, the last one the largest length, with the least total padding.

    ``lengths`` are distinct and ascending; a sequence is padded to the first
    boundary that is no smaller.
    """
    if not len(lengths):
        return []
    size = np.asarray(lengths, dtype=np.float64)
    rows = np.r_[0, np.cumsum(counts, dtype=np.float64)]
    tokens = np.r_[0, np.cumsum(size * counts)]
    # padding[i, j]: lengths i..j in one bucket
    padding = size[None, :] * (rows[None, 1:] - rows[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(len(size), -1)] = np.inf
    least, starts = padding[0], []
    for _ in range(min(buckets, len(size)) - 1):
        ways = np.vstack([padding[0], least[:-1, None] + padding[1:]])
        starts.append(ways.argmin(axis=0))
        least = ways.min(axis=0)
    ends, last = [], len(size) - 1
    for first in reversed([np.zeros(len(size), dtype=int), *starts]):
        ends.append(int(lengths[last]))
        last = int(first[last]) - 1
        if last < 0:
            break
    return ends[::-1]


def pack_documents(docs: DataFrame, max_length: int = 2048, token_budget: int = 16_384, buckets: int = 8,
                   length: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Columns ``doc_id``, ``start``, ``length``, ``bucket`` and ``batch``: where each piece of a document goes.

    ``length`` gives a document's tokens, by default its words.  Longer
    documents are cut into pieces of ``max_length`` tokens; ``start`` is a
    piece's first token.  ``bucket`` is the length it is padded to, and ``batch``
    names the batch, which holds at most ``token_budget`` tokens with padding
    (one sequence at least).

    A document without tokens, null texts included, keeps one row with length
    0 and neither bucket nor batch.  Repeated rows are packed like any other;
    of the columns besides ``doc_id``, only those named in ``keep`` stay.
    """
    length = F.regexp_count("text", F.lit(WORD)) if length is None else length
    sized = docs.select("doc_id", F.struct(F.lit(None), *keep).alias("kept"), F.coalesce(length, F.lit(0)).cast("long").alias("tokens"))
    pieces = sized.select("doc_id", "kept", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length).cast("long"))).alias("start"))
    pieces = pieces.select("doc_id", "kept", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).alias("length"))
    histogram = {r["length"]: r["count"] for r in pieces.where("length > 0").groupBy("length").count().collect()}
    lengths = sorted(histogram)
    boundaries = best_boundaries(lengths, [histogram[n] for n in lengths], buckets)

    bucket = F.lit(None).cast("long")
    fits, shards = F.lit(1), F.lit(1)
    for boundary, below in reversed(list(zip(boundaries, [0, *boundaries]))):
        per_batch = max(1, token_budget // boundary)
        rows = sum(n for size, n in histogram.items() if below < size <= boundary)
        inside = (F.col("length") <= boundary) & (F.col("length") > 0)
        bucket = F.when(inside, F.lit(boundary).cast("long")).otherwise(bucket)
        fits = F.when(inside, F.lit(per_batch)).otherwise(fits)
        shards = F.when(inside, F.lit(max(1, round(rows / (per_batch * SHARD_BATCHES))))).otherwise(shards)
    placed = pieces.select("*", bucket.alias("bucket"), fits.alias("fits"), shards.alias("shards"))
    packed = placed.where("bucket IS NOT NULL").withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.col("shards")))
    order = Window.partitionBy("bucket", "shard").orderBy("doc_id", "start", "length")
    number = F.floor((F.row_number().over(order) - 1) / F.col("fits"))
    packed = packed.withColumn("batch", F.concat_ws("-", "bucket", "shard", number))
    columns = ["doc_id", "start", "length", "bucket", "batch", *(F.col("kept")[name].alias(name) for name in keep)]
    return packed.select(columns).unionByName(
        placed.where("bucket IS NULL").withColumn("batch", F.lit(None).cast("string")).select(columns))
