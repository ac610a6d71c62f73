"""Stages from raw documents to training batches on invented texts."""

import random
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from corpus_pipeline import keep_one_of_near_duplicates, run
from tests.llm.texts import documents, prose
from trendlens.llm.byte_bpe import PATTERN, encoder, read_ranks


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    a, b, c, d = (prose(100, seed) for seed in range(4))
    # Id 5 stands for two texts, of which one copies an earlier document; the rows of id 7 are the same.
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (7, c), (None, c), (None, d), (None, d.upper())]
    docs = documents(spark, [text for _, text in rows], [i for i, _ in rows]).selectExpr("*", "'own' AS row", "1 AS doc")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents")
    kept = keep_one_of_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.row for r in kept.collect()} == {"own"}
    found = sorted((str(r.doc_id), r.text.lower()) for r in kept.collect())
    assert found == sorted([("1", a), ("5", b), ("7", c), ("None", d)])


def packed_texts(rows):
    """The text of each packed document, put together from its pieces."""
    codec, out = encoder(read_ranks(), PATTERN), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = pq.read_table(unquote(urlparse(r.file).path))["ids"][r.row].as_py()
        out[r.doc_id] = out.get(r.doc_id, b"") + ids[4 * r.start : 4 * (r.start + r.length)]
    return {i: codec.decode(ids).decode() for i, ids in out.items()}


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert run(spark, str(tmp_path)).collect() == []
