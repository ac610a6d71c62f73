"""From raw documents to training batches: five stages, each written as Parquet and read again by the next.

Toxic documents and those in no known language go, one document of each group
of near duplicates stays, passages that an earlier document holds are cut out,
and what is left is encoded and packed into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.byte_bpe import encode_bytes, read_ranks
from trendlens.llm.language import language, train_language_model
from trendlens.llm.packing import pack_documents
from trendlens.llm.passages import remove_repeated_passages
from trendlens.llm.simhash import surplus_rows
from trendlens.llm.toxicity import toxicity, train_toxicity_model
from trendlens.session import new_work_dir
from trendlens.sources.tables import table_path

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 in a model of the labelled ones."""
    model = train_toxicity_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and texts without a letter go."""
    return docs.where(language(F.col("text"), train_language_model(docs))["accepted"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group whose fingerprints differ in at most 2 bits: that with the smallest id, rows without id last.

    ``docs`` is read from files, and a row's place there tells it from others
    with the same id.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("_metadata.file_path", "_metadata.row_index").alias("row"))
    copies = surplus_rows(keyed.select("doc.doc_id", "doc.text", "row"), shingle=3, max_bits=2)
    return keyed.join(copies, "row", "left_anti").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the 13-word passages of earlier ones; texts that lose nothing stay as they are."""
    found = remove_repeated_passages(docs, window=13, spacing=True)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Length bucket and batch of every piece of every document, in byte-level tokens.

    The token ids are written as Parquet first.  ``file`` and ``row`` say where
    a document's are: in the column ``ids`` (4 bytes each, little-endian) of
    that file's row, counted from 0.
    """
    folder = new_work_dir(spark, "tokens")
    encode_bytes(docs, read_ranks()).write.parquet(folder)
    encoded = spark.read.parquet(folder).select("doc_id", "n_tokens", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return pack_documents(encoded, length=F.col("n_tokens"), keep=["file", "row"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; each result lies in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
