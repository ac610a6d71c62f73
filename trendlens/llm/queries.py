"""Each operator applied to a folder of tables, one Parquet dataset per table.

Every function takes the session and the folder and returns the operator's
result for the whole table, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import bpe, byte_bpe, language, licenses, near_vectors, neighbours, packing, passages, simhash, urls
from trendlens.sources.tables import table_path

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(parts: int, part: int):
    """True for the ids that a model may not learn from: CRC-32 of the id as text, modulo `parts`, is `part`."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's 13-word passages, and a digest of the rest."""
    found = passages.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"), window=13)
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint over 3-word shingles and the group linked by at most 2 differing bits."""
    found = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence sentences it holds and the licences they stand for."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language as learned from the labelled documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~held_out(4, 2)))
    return language.identify_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its links to vectors of its label at a cosine of 0.93 or more, and the group they form."""
    return near_vectors.near_vector_groups(_table(spark, data_dir, "embeddings"), threshold=0.93)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its address is allowed or blocked, by rule or by what the rules teach."""
    return urls.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document, its length bucket and batch."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the token ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary()
    coded = bpe.decode_texts(bpe.encode_texts(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of byte-level tokens and digests of the token ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.decode_bytes(byte_bpe.encode_bytes(_table(spark, data_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every vector whose id is divisible by 50."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)
