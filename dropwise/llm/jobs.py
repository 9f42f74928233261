"""Corpus jobs: each reads a folder of Parquet tables and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm import benchmark_leaks, exact_duplicates, lexical_search, near_duplicates, near_vectors, packing, personal_data, repeated_lines
from dropwise.llm import sharding, token_files, toxicity, web_archive

SHARDS = [f"shard-{k:03d}" for k in range(64)]
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The slot and shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id"), "doc_id", SHARDS)


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record states it, after writing and reading the archive."""
    archive = web_archive.write_archive(_table(spark, folder, "pages"), ARCHIVE_DATE)
    return web_archive.read_archive(*archive).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read from the token files written first."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file(), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), end_id=2)
    return piece_digests(pieces)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by shingles of two words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=2)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels are kept for tests."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel | None:
    """The classifier, trained without the fifth of documents that is held out."""
    docs, labels = (_table(spark, folder, t).where(~held_out()) for t in ("documents", "labels"))
    return toxicity.train(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data.span_digests(personal_data.find_personal_data(_table(spark, folder, "documents")))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of nearly parallel vectors that each embedding belongs to."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def exact_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to; the latest id stays."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"), largest=True)


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by its words."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
