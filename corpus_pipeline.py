"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents that the one before kept, and the folder with the
other tables (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm import benchmark_leaks, near_duplicates, packing, repeated_lines, toxicity
from dropwise.llm.jobs import tokenizer_file
from dropwise.llm.store import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = toxicity.train(docs.select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(docs, model).where("score < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand in earlier ones; those with nothing new in them go."""
    left = repeated_lines.drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"))
    return docs.join(copies, (F.col("doc_id").cast("long") == F.col("copy_id")) & (F.xxhash64("text") == F.col("copy_hash")), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the packed sequences with their token ids."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
