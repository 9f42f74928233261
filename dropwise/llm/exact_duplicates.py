"""Documents with equal texts, grouped by content hash and compared byte by byte."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import keep, sent_if_small


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _hashed(texts: DataFrame) -> DataFrame:
    """Written hashes of all rows; a row's number tells it from others with the same id."""
    return keep(texts.select("id", F.monotonically_increasing_id().alias("row"), "key", F.sha2("text", 256).alias("text_sha256")), "text-hashes")


def _groups(hashed: DataFrame, largest: bool) -> DataFrame:
    """Keys of several rows with their number and the row that stays; a row without an id stays only if all lack one."""
    stays = F.max(F.struct("id", "row")) if largest else F.min(F.struct(F.isnull("id"), "id", "row"))
    return keep(hashed.groupBy("key").agg(stays.alias("stays"), F.count("*").alias("n")).where("n > 1"), "equal-hashes")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", largest: bool = False,
    normalise: Callable[[Column], Column] = ascii_lower, content_hash: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text)),
) -> DataFrame:
    """Group documents whose texts are equal once normalised; the one with the smallest id stays, or the largest.

    Returns per row: doc_id, keep_id (the id that stays), group_size, kept and
    text_sha256 of the normalised text. Texts are grouped by a 128-bit hash.
    Within each group the least and the greatest text are compared, which Spark
    finds before it shuffles: they differ only where a hash stands for several
    texts, as MD5 values can be made to. Such texts are then grouped by their
    bytes instead. Null texts count as empty, and empty ones are equal. Of rows that repeat
    an id, one stays; a row without an id stays only if all of its group lack
    one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalise(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))
    texts = texts.withColumn("key", content_hash(F.col("text")))
    hashed = _hashed(texts)
    groups = _groups(hashed, largest)
    members = keep(texts.join(sent_if_small(groups.select("key")), "key", "left_semi").select("key", "text"), "equal-texts")
    mixed = keep(members.groupBy("key").agg((F.min("text") != F.max("text")).alias("mixed")).where("mixed"), "colliding-hashes")
    if not mixed.isEmpty():
        by_bytes = F.when(F.col("mixed"), F.concat("key", F.encode("text", "UTF-8"))).otherwise(F.col("key"))
        hashed = _hashed(texts.join(sent_if_small(mixed), "key", "left").withColumn("key", by_bytes))
        groups = _groups(hashed, largest)
    alone = F.col("n").isNull()
    return hashed.join(sent_if_small(groups), "key", "left").select(
        F.col("id").alias("doc_id"), F.when(alone, F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (alone | (F.col("stays.row") == F.col("row"))).alias("kept"), "text_sha256")
