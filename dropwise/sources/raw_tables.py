"""The raw layer: delivered feed files exposed to SQL without copying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.sources import tables
from dropwise.sources.feeds import FEED_ORDER, FEEDS

_FORMATS = {
    "csv": ("csv", {"header": "true"}),
    "csv_parts": ("csv", {"header": "false"}),
    "jsonl": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true"}),
}


def register_raw_tables(spark: SparkSession, database: str, drop_folder: str) -> DataFrame:
    """Register one external table per feed of a drop folder, with declared schemas.

    The files stay where they lie; dropping a table leaves them. Returns each
    table's row count as a SQL count over the registered table reports it.
    """
    tables.create_database(spark, database)
    root = drop_folder.rstrip("/")
    for name in FEED_ORDER:
        feed = FEEDS[name]
        source, options = _FORMATS[feed.fmt]
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {tables.quote(full)}")
        spark.catalog.createTable(full, path=f"{root}/{feed.location}", source=source, schema=feed.schema,
                                  **options)
    return tables.count_rows(spark, [(n, f"{database}.{n}") for n in FEED_ORDER])


def profile_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, inferring column types, and summarise each column.

    One row per column: its inferred type, the non-NULL count, the distinct
    count, and the minimum and maximum as text; numeric columns add mean and
    sample standard deviation. Inference scans the file once more, so it is
    for exploring a feed, not for loading it.
    """
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    numeric = {"int", "bigint", "double", "float", "decimal", "smallint", "tinyint"}
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_num = f.dataType.simpleString().split("(")[0] in numeric
        aggs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(c).alias("count"), F.count_distinct(c).alias("distinct_count"),
            F.min(c).cast("string").alias("min"), F.max(c).cast("string").alias("max"),
            (F.avg(c) if is_num else F.lit(None).cast("double")).alias("mean"),
            (F.stddev_samp(c) if is_num else F.lit(None).cast("double")).alias("stddev"),
        ))
    return df.agg(F.array(*aggs).alias("_cols")).select(F.inline("_cols"))
