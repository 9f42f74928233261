"""Writers, catalog tables and views.

Changes are published without rewriting untouched data: a change is computed
for the touched partitions only, staged to a fresh folder (which also cuts the
lineage, so a plan never overwrites files it is still reading), and then
swapped in by dynamic partition overwrite. Partitions that a change empties
are dropped explicitly, because dynamic overwrite leaves a partition alone
when it receives no rows. There is one writer per table and no atomic commit
across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dropwise.operators import changes
from dropwise.session import conf, new_folder

NAMED_PARTITIONS = 10_000  # partitions that a filter may name one by one


def quote(name: str) -> str:
    """Quote a possibly qualified table name for SQL text."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database, at a chosen location if given."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def reset_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a database with all its tables, then create it empty."""
    spark.sql(f"DROP DATABASE IF EXISTS {quote(name)} CASCADE")
    create_database(spark, name, location)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def is_managed(spark: SparkSession, name: str) -> bool:
    """Whether the catalog owns the table's files (dropping it removes them)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    for r in rows:
        if r[0] == "Type":
            return r[1].strip().upper() == "MANAGED"
    raise ValueError(f"cannot tell whether {name} is managed")


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one table partition gathered into few tasks before a partitioned write.

    A rebalance on the partition columns gives about one file per partition
    folder instead of one per task and folder; adaptive execution still
    splits a partition that is too large for one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def spread_folders(spark: SparkSession):
    """Let all cores share a partitioned write, however few bytes it has: each folder takes its time."""
    return conf(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
               cluster: bool = True) -> None:
    """Create or replace a managed Parquet table; partition columns go last.

    ``cluster=False`` skips the rebalance when the rows already arrive
    hash-partitioned on the partition columns. A new partitioned table is made
    empty and then filled: an insert tells the catalog which partitions it
    wrote, while a table made from rows has all its folders listed for that.
    """
    out = partition_columns_last(df, partition_by)
    rows = clustered(out, partition_by) if cluster else out
    writer = lambda rows: rows.write.format("parquet").mode(mode).partitionBy(*partition_by)
    with spread_folders(df.sparkSession):
        if partition_by and mode == "overwrite":
            writer(out.limit(0)).saveAsTable(name)
            rows.write.insertInto(name)
        else:
            writer(rows).saveAsTable(name)


def partition_columns_last(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Move partition columns to the end, as positional inserts expect."""
    return df.select(*[c for c in df.columns if c not in cols], *cols)


def block_of(column: str, size: int = 1000) -> Column:
    """The number of the block of ``size`` consecutive ids that an id lies in, to partition a table by."""
    return F.floor(F.col(column) / size).cast("long")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a plan's rows to a fresh folder and read them back.

    The staged copy is what gets published, so the plan that read the old
    table has finished before any of its files are replaced.
    """
    spark = df.sparkSession
    path = new_folder(spark, f"staging/{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def overwrite_partitions(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; create the table on first use.

    The overwrite mode is set on the session for the insert, since
    ``insertInto`` ignores the writer option and would replace the table.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        save_table(df, name, partition_by)
        return
    target_cols = spark.table(name).columns
    with conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), spread_folders(spark):
        clustered(df.select(*target_cols), partition_by).write.insertInto(name, overwrite=True)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows by the table's column order, keeping duplicates."""
    spark = df.sparkSession
    df.select(*spark.table(name).columns).write.insertInto(name, overwrite=False)


def drop_partitions(spark: SparkSession, name: str, column: str, values: Sequence[object]) -> None:
    """Drop whole partitions of a managed table, removing their files.

    External tables are refused: their files would survive the drop and
    come back on the next append.
    """
    if not values:
        return
    if not is_managed(spark, name):
        raise ValueError(f"{name} is external; its partitions cannot be dropped safely")
    specs = ", ".join(f"PARTITION ({quote(column)} = {_partition_literal(v)})" for v in values)
    spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS {specs}")


def _partition_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"only integer partition values are supported, got {value!r}")
    return str(int(value))


def partition_values(df: DataFrame, column: str) -> list[object]:
    """The distinct values of a partition column (one small row per partition)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def touched_partitions(target: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The target rows in the partitions that ``batch`` holds rows for.

    A few partitions are named in a filter, so that no other folder is even
    listed. For many, a plain equi semi join on the partition columns lets dynamic partition
    pruning restrict the target scan to those folders. NULL never equals NULL
    in a join, so rows of NULL partitions are matched apart, and only if the
    batch has such rows. The batch is read for that: stage a costly one first.
    """
    cols = list(partition_by)
    if len(cols) == 1 and isinstance(batch.schema[cols[0]].dataType, IntegralType):
        values = [r[0] for r in batch.select(*cols).distinct().limit(NAMED_PARTITIONS + 1).collect()]
        if len(values) <= NAMED_PARTITIONS:
            column, known = quote(cols[0]), ", ".join(_partition_literal(v) for v in values if v is not None)
            named = ([f"{column} IN ({known})"] if known else []) + ([f"{column} IS NULL"] if None in values else [])
            return target.filter(" OR ".join(named) or "false")
    hit = target.join(batch.select(*cols).distinct(), cols, "left_semi")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    unknown = batch.filter(any_null).select(*cols)
    if unknown.isEmpty():
        return hit
    return hit.unionByName(changes.semi_join_keys(target.filter(any_null), unknown, cols))


def upsert_table(batch: DataFrame, name: str, keys: Sequence[str], partition_by: Sequence[str],
                 cluster: bool = True) -> None:
    """Upsert a batch into a partitioned table, rewriting only touched partitions.

    The key must include the partition columns, so that a key never moves
    between partitions. The old rows of the touched partitions are found by a
    semi join on the batch's partition values, which dynamic partition
    pruning turns into a scan of those folders only.
    """
    spark = batch.sparkSession
    if not set(partition_by) <= set(keys):
        raise ValueError("upsert keys must include the partition columns")
    if not table_exists(spark, name):
        save_table(batch, name, partition_by, cluster=cluster)
        return
    target = spark.table(name)
    batch = stage(batch.select(*target.columns), name.replace(".", "_"))
    merged = changes.merge_upsert(touched_partitions(target, batch, partition_by), batch, keys)
    overwrite_partitions(stage(merged, name.replace(".", "_")), name, partition_by)


def upsert_unpartitioned(batch: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Upsert a batch into a small unpartitioned table, staged then replaced."""
    spark = batch.sparkSession
    if not table_exists(spark, name):
        save_table(batch, name)
        return
    target = spark.table(name)
    merged = changes.merge_upsert(target, batch.select(*target.columns), keys)
    staged = stage(merged, name.replace(".", "_"))
    staged.write.insertInto(name, overwrite=True)


def rewrite_partitions(
    spark: SparkSession,
    name: str,
    partition_col: str,
    touched_rows: DataFrame,
    change,
) -> None:
    """Apply ``change`` (a function of a frame) to the partitions holding ``touched_rows``.

    Partitions the change leaves empty are dropped; the others are replaced.
    Untouched partitions are neither read nor written.
    """
    target = spark.table(name)
    partitions = stage(touched_rows.select(partition_col).distinct(), name.replace(".", "_"))
    touched = touched_partitions(target, partitions, [partition_col])
    staged = stage(change(touched).select(*target.columns), name.replace(".", "_"))
    before = set(partition_values(partitions, partition_col))
    after = set(partition_values(staged, partition_col))
    emptied = sorted(before - after, key=lambda v: (v is None, v or 0))
    drop_partitions(spark, name, partition_col, emptied)
    overwrite_partitions(staged, name, [partition_col])


def save_external_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store rows at ``path`` and register a table there; dropping it keeps the files."""
    out = clustered(partition_columns_last(df, partition_by), partition_by)
    writer = out.write.format("parquet").mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def register_external_table(spark: SparkSession, name: str, path: str, schema=None,
                            partition_by: Sequence[str] = (), source: str = "parquet") -> DataFrame:
    """Register a table over existing files and discover their partitions.

    With a schema the columns keep their declared types (partition values
    are otherwise inferred from folder names); partition folders written
    before the registration are found by recovering partitions.
    """
    if schema is None:
        spark.catalog.createTable(name, path=path, source=source)
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {quote(name)} ({cols}) USING {source}{parts} LOCATION '{path}'")
    if partition_by or _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE {quote(name)}").collect()
    return any(r[0] == "# Partition Information" for r in rows)


def create_table_as(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Materialise a query as a new managed table (``CREATE TABLE ... AS SELECT``)."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def count_rows(spark: SparkSession, names: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per (label, table): the table's row count, as a small frame."""
    frames = [
        spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, table in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
