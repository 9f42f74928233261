"""Structured Streaming jobs over feed files arriving in a folder.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: the file source remembers which files it has
read, aggregation state lives in the checkpoint, and batch sinks are
idempotent per batch id.

* :func:`area_waiting_stream` keeps running per-area, per-day ticket counts
  and mean waits (a streaming aggregation; no row is dropped as late).
* :func:`live_race_order_stream` keeps each driver's latest lap and position.
* :func:`results_ingest_stream` upserts arriving results drops into the
  processed results table, applying drops in date order whatever batches
  they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dropwise.operators import changes
from dropwise.plans.queues import TICKET_COLUMNS, type_tickets, waiting_time
from dropwise.plans.racing_ingest import PROCESSING, prepare
from dropwise.session import new_folder
from dropwise.session import prepare as prepare_session
from dropwise.sources import tables
from dropwise.sources.feeds import FEEDS


def _kept_up(agg: DataFrame, table: str, keys: tuple[str, ...], checkpoint: str) -> DataFrame:
    """Upsert the groups that each batch changes into a table partitioned by the last key.

    A batch that is run again after a failure writes the same rows again. Batches
    run in sessions of their own, which list the table's files anew.
    """
    spark = agg.sparkSession

    def write(df: DataFrame, _: int) -> None:
        df.sparkSession.catalog.refreshTable(table)
        tables.upsert_table(df, table, keys, keys[-1:])

    if not tables.table_exists(spark, table):
        tables.save_table(spark.createDataFrame([], agg.schema), table, keys[-1:])
    _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*agg.columns)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


TICKET_TEXT = StructType([StructField(c, StringType(), True) for c in TICKET_COLUMNS])


def area_waiting_stream(spark: SparkSession, source_glob: str, table: str, checkpoint: str) -> DataFrame:
    """Running per-area, per-day counts and mean waits over arriving ticket files."""
    raw = spark.readStream.schema(TICKET_TEXT).parquet(source_glob)
    w = waiting_time(type_tickets(raw)).filter(F.col("time_generated").isNotNull())
    agg = w.groupBy("area_code", F.to_date("time_generated").alias("day")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count("waiting_minutes").alias("called_count"),
        F.avg("waiting_minutes").alias("avg_waiting_minutes"),
    )
    return _kept_up(agg, table, ("area_code", "day"), checkpoint)


def live_race_order_stream(spark: SparkSession, source_glob: str, table: str, checkpoint: str) -> DataFrame:
    """Each driver's latest lap, the position on it, and the distinct laps seen."""
    schema = StructType([*FEEDS["lap_times"].schema.fields, StructField("file_date", StringType())])
    laps = spark.readStream.schema(schema).parquet(source_glob)
    agg = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "file_date", "position")).alias("_last"),
        F.collect_set("lap").alias("_laps"),
    )
    shaped = agg.select("race_id", "driver_id", F.col("_last.lap").alias("last_lap"),
                        F.col("_last.position").alias("position"),
                        F.size("_laps").cast("long").alias("laps_seen"), tables.block_of("race_id").alias("race_block"))
    return _kept_up(shaped, table, ("driver_id", "race_id", "race_block"), checkpoint).drop("race_block")


RESULTS_STREAM_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "position", "position_text",
                          "points", "laps", "time", "milliseconds", "file_date")


class ResultsIngest:
    """Upserts arriving results rows into a processed results table.

    Two tables: ``survivors``, partitioned by blocks of races, keeps, per
    drop, race and driver, the row with the lowest result id seen so far
    (the per-drop dedupe, which may span batches); ``processed``, partitioned
    by ``race_id``, keeps, per (result_id, race_id), the survivor of the latest drop. Each batch
    rewrites only the partitions it touches, so drops are applied in
    date order whatever batches their rows arrive in.
    """

    def __init__(self, spark: SparkSession, database: str, data_source: str):
        self.spark = spark
        self.survivors = f"{database}.results_survivors"
        self.processed = f"{database}.results"
        self.data_source = data_source

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prepared = tables.stage(
            prepare(batch, "results", self.data_source, F.col("file_date"), F.current_timestamp(), unique_keys=False)
            .withColumn("race_block", tables.block_of("race_id")), f"arrived_{batch_id}")
        group = ["file_date", "race_id", "driver_id"]
        order = [F.col("result_id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in prepared.columns
                                                         if c not in (*group, "result_id", "ingestion_date")]
        if tables.table_exists(spark, self.survivors):
            old = spark.table(self.survivors)
            touched_old = tables.touched_partitions(old, prepared, ["race_block"])
            pool = touched_old.unionByName(prepared.select(*old.columns))
        else:
            pool = prepared
        survivors = tables.stage(changes.keep_first(pool, group, order), f"survivors_{batch_id}")
        tables.overwrite_partitions(tables.partition_columns_last(survivors, ["race_block"]), self.survivors, ["race_block"])
        survivors = tables.touched_partitions(survivors, prepared, ["race_id"]).drop("race_block")
        keys = list(PROCESSING["results"].keys)
        rest = [F.col(c).asc_nulls_first() for c in survivors.columns if c not in (*keys, "file_date")]
        latest = changes.keep_first(survivors, keys, [F.col("file_date").desc()] + rest)
        tables.overwrite_partitions(tables.partition_columns_last(latest, ["race_id"]), self.processed, ["race_id"])


def results_ingest_stream(spark: SparkSession, source_glob: str, database: str, checkpoint: str,
                          data_source: str = "") -> DataFrame:
    schema = StructType([*FEEDS["results"].schema.fields, StructField("file_date", StringType())])
    raw = spark.readStream.schema(schema).parquet(source_glob)
    ingest = ResultsIngest(spark, database, data_source)
    _run(raw.writeStream.foreachBatch(ingest.apply), checkpoint)
    spark.catalog.refreshTable(ingest.processed)
    return spark.table(ingest.processed)


# -- query functions over a folder of raw tables --------------------------------------

def _glob(sf_dir: str, table: str) -> str:
    # every file of the folder whose name starts with the table's name
    return f"{sf_dir.rstrip('/')}/{table}*.parquet"


def _new_stream(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new database for a stream's tables, and a folder for its progress."""
    prepare_session(spark)
    root = new_folder(spark, f"streams/{label}")
    database = "stream_" + root.rsplit("-", 1)[-1]
    tables.create_database(spark, database, f"{root}/tables")
    return database, f"{root}/checkpoint"


def stream_area_waiting_job(spark, sf_dir):
    database, checkpoint = _new_stream(spark, "area_waiting")
    return area_waiting_stream(spark, _glob(sf_dir, "tickets"), f"{database}.area_waiting", checkpoint)


def live_race_order_job(spark, sf_dir):
    database, checkpoint = _new_stream(spark, "race_order")
    return live_race_order_stream(spark, _glob(sf_dir, "lap_times"), f"{database}.race_order", checkpoint)


def stream_ingest_results_job(spark, sf_dir):
    database, checkpoint = _new_stream(spark, "results")
    return results_ingest_stream(spark, _glob(sf_dir, "results"), database, checkpoint, "testing").select(*RESULTS_STREAM_COLUMNS)
