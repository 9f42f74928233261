"""The stored, drop-by-drop pipeline against the one-plan rebuild."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dropwise.plans.results_changes import results_history


def _without_ingestion_date(df):
    return df.drop("ingestion_date")


def _files(spark, table):
    """The data files of each partition of a table."""
    found = {}
    for r in spark.table(table).select("p", F.input_file_name().alias("file")).distinct().collect():
        found.setdefault(r.p, set()).add(r.file)
    return found


def test_history_stores_races_in_blocks(spark, small):
    hist = results_history(spark, small)
    races = spark.table(hist.open_table).select("race_id").distinct().count()
    assert spark.sql(f"SHOW PARTITIONS {hist.open_table}").count() <= 1 + races // 5
