from pyspark.sql import functions as F

from dropwise.operators import changes
from conftest import rows


def test_upsert_replaces_matches_inserts_new_and_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 0)], "k int, v string, x int")
    source = spark.createDataFrame([(2, "B", 21), (3, "c", 30), (None, "N", 1)], "k int, v string, x int")
    out = changes.merge_upsert(target, source, ["k"])
    assert rows(out) == rows(spark.createDataFrame(
        [(1, "a", 10), (2, "B", 21), (3, "c", 30), (None, "N", 1)], "k int, v string, x int"))


def test_insert_only_keeps_existing_rows(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "z"), (2, "b")], "k int, v string")
    assert rows(changes.merge_insert_only(target, source, ["k"])) == [(1, "a"), (2, "b")]


def test_merge_columns_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "x", 5, "old")], "k int, name string, score int, note string")
    source = spark.createDataFrame([(1, "y", 7, "s1"), (2, "z", 9, "s2")], "k int, name string, score int, note string")
    out = changes.merge_columns(
        target, source, ["k"],
        update={"score": "s.score"},
        insert={"k": "s.k", "name": "s.name", "score": "s.score"},
    )
    assert rows(out) == [(1, "x", 7, "old"), (2, "z", 9, None)]


def test_update_and_delete_leave_rows_with_unknown_condition(spark):
    df = spark.createDataFrame([(1, 3.0), (2, None), (12, 0.0), (None, 5.0)], "position int, points double")
    upd = changes.update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert rows(upd) == [(1, 10.0), (2, 9.0), (12, 0.0), (None, 5.0)]
    kept = changes.delete_where(df, F.col("position") > 10)
    assert rows(kept) == [(1, 3.0), (2, None), (None, 5.0)]


def test_affected_groups_returns_whole_groups(spark):
    df = spark.createDataFrame([(2020, "a"), (2020, "b"), (2021, "a"), (2019, "c")], "y int, d string")
    out = changes.affected_groups(df, F.col("d") == "b", ["y"])
    assert rows(out) == [(2020, "a"), (2020, "b")]


def test_keep_first_picks_lowest_by_order(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 3, "y"), (2, 9, "z"), (2, 9, "z")], "k int, o int, v string")
    out = changes.keep_first(df, ["k"], [F.col("o")])
    assert rows(out) == [(1, 3, "y"), (2, 9, "z")]
