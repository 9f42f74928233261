"""Row changes expressed as functions from the current rows to the next rows.

Spark's Parquet tables accept neither ``MERGE`` nor ``UPDATE`` nor ``DELETE``,
so each change is a DataFrame plan; :mod:`dropwise.sources.tables` stores the
result. Keys are matched NULL-safely, so a key is a value like any other and
an upsert never duplicates a row whose key holds a NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys of a frame under private names ``_key0``, ``_key1``, ...

    Private names keep a join back to a frame of the same lineage unambiguous.
    """
    return df.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).distinct()


def key_condition(df: DataFrame, keys: Sequence[str], null_safe: bool = True) -> Column:
    """Equality of ``df``'s keys with the private key columns of :func:`distinct_keys`."""
    parts = [
        df[k].eqNullSafe(F.col(f"_key{i}")) if null_safe else df[k] == F.col(f"_key{i}")
        for i, k in enumerate(keys)
    ]
    return reduce(lambda a, b: a & b, parts)


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key occurs (``left_semi``) or not (``left_anti``) in ``keys_df``."""
    other = distinct_keys(keys_df, keys)
    return df.join(other, key_condition(df, keys), how)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``.

    Filtering ``row_number() == 1`` lets Spark plan a partial group limit
    before the shuffle, so duplicates are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def keep_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; which one survives is fixed by the other columns' order."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return keep_first(df, keys, rest or [F.lit(1)])


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows whole, insert new keys, keep the rest.

    The source must hold each key once (see :func:`keep_one_per_key`).
    """
    kept = semi_join_keys(target, source, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert only source rows whose key the target lacks."""
    new = semi_join_keys(source, target, keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column | str],
    insert: Mapping[str, Column | str],
) -> DataFrame:
    """Update listed columns on a match; insert listed columns otherwise.

    ``update`` maps target columns to expressions over the source row
    (prefix ``s.``) or the old row (prefix ``t.``); unmatched source rows take
    ``insert`` values and NULL elsewhere. Presence flags decide the branch,
    because a matched value may itself be NULL.
    """
    t = target.withColumn("_t_present", F.lit(True)).alias("t")
    s = source.withColumn("_s_present", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._t_present").isNotNull() & F.col("s._s_present").isNotNull()
    only_source = F.col("t._t_present").isNull()
    out = []
    for field in target.schema.fields:
        name = field.name
        old = F.col(f"t.{name}")
        new_on_match = _expr(update[name]) if name in update else old
        new_on_insert = _expr(insert[name]) if name in insert else F.lit(None)
        value = (
            F.when(matched, new_on_match)
            .when(only_source, new_on_insert)
            .otherwise(old)
        )
        out.append(value.cast(field.dataType).alias(name))
    return joined.select(*out)


def _expr(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns where ``cond`` is true; a NULL condition leaves the row.

    Every assignment sees the old row, as a SQL ``UPDATE`` does.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = [
        (F.when(hit, assignments[c]).otherwise(F.col(c))).cast(df.schema[c].dataType).alias(c)
        if c in assignments
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def affected_groups(df: DataFrame, batch_cond: Column, keys: Sequence[str]) -> DataFrame:
    """Every row of each group that the batch rows (``batch_cond``) touch.

    The touched keys stay distributed: a NULL-safe left semi join, no
    collect to the driver.
    """
    return semi_join_keys(df, df.filter(batch_cond), keys, "left_semi")
