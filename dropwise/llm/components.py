"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import keep


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every linked id, as columns ``id`` and ``component_id``.

    Each pass merges every node into the neighbour of lowest rank, with ranks
    drawn anew, so that the graph shrinks by a constant share until no link is
    left. Hubs are safe: only lowest ranks are gathered for them. Links with a
    null end and loops are ignored.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    merged, turn = [], 0
    while True:
        both = edges.union(edges.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), c.alias("id"))
        lowest = keep(
            both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("low"))
            .select(F.col("a").alias("id"), F.least("low", rank(F.col("a")))["id"].alias("into")),
            "merges")
        if lowest.isEmpty():
            break
        merged.append(lowest)
        ends = lambda c: lowest.select(F.col("id").alias(c), F.col("into").alias(f"into_{c}"))
        edges = keep(
            edges.join(ends("a"), "a").join(ends("b"), "b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .where("a <> b").distinct(),
            "links")
        turn += 1
    if not merged:
        return lowest.select("id", F.col("into").alias("component_id"))
    roots = merged[0].withColumnRenamed("into", "root")
    for step in merged[1:]:
        roots = roots.join(step.withColumnRenamed("id", "root"), "root", "left").select(
            "id", F.coalesce("into", "root").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "root").select("id", "component_id")
