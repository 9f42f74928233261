"""Groups of nearly parallel vectors, found by walking a cover tree against itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.components import components
from dropwise.llm.store import BATCH_ROWS, keep
from dropwise.session import conf

SAMPLE = 4096  # vectors that the tree is built from
BLOCK = 4096  # vectors compared at once
ROUNDING = 1e-5  # what single precision may be off by


@dataclass
class Node:
    """A ball around ``center``; what lies in none of the children stays in the node itself."""

    center: np.ndarray
    reach: float
    number: int
    children: list[Node] = field(default_factory=list)


def build_tree(sample: np.ndarray, least: int) -> list[Node]:
    """Cover unit vectors by balls of half the radius, level by level, while balls hold ``least`` of the sample."""
    nodes: list[Node] = []

    def grow(members: np.ndarray, center: np.ndarray, reach: float) -> Node:
        node = Node(center, reach, len(nodes))
        nodes.append(node)
        left = members
        while len(left) >= least and reach > 0.01:
            near = np.linalg.norm(left - left[0], axis=1) <= reach / 2
            if near.sum() >= least:
                node.children.append(grow(left[near], left[0], reach / 2))
                left = left[~near]
            else:
                left = left[1:]
        return node

    if len(sample):
        grow(sample, sample[0], 2.0)
    return nodes


def assign(tree: list[Node], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The deepest node whose ball holds each vector, and the distance to its center."""
    number, distance = np.zeros(len(vectors), np.int64), np.linalg.norm(vectors - tree[0].center, axis=1)

    def descend(node: Node, rows: np.ndarray) -> None:
        for child in node.children:
            away = np.linalg.norm(vectors[rows] - child.center, axis=1)
            inside = away <= child.reach
            number[rows[inside]], distance[rows[inside]] = child.number, away[inside]
            descend(child, rows[inside])
            rows = rows[~inside]

    descend(tree[0], np.arange(len(vectors)))
    return number, distance


def node_pairs(tree: list[Node], radius: dict[int, float], limit: float) -> Iterator[tuple[int, int]]:
    """Pairs of nodes whose own vectors may lie within ``limit``, walking down both sides from the root.

    ``radius`` has the measured covering radius of each node's own vectors.
    Whole subtrees are left out where the balls are too far apart.
    """
    below: dict[int, float] = {}

    def cover(node: Node) -> float:
        ranges = [np.linalg.norm(node.center - c.center) + cover(c) for c in node.children]
        below[node.number] = max([radius.get(node.number, -np.inf), *ranges])
        return below[node.number]

    def apart(a: Node, b: Node, ra: float, rb: float) -> bool:
        return np.linalg.norm(a.center - b.center) - ra - rb > limit

    def own_against(a: Node, b: Node) -> Iterator[tuple[int, int]]:
        if a.number not in radius or apart(a, b, radius[a.number], below[b.number]):
            return
        if b.number in radius and not apart(a, b, radius[a.number], radius[b.number]):
            yield a.number, b.number
        for child in b.children:
            yield from own_against(a, child)

    def walk(a: Node, b: Node) -> Iterator[tuple[int, int]]:
        if apart(a, b, below[a.number], below[b.number]):
            return
        if a is b:
            yield from own_against(a, a)
            for k, child in enumerate(a.children):
                for other in a.children[k:]:
                    yield from walk(child, other)
            return
        yield from own_against(a, b)
        for child in a.children:
            yield from walk(child, b)

    cover(tree[0])
    yield from walk(tree[0], tree[0])


def compare(a: np.ndarray, b: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least ``least``: single precision first, double where it is close."""
    short_a, short_b = a.astype(np.float32), b.astype(np.float32)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(a), 512):
        product = short_a[at : at + 512] @ short_b.T
        flat = np.flatnonzero(product >= least - ROUNDING)
        i, j = np.divmod(flat, len(b))
        close = np.flatnonzero(product.reshape(-1)[flat] < least + ROUNDING)
        keep_it = np.ones(len(i), bool)
        keep_it[close] = np.einsum("ij,ij->i", a[i[close] + at], b[j[close]]) >= least
        if same:
            keep_it &= i + at != j
        left.append(i[keep_it] + at)
        right.append(j[keep_it])
    return np.concatenate(left), np.concatenate(right)


def spanning(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """A label for each of ``size`` nodes: the smallest node that links lead to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _units(values: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros; rows without a direction are NaN."""
    out = np.full((len(values), width), np.nan)
    for k, value in enumerate(values):
        items = value.values
        if items is None or not len(items) or items.null_count:
            continue
        numbers = items.to_numpy(zero_copy_only=False).astype(np.float64)
        largest = np.abs(numbers).max()
        if np.isfinite(largest) and largest > 0:
            numbers = numbers / largest
            out[k] = 0
            out[k, : len(numbers)] = numbers / np.linalg.norm(numbers)
    return out


def near_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``least`` and group them.

    Returns per vector: vec_id, n_links (other vectors linked directly),
    component_id (the smallest id reachable) and kept (whether it is that
    vector). Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing; shorter vectors count as filled up with
    zeros. Equal vectors are compared once. Rows without an id are compared like
    others but name no group; rows that repeat an id share its group. Other
    columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    limit = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column(1), width)
            fine = ~np.isnan(units[:, 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([u.tobytes() if f else None for u, f in zip(units, fine)], pa.binary())], names=["id", "unit"])

    units = keep(rows.mapInArrow(to_units, "id long, unit binary"), "units")
    distinct = keep(
        units.where("unit is not null").groupBy("unit").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("unit")), "distinct-vectors")
    matrix = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, width)
    total = distinct.count()
    sample = matrix(distinct.orderBy("key", "unit").limit(SAMPLE).select("unit").toArrow()["unit"])
    tree = build_tree(sample, max(16, len(sample) * BLOCK // (2 * max(total, 1))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = assign(tree, matrix(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number), pa.array(distance)], names=[*batch.schema.names, "node", "distance"])

    placed = keep(distinct.mapInArrow(place, "unit binary, first long, copies long, key long, node long, distance double"), "placed-vectors")
    nodes = placed.groupBy("node").agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
    radius = {r["node"]: r["radius"] + 1e-9 for r in nodes.collect()}  # at most one row per node of the tree
    pairs = vectors.sparkSession.createDataFrame(list(node_pairs(tree, radius, limit)) if tree else [], "node_a long, node_b long").distinct()

    parts = nodes.select("node", F.ceil(F.col("n") / BLOCK).alias("parts"))
    block = F.struct("node", F.pmod("key", "parts").alias("part"))
    blocks = keep(
        placed.join(F.broadcast(parts), "node").groupBy(block.alias("block"))
        .agg(F.collect_list(F.struct("key", "copies", "unit")).alias("rows")), "vector-blocks")
    names = blocks.select("block")
    side = lambda c: names.select(F.col("block").alias(c), F.col("block.node").alias(f"node_{c}"))
    within = F.when(F.col("node_a") == F.col("node_b"), F.col("a") <= F.col("b")).otherwise(True)
    tasks = keep(pairs.join(side("a"), "node_a").join(side("b"), "node_b").where(within).select("a", "b"), "block-pairs")
    filled = tasks.join(blocks.select(F.col("block").alias("a"), F.col("rows").alias("rows_a")), "a").join(
        blocks.select(F.col("block").alias("b"), F.col("rows").alias("rows_b")), "b")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                a, b = (batch.column(c)[k].values for c in (1, 2))
                same = batch.column(0)[k].as_py()
                left, right = compare(matrix(a.field("unit")), matrix(b.field("unit")), least, same)
                keys = np.concatenate([a.field("key").to_numpy(), b.field("key").to_numpy()])
                copies = np.concatenate([a.field("copies").to_numpy(), b.field("copies").to_numpy()])
                right = right if same else right + len(a)
                n = np.bincount(left, copies[right], len(keys))
                if not same:
                    n += np.bincount(right, copies[left], len(keys))
                label = spanning(left, right, len(keys))
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[some]), pa.array(n[some].astype(np.int64)), pa.array(keys[label[some]])], names=["key", "n", "to"])

    with conf(vectors.sparkSession, BATCH_ROWS, "4"):  # rows hold whole blocks
        found = keep(
            filled.select((F.col("a") == F.col("b")).alias("same"), "rows_a", "rows_b").mapInArrow(link, "key long, n long, to long"), "vector-links")
    groups = components(found, "key", "to").select(F.col("id").alias("key"), F.col("component_id").alias("root"))
    classes = distinct.join(groups, "key", "left").join(found.groupBy("key").agg(F.sum("n").alias("n")), "key", "left").select(
        "unit", "first", "copies", "n", F.coalesce("root", "key").alias("root"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    known = classes.join(smallest, "root").select("unit", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return units.join(known, "unit", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
