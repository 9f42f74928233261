"""Near-duplicate documents by word shingles, found with a forest of sorted MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.components import components
from dropwise.llm.store import BATCH_ROWS, keep, sent_if_small
from dropwise.llm.words import LOWER, blocks, find_words, hash_spans, mix
from dropwise.session import conf

TREES, DEPTH = 16, 8
MIN_SHARED = 3  # hashes that neighbours in a sorted order must share at least
NEXT = 2  # similar neighbours that each document names in each order
SKETCH_MARGIN = 0.2  # about four standard deviations of the similarity read from 128 bits
CROWD = 4  # entries with equal hashes that neighbours cover well; larger groups are also compared with their middle
RARE = 16  # documents that may share a MinHash value for it to be telling among look-alikes

_draw = np.random.default_rng(20_011)
_FACTORS = _draw.integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "id long, text_hash long, n_shingles long, set_hash binary, signature binary, sketch binary"


def shingle_sets(data: bytes, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the runs of ``size`` words of each text.

    A text of fewer words counts as one run; a text without words has none.
    """
    data = data.translate(LOWER)
    starts, ends, before = find_words(data, offsets)
    words = hash_spans(data, starts, ends)
    runs = words.copy()
    for k in range(1, size):
        runs[: len(runs) - k] = mix(runs[: len(runs) - k] * np.uint64(0x100000001B3) + words[k:]) if len(runs) > k else 0
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for word in words[a:b]:
                short = mix(short * np.uint64(0x100000001B3) + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)


def _lows(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash values of each set, mixed so that all their bits can be used."""
    lows = np.zeros((len(sets), TREES * DEPTH), dtype=np.uint64)
    for k, one in enumerate(sets):
        for at in range(0, len(one), 4096):
            low = (one[at : at + 4096, None] * _FACTORS).min(axis=0)
            lows[k] = low if not at else np.minimum(lows[k], low)
    return mix(lows)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(2)):
                sets = list(shingle_sets(data, offsets, size))
                mixed = _lows(sets)
                hashes = (mixed & np.uint64(0xFFFF)).astype(">u2")
                bits = np.packbits((mixed >> np.uint64(40) & np.uint64(1)).astype(np.uint8), axis=1)
                whole = [np.array([mix(s).sum(), mix(s ^ np.uint64(0x5555)).sum(), len(s)], np.uint64).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(whole, pa.binary()),
                    pa.array([h.tobytes() for h in hashes], pa.binary()),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                ], names=["id", "text_hash", "n_shingles", "set_hash", "signature", "sketch"])

    return run


def _values(size: int):
    """All MinHash values of each text, one to a row, told apart by their function's number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                values = mix(_lows(list(shingle_sets(data, offsets, size))) + np.arange(TREES * DEPTH, dtype=np.uint64))
                nodes = batch.column(0).to_numpy()[first : first + len(values)]
                yield pa.RecordBatch.from_arrays([pa.array(values.ravel().view(np.int64)), pa.array(np.repeat(nodes, TREES * DEPTH))], names=["value", "node"])

    return run


def neighbours(keys: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs among the next entries of a sorted order, as row numbers.

    ``keys`` holds the tree's number and its hashes. Entries share a prefix of
    at least MIN_SHARED hashes, and of more the farther apart they stand, so
    that crowded regions are searched at greater depth. Each entry stops at its
    NEXT similar ones; others are reached through these.
    """
    need = int(np.ceil((1 + similarity) / 2 * sketches.shape[1] * 8))
    left, right = [], []
    active, found, step = np.arange(len(keys) - 1), np.zeros(len(keys), dtype=np.int8), 1
    while len(active):
        depth = min(DEPTH, MIN_SHARED + max(0, int(np.log2(step)) - 4))
        active = active[active + step < len(keys)]
        active = active[(keys[active, : depth + 1] == keys[active + step, : depth + 1]).all(axis=1)]
        same = sketches.shape[1] * 8 - np.bitwise_count(sketches[active] ^ sketches[active + step]).sum(axis=1, dtype=np.int64)
        alike = active[same >= need]
        left.append(alike)
        right.append(alike + step)
        found[alike] += 1
        active = active[found[active] < NEXT]
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def middles(keys: np.ndarray, sketches: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of each entry with the middle of its group, as row numbers.

    Entries that share their first hashes form a group. Copies that were each
    changed in other places may all be linked to the text they stem from and
    to no other copy. That text has the bits that most of the group have.
    """
    need = int(np.ceil((1 + similarity) / 2 * sketches.shape[1] * 8))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for depth in (MIN_SHARED, DEPTH):
        starts = np.append(0, np.flatnonzero((keys[1:, : depth + 1] != keys[:-1, : depth + 1]).any(axis=1)) + 1)
        sizes = np.diff(np.append(starts, len(keys)))
        crowded = np.flatnonzero(np.repeat(sizes > CROWD, sizes))  # bits are unfolded for these alone: they take much memory
        if not len(crowded):
            continue
        sizes, some = sizes[sizes > CROWD], sketches[crowded]
        starts = np.cumsum(sizes) - sizes
        group = np.repeat(np.arange(len(sizes)), sizes)
        usual = np.packbits(2 * np.add.reduceat(np.unpackbits(some, axis=1), starts, axis=0, dtype=np.int32) > sizes[:, None], axis=1)
        apart = np.bitwise_count(some ^ usual[group]).sum(axis=1, dtype=np.int64)
        nearest = np.lexsort((apart, group))  # groups keep their places
        middle = crowded[nearest[starts[group]]]
        same = sketches.shape[1] * 8 - np.bitwise_count(some ^ sketches[middle]).sum(axis=1, dtype=np.int64)
        alike = (same >= need) & (crowded != middle)
        left.append(crowded[alike])
        right.append(middle[alike])
    return np.concatenate(left), np.concatenate(right)


def _candidates(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:  # a batch starts with the last rows of the one before
            rows = batch if kept is None else pa.Table.from_batches([kept, batch]).combine_chunks().to_batches()[0]
            fixed = lambda c: np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(len(rows), -1)
            raw = fixed(0)
            keys = np.column_stack([raw[:, 0].astype(np.uint16), np.ascontiguousarray(raw[:, 1:]).view(">u2")])
            sketches, ids = fixed(2), rows.column(1).to_numpy()
            (left, right), (crowded, middle) = neighbours(keys, sketches, similarity), middles(keys, sketches, similarity)
            a, b = np.append(left, crowded), np.append(right, middle)
            alike = sketches.shape[1] * 8 - np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
            pairs = np.unique(np.column_stack([ids[a], ids[b], alike]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], names=["a", "b", "alike"])
            kept = rows.slice(max(0, len(rows) - 200))

    return run


def _verified(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for k in range(0, len(batch), 200):
                some = batch.slice(k, 200)
                sets = [[s for _, data, offsets in blocks(some.column(c)) for s in shingle_sets(data, offsets, size)] for c in (2, 3)]
                for one, other in zip(*sets):
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(100 * both >= percent * (len(one) + len(other) - both) and both > 0)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _telling_pairs(texts: DataFrame, shingle: int) -> DataFrame:
    """Pairs that share a MinHash value which few of these texts have."""
    values = keep(texts.select("node", "text").mapInArrow(_values(shingle), "value long, node long"), "minhash-values")
    rare = keep(values.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n").between(2, RARE)).select("value"), "rare-values")
    shared = keep(values.join(sent_if_small(rare), "value", "left_semi"), "shared-values")
    group = shared.groupBy("value").agg(F.sort_array(F.collect_set("node")).alias("nodes"))  # at most RARE
    later = lambda a, at: F.transform(F.slice("nodes", at + 2, F.lit(RARE)), lambda b: F.struct(a.alias("a"), b.alias("b")))
    return group.select(F.explode(F.flatten(F.transform("nodes", later))).alias("pair")).select("pair.*").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles overlap by ``percent`` or more of their union.

    Returns per document: doc_id, n_shingles, component_id (the smallest id
    reachable through links), kept (whether it is that document) and text_hash. Equal sets
    are grouped first and take part once. Neighbours in several sorted orders of
    MinHash values are candidates, and so are each document and the middle of
    its group of look-alikes; candidates are confirmed on the full sets. Each
    document is first compared with the candidate that most others name, too;
    two documents linked to the same one are not compared with each other.
    Where candidates failed, look-alikes such as pages of one template may hide
    the true neighbours. Such documents are then compared with all that share
    one of the values that set them apart from the rest.

    Texts without words and nulls are linked with nothing; rows without an id
    are returned as groups of their own, with a null group and kept. Rows that
    repeat an id are returned as often, each in the group of its text. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    with conf(spark, BATCH_ROWS, "1000"):  # each row may hold a long text
        signed = keep(rows.mapInArrow(_signatures(shingle), _SIGNATURE), "signatures")
    one = F.min_by(F.struct("id", "text_hash", "signature", "sketch"), F.struct("id", "text_hash"))
    members = keep(  # one row for each set of shingles, numbered as the nodes of the graph of links
        signed.where("id is not null and n_shingles > 0").groupBy("set_hash").agg(one.alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "set_hash", "one.*"),
        "classes")

    trees = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        F.concat(F.unhex(F.lpad(F.hex("tree"), 2, "0")), F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})")).alias("key"),
        "node", "sketch")
    order = ["key", "node"]
    with conf(spark, BATCH_ROWS, "20000"):  # short rows, best seen many at a time
        pairs = keep(
            trees.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_candidates(percent / 100 - SKETCH_MARGIN), "a long, b long, alike long")
            .groupBy("a", "b").agg(F.max("alike").alias("alike")),
            "candidates")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = keep(members.join(sent_if_small(nodes), "node", "left_semi").select("node", "id", "text_hash"), "candidate-ids")
        return keep(rows.join(sent_if_small(wanted), ["id", "text_hash"]).dropDuplicates(["node"]).select("node", "text"), "candidate-texts")

    ends = lambda pairs: keep(pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct()).distinct(), "candidate-nodes")
    ordered = lambda pairs: pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
        with conf(spark, BATCH_ROWS, "1000"):
            return keep(both.mapInArrow(_verified(shingle, percent), "a long, b long"), "links")

    named = pairs.join(pairs.groupBy("b").agg(F.count("*").alias("times")), "b")
    best = keep(named.groupBy("a").agg(F.max_by("b", F.struct("times", "alike", "b")).alias("b")), "best-candidates")
    links = confirmed(ordered(best), texts_of(ends(best)))
    linked_to = sent_if_small(keep(best.join(links.union(links.select("b", "a")), ["a", "b"], "left_semi"), "best-links"))
    onward = linked_to.select(F.col("a").alias("b"), F.col("b").alias("next"))
    linked_to = sent_if_small(keep(linked_to.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b")), "best-links"))

    def apart(pairs: DataFrame) -> DataFrame:
        """The pairs whose ends are not known to be linked to the same document."""
        partner = lambda c: linked_to.select(F.col("a").alias(c), F.col("b").alias(f"partner_{c}"))
        known = pairs.join(partner("a"), "a", "left").join(partner("b"), "b", "left")
        return known.where(F.coalesce("partner_a", "a") != F.coalesce("partner_b", "b")).select("a", "b")

    others = keep(apart(ordered(pairs).join(ordered(best), ["a", "b"], "left_anti")), "other-candidates")
    links = links.unionByName(confirmed(others, texts_of(ends(others))))
    misled = ends(ordered(pairs).join(links, ["a", "b"], "left_anti"))
    if not misled.isEmpty():
        texts = texts_of(misled)
        with conf(spark, BATCH_ROWS, "1000"):
            hidden = keep(_telling_pairs(texts, shingle).join(ordered(pairs), ["a", "b"], "left_anti"), "hidden-candidates")
        links = links.unionByName(confirmed(apart(hidden), texts))

    groups = components(links).withColumnRenamed("id", "node").join(members.select("node", "id"), "node")
    smallest = groups.groupBy("component_id").agg(F.min("id").alias("least"))
    linked = groups.join(smallest, "component_id").select("node", "least")
    classes = keep(members.join(linked, "node", "left").select("set_hash", F.coalesce("least", "id").alias("component_id")), "named-classes")
    return (
        signed.select("id", "text_hash", "n_shingles", "set_hash").join(classes, "set_hash", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"), "text_hash")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
