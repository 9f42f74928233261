"""Ranked search of all documents for many short texts, scored by BM25 in whole numbers."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.store import BATCH_ROWS, keep
from dropwise.llm.words import LOWER, blocks, find_words, hash_spans
from dropwise.session import conf

QUERIES_AT_ONCE = 1000  # terms of so many queries go to every task
AT_A_TIME = 100  # documents scored between two looks at the bound
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of rows: the first row, hashes of all terms, and the number of terms before each row's end.

    A term is a run of ASCII letters, digits and any characters beyond ASCII;
    only A-Z are lower-cased.
    """
    for first, data, offsets in blocks(texts):
        data = data.translate(LOWER)
        starts, ends, before = find_words(data, offsets, between=BETWEEN)
        yield first, hash_spans(data, starts, ends), before


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, terms, before in _terms(batch.column(1)):
            rows = np.repeat(np.arange(first, first + len(before) - 1), np.diff(before))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(terms.view(np.int64))], names=["item", "term"])


def _counted(vocabulary: np.ndarray):
    """Per document: its length in terms, and places in the vocabulary with the occurrences of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, before in _terms(batch.column(1)):
                n, terms = np.diff(before), terms.view(np.int64)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                hit = vocabulary[at] == terms
                pairs, times = np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(vocabulary) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), pa.array(n), *lists], names=["id", "n", "terms", "times"])

    return run


def _groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of a bitmap, and which of them each column is."""
    packed = np.packbits(present, axis=0)
    packed = np.vstack([packed, np.zeros((-len(packed) % 8, packed.shape[1]), np.uint8)])
    words = np.ascontiguousarray(packed.T).view(np.uint64)
    keys = words[:, 0] if words.shape[1] == 1 else words.view([("", np.uint64)] * words.shape[1])[:, 0]
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return present[:, first], group.ravel()


def _ranked(queries: dict[int, np.ndarray], weights: np.ndarray, filled: int, total: int, top: int):
    """The best ``top`` documents of each task for every query.

    Documents that hold the same of a query's terms form a group. No document of
    a group scores above its terms' weights times their highest impact in the
    batch, so groups are scored by falling bound until it lies below the last
    place so far.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
        for batch in batches:
            ids, n = (batch.column(c).to_numpy() for c in (0, 1))
            length = 50 + 50 * n * filled // total
            doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
            times = batch.column(3).flatten().to_numpy().astype(np.int64)
            impacts = np.zeros((len(weights), len(ids)), dtype=np.int32)
            impacts[batch.column(2).flatten().to_numpy(), doc] = 1_000_000_000 * times // (1000 * times + 20 * length[doc])
            highest = weights * impacts.max(axis=1, initial=0)
            for item, terms in queries.items():
                own = impacts[terms]
                masks, group = _groups(own > 0)
                bound = (highest[terms] @ masks)[group]
                scores, found = best[item]
                least = scores[-1] if len(scores) == top else 1
                order = np.flatnonzero(bound >= least)
                order = order[np.argsort(-bound[order], kind="stable")]
                for k in range(0, len(order), AT_A_TIME):
                    some = order[k : k + AT_A_TIME]
                    if bound[some[0]] < least:
                        break
                    new = weights[terms] @ own[:, some]
                    good = new >= least
                    scores, found = np.concatenate([scores, new[good]]), np.concatenate([found, ids[some[good]]])
                    first = np.lexsort([found, -scores])[:top]
                    scores, found = scores[first], found[first]
                    least = scores[-1] if len(scores) == top else 1
                best[item] = scores, found
        for item, (scores, found) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item)), pa.array(found), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return run


def _search(docs: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    """The best documents for a bounded number of queries, given as distinct rows of query and term."""
    spark = docs.sparkSession
    by_query: dict[int, list[int]] = {}
    for row in terms.collect():
        by_query.setdefault(row["item"], []).append(row["term"])
    vocabulary = np.unique(np.array([t for own in by_query.values() for t in own], dtype=np.int64))
    if not len(vocabulary):
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    queries = {item: np.searchsorted(vocabulary, np.array(own)) for item, own in by_query.items()}

    with conf(spark, BATCH_ROWS, "1000"):  # each row may hold a long text, and each batch is one bitmap
        counted = keep(docs.mapInArrow(_counted(vocabulary), "id long, n long, terms array<int>, times array<int>"), "term-counts")
        filled, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), dtype=np.int64)
        for term, documents in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = documents
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding])
        return keep(
            counted.where("id is not null and size(terms) > 0").mapInArrow(
                _ranked(queries, weights, filled, max(total, 1), top), "item_id long, doc_id long, score long"),
            "best-documents")


def search(
    docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text"
) -> DataFrame:
    """The ``top`` documents for each query with their rank and score.

    A term counts once per query, whatever its number there. Its weight falls
    with the documents that hold it, and its share of a document's score rises
    with its occurrences and falls with the document's length. Equal scores rank
    by document id. Queries without a term in any document have no rows. Rows that
    repeat a query's id add their terms to it, queries without an id are left
    out. Null and empty texts hold no terms; documents without an id count for
    the weights but are not returned, and rows that repeat an id rank each for
    itself. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col).cast("long").alias("item"), F.col(query_text_col).cast("string").alias("text")).where("item is not null")
    terms = keep(asked.mapInArrow(_query_terms, "item long, term long").distinct(), "query-terms")
    parts = math.ceil(terms.select("item").distinct().count() / QUERIES_AT_ONCE) or 1
    best = reduce(DataFrame.union, [_search(texts, terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == k), top) for k in range(parts)])
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
