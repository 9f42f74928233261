"""Ranked search and exact duplicates against plain Python; all texts are made up for these tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
from dropwise.llm import exact_duplicates, lexical_search
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, key string, n string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(docs, items, top):
    """Scores of all pairs by the formula, in plain integers."""
    counts = {i: Counter(_terms(t)) for i, t in docs.items()}
    filled, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    for item, text in items.items():
        scores = []
        for i, c in counts.items():
            length = 50 + 50 * c.total() * filled // total
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(_terms(text))), i))
        yield from ((item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0)


def test_ranks_and_scores_equal_the_formula(spark):
    draw = np.random.default_rng(4)
    words = np.array([*(f"w{k}" for k in range(150)), "Ünder", "ünder", "THE-end", "a_b"])
    text = lambda n: " ".join(draw.choice(words, n, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum()))
    docs = {k: text(draw.integers(1, 90)) for k in range(1200)} | {1200: None, 1201: "", 1202: "...", 1203: "W1 " * 70_000}
    docs |= {1204: docs[0], 1205: docs[0]}
    items = {k: text(draw.integers(1, 100)) for k in range(30)} | {30: None, 31: "nowhere", 32: " ".join(words)}
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs.items()], DOCS).repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = lexical_search.search(table, asked, top=20)
    assert sorted(map(tuple, found.collect())) == sorted(_best(docs, items, 20))
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_many_queries_are_searched_in_several_runs(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(9)], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    whole = lexical_search.search(docs, asked).collect()
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    assert sorted(lexical_search.search(docs, asked).collect()) == sorted(whole)


def _copies(spark, **options):
    texts = ["Aé b", "aé B", "AÉ b", None, "", "x" * 200_000, "X" * 200_000, "aé B", "Aé b"]
    ids = [1, 2, 3, 4, 5, 6, 7, 2, None]
    docs = spark.createDataFrame([(i, t, "p", "q") for i, t in zip(ids, texts)], DOCS)
    return exact_duplicates.exact_duplicates(docs, **options).collect()


def test_equal_texts_are_grouped_and_one_row_stays(spark):
    for largest, stays in ((True, {1: 2, 2: 2, None: 2, 3: 3, 4: 5, 5: 5, 6: 7, 7: 7}), (False, {1: 1, 2: 1, None: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6})):
        found = _copies(spark, largest=largest)
        assert len(found) == 9 and all(r.keep_id == stays[r.doc_id] for r in found)
        assert sorted(r.doc_id for r in found if r.kept) == sorted(set(stays.values()))
        assert {r.doc_id: r.group_size for r in found} == {1: 4, 2: 4, None: 4, 3: 1, 4: 2, 5: 2, 6: 2, 7: 2}
        assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256("aé b".encode()).hexdigest()}


def test_texts_with_colliding_hashes_stay_apart(spark):
    assert sorted(_copies(spark, content_hash=lambda t: F.unhex(F.hex(F.length(t) % 2))), key=str) == sorted(_copies(spark), key=str)
    empty = spark.createDataFrame([], DOCS)
    assert exact_duplicates.exact_duplicates(empty).count() == 0
