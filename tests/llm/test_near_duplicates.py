"""Near duplicates against a comparison of all pairs; all texts are made up for these tests."""

import tracemalloc

import numpy as np
import pytest
from dropwise.llm import near_duplicates

DOCS = "doc_id long, text string"


def _shingles(text, size):
    words = text.lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _groups(texts, size, percent=80):
    """The smallest document reachable through links, by comparing all pairs."""
    sets, group = {k: _shingles(t, size) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    draw = np.random.default_rng(5)
    texts = {}
    for k in range(40):
        words = [f"w{n}" for n in draw.integers(0, 400, draw.integers(1, 200))]
        for copy in range(draw.integers(1, 5)):
            texts[len(texts)] = " ".join(w if draw.random() > 0.01 * copy else "changed" for w in words)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), DOCS), shingle=size)
    assert {r.doc_id: r.component_id for r in found.collect()} == _groups(texts, size)


def test_pairs_are_found_among_pages_of_one_template(spark):
    """Any two pages overlap by 78 %, and each has one partner with 83 %."""
    template, own, shared, pages = [f"t{k}" for k in range(876)], 90, 34, 1000
    rows = []
    for k in range(pages):
        words = [*template, *(f"p{k // 2}x{n}" for n in range(shared)), *(f"q{k}x{n}" for n in range(own))]
        rows.append((k, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle=2).collect()
    assert all(r.component_id in (r.doc_id, r.doc_id // 2 * 2) for r in found)
    assert sum(r.doc_id != r.component_id for r in found) >= 0.97 * pages / 2


def test_copies_are_found_that_only_their_source_links(spark):
    """Any copy overlaps with the source by 82 % and with another copy by 67 %."""
    draw = np.random.default_rng(3)
    source, copies = [f"w{k}" for k in range(600)], 1500
    rows = [(copies // 2, " ".join(source))]
    for k in [n for n in range(copies) if n != copies // 2]:
        changed = set((draw.permutation(299)[:30] * 2 + 1).tolist())
        rows.append((k, " ".join(f"c{k}x{n}" if n in changed else w for n, w in enumerate(source))))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle=2).collect()
    assert sum(r.component_id == 0 for r in found) >= 0.99 * copies


def test_copies_linked_to_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    draw, compared = np.random.default_rng(4), []
    source, copies = [f"w{k}" for k in range(200)], 400
    rows = [(0, " ".join(source))]
    for k in range(1, copies):
        rows.append((k, " ".join(f"c{k}x{n}" if n in draw.integers(0, 200, 2) else w for n, w in enumerate(source))))
    keep = near_duplicates.keep

    def counted(df, label):
        kept = keep(df, label)
        compared.extend([kept.count()] if label in ("best-candidates", "other-candidates") else [])
        return kept

    monkeypatch.setattr(near_duplicates, "keep", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), shingle=2).collect()
    assert all(r.component_id == 0 for r in found)
    assert len(compared) == 2 and sum(compared) < 3 * copies


def test_a_repeated_id_loses_no_text(spark):
    text = " ".join(f"w{k}" for k in range(60))
    other = " ".join(f"v{k}" for k in range(60))
    found = near_duplicates.near_duplicates(spark.createDataFrame([(1, text), (2, text + " more"), (2, other), (3, other)], DOCS)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False)]


def test_middles_take_little_memory_where_no_group_is_crowded():
    draw = np.random.default_rng(3)
    keys = np.sort(draw.integers(0, 60_000, 20_000).astype(np.uint16))[:, None].repeat(9, axis=1)
    sketches = draw.integers(0, 256, (20_000, 16)).astype(np.uint8)
    tracemalloc.start()
    near_duplicates.middles(keys, sketches, 0.6)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15 << 20
