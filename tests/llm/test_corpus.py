"""Corpus operators on small tables with odd rows; all texts are made up for these tests."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from dropwise.llm import benchmark_leaks, near_duplicates, near_vectors, packing, personal_data, repeated_lines
from dropwise.llm import sharding, token_files, toxicity, web_archive
from dropwise.llm.tokens import TextEncoder, encoder

WORDS = [f"w{k}" for k in range(60)]
LONG = " ".join(WORDS)
DOCS = "doc_id long, text string, score string, slot string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, equal, nearly equal and long texts, a repeated row, a row without an id, clashing columns."""
    near = " ".join([*WORDS[:-1], "other"])
    rows = [(1, LONG), (2, LONG), (3, near), (4, None), (5, ""), (6, "two words"), (7, "x" * 50_000), (6, "two words"), (None, LONG)]
    return spark.createDataFrame([(i, t, "a", "b") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _encoded(tokenizer, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_token_files_return_every_document(docs, none, tokenizer):
    files = token_files.write_token_files(docs, tokenizer, end_id=1)
    found = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 4, 5, 6, 6, 7]
    texts = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == [*_encoded(tokenizer, texts[r.doc_id]), 1]
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(files, [6, 99]).collect()] == [6, 6]
    assert token_files.read_token_files(token_files.write_token_files(none, tokenizer, end_id=1)).count() == 0


def test_marks_in_another_letter_case_are_ordinary_text(tokenizer):
    texts = ["a <|ENDOFTEXT|> b", "x <|endoftext|> y", "<|StartOfText|>", "a<|EndOfText|>!", "plain"]
    ids, counts = encoder(tokenizer).encode(pa.array(texts), 1)
    assert encoder(tokenizer).by_word and [i.tolist() for i in np.split(ids, np.cumsum(counts)[:-1])] == [[*_encoded(tokenizer, t), 1] for t in texts]


def test_known_words_take_few_bytes(tokenizer):
    """A worker keeps the ids of all words that it has met; these words are made up."""
    tracemalloc.start()
    try:
        one = TextEncoder(tokenizer)
        before = tracemalloc.get_traced_memory()[0]
        one.encode(pa.array([" ".join(f"word{n}" for n in range(k, k + 1000)) for k in range(0, 50_000, 1000)]), 2)
        assert tracemalloc.get_traced_memory()[0] - before < 50_000 * 60
    finally:
        tracemalloc.stop()


def test_packed_pieces_cover_every_document_without_padding(docs, none, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer, end_id=2, size=64).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    total, fill = 0, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert [*_encoded(tokenizer, texts[p.doc_id]), 2][p.start : p.start + len(ids)] == ids
        total += len(ids)
        fill.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert total == sum(len(_encoded(tokenizer, r.text)) + 1 for r in docs.collect())
    for parts in fill.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and not ends[-1] & (ends[-1] - 1)
    assert packing.pack_documents(none, tokenizer, end_id=2).count() == 0


def test_archive_stores_payloads_once_and_rebuilds_records(spark):
    pages = spark.createDataFrame([(3, "u", "é"), (1, None, "é"), (2, "v", None), (4, "v", ""), (5, "w", "z")], "page_id long, url string, html string")
    headers, payloads = web_archive.write_archive(pages, "2024-01-01T00:00:00Z")
    assert payloads.count() == 3
    found = {r.record_id: r for r in web_archive.read_archive(headers, payloads).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    assert found[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and found[3].payload.decode() == "é"
    assert bytes(found[5].record).endswith(b"\r\n\r\nz\r\n\r\n")


def test_shards_are_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    before, after = (np.array(sharding.lookup_table(n, 1009)) for n in (names, names[:-1]))
    assert np.ptp(np.bincount(before)) <= 1
    assert (before != after)[before != 9].mean() < 0.1


def test_every_row_gets_a_shard(docs):
    found = sharding.assign_shards(docs, "doc_id", ["a", "b"]).collect()
    assert len(found) == 9 and {r.shard for r in found} <= {"a", "b"}


def test_near_duplicates(docs, none):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[1] == (1, True) and found[2] == found[3] == (1, False)
    assert all(found[i] == (i, True) for i in (4, 5, 6, 7))
    assert near_duplicates.near_duplicates(none).count() == 0


def test_lines_one_word_apart_go_and_others_stay(spark, none):
    line = WORDS[:12]
    put = lambda at, word: " ".join([*line[:at], word, *line[at:]])
    change = lambda at: " ".join([*line[:at], "new", *line[at + 1 :]])
    texts = [" ".join(line), put(4, "more"), change(9), "short", change(2) + " twice changed", "short"]
    out = repeated_lines.drop_repeated_lines(spark.createDataFrame(
        [(1, "\n".join(texts)), (2, " ".join(line) + "\nshort"), (3, None), (4, "")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "\n".join([texts[0], "short", texts[4]]), 2: "", 3: None, 4: ""}
    assert repeated_lines.drop_repeated_lines(none).count() == 0


def test_repeated_sentences_go_from_different_lines(spark):
    said = [" ".join(WORDS[k : k + 11]) + "." for k in (0, 11, 22)]
    near = said[1].replace("w15", "other")
    rows = [(1, f"First. {said[0]} {said[1]} é one two."), (2, f"Zwei é! {said[0]} {near} {said[2]} End.\nnext"), (3, f"{said[1]} {said[0]} \nnew"), (4, said[2] + " End")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"Zwei é! {said[2]} End.\nnext", 2), 3: ("new", 2), 4: ("", 1)}


def test_short_lines_go_only_as_exact_repeats(spark):
    docs = spark.createDataFrame([(1, "all rights reserved\n\nsee page 4"), (2, "see page 5\n\nall rights reserved\nnew")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert found == {1: ("all rights reserved\n\nsee page 4", 0), 2: ("see page 5\n\nnew", 1)}


def test_columns_of_any_name_are_kept(spark):
    names = ["row_id", "gone", "_id", "_gone", "_slot", "_shard", "table_slot", "number", "line"]
    docs = spark.createDataFrame([(k, "the same line", *names) for k in (1, 2)], ["doc_id", "text", *names])
    lines = repeated_lines.drop_repeated_lines(docs)
    assert lines.columns == [*docs.columns, "lines_removed"] and {r.text for r in lines.collect()} == {"the same line", ""}
    shards = sharding.assign_shards(docs, "doc_id", ["a"])
    assert shards.columns == [*docs.columns, "slot", "shard"] and shards.first()[2:11] == tuple(names)


def test_long_texts_of_repeated_lines(spark):
    text = "\n".join(f"line {k}" for k in range(200_000))
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame([(1, text), (2, text + "\nnew")], "doc_id long, text string"))
    assert {r.doc_id: r.text == text if r.doc_id == 1 else r.text for r in found.collect()} == {1: True, 2: "new"}


def test_benchmark_items_are_found_with_other_numbers(spark):
    item = "a train leaves Bern at 9 and runs 120 km before it stops for 20 minutes near the old bridge"
    other = item.replace("Bern", "Rome").replace("120 km", "75 miles")
    mixed = "the sum of 3 and 3 and 4 is more than what the small child had"
    bench = spark.createDataFrame([(1, item), (2, mixed), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "so " + item), (2, other), (3, "nothing of it"), (4, None), (5, mixed.replace("3 and 3", "5 and 6"))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed) for r in benchmark_leaks.benchmark_leaks(docs, bench).collect()}
    assert found == {(1, 1, False), (2, 1, True)}


def test_benchmark_items_are_found_in_another_letter_case(spark):
    item = "The train leaves Bern at 9 and runs 120 km before the guard stops it near an old Bridge"
    docs = [(1, "SO " + item.upper()), (2, item.lower()), (3, item.title()), (4, item.upper().replace("TRAIN", "SHIP").replace("GUARD", "MATE").replace("STOPS", "HALTS"))]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.share, r.changed) for r in found.collect()} == {(1, 1.0, False), (2, 1.0, False), (3, 1.0, False)}


def test_texts_of_other_names_and_numbers_are_no_leaks(spark):
    items = ["WHAT IS THE CAPITAL CITY OF FRANCE TODAY", "Who wrote Faust", "1 2 3 4 5 6 7 8", "yes", "Ann Lee met Bo Li and Cy Wu in Ulm"]
    docs = [
        "BUY NEW SHOES AND HATS AT OUR STORE", "Our guests were Anna Smith Peter Jones Laura Brown Carl White and others", "So: who wrote faust?",
        "11 12 13 14 15 16 17 18 yes", "see 1 2 3 4 5 6 7 8", "what is the capital city of france today"]
    table = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = benchmark_leaks.benchmark_leaks(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(2, 1), (4, 2), (5, 0)}
    assert benchmark_leaks.benchmark_leaks(table(docs, "doc_id").limit(0), table(items, "item_id")).count() == 0
    assert benchmark_leaks.benchmark_leaks(table(docs, "doc_id"), table(items, "item_id").limit(0)).count() == 0


def test_personal_data_places(docs, spark):
    texts = spark.createDataFrame([(1, "é a@b.cd, 10.0.0.256 x 4111 1111 1111 1111"), (2, None), (3, "+1 (200) 555-0100 from 10.0.0.1")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.exact] for r in personal_data.find_personal_data(texts).collect()}
    assert found == {1: [(0, 2, 8), (2, 23, 42)], 2: [], 3: [(1, 23, 31), (3, 0, 17)]}


def test_personal_data_in_other_notations_is_added(spark):
    """Made-up contacts; those written in another notation are never among the exact spans."""
    texts = [f"call me at +1 ({200 + k % 700}) 555-{1000 + k} or write to anna{k}@mail{k % 7}.org, order 2024-01-{k % 28 + 1:02d} of {k * 7919} items" for k in range(300)]
    planted = {k: [f"({300 + k}) 555-{2000 + k}", f"bob{k} (at) site{k % 5} (dot) com"] for k in range(300, 340)}
    texts += [f"call me at {p[0]} or write to {p[1]}, item 20240{k} of 12.5.24" for k, p in planted.items()]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    added = {(r.doc_id, s.value) for r in found for s in r.added}
    hits = {(k, v) for k, p in planted.items() for v in p}
    assert len(hits & added) >= 0.8 * len(hits) and len({k for k, v in added - hits if k < 300}) <= 6


def test_all_spans_are_examples(spark):
    """Made-up addresses and numbers."""
    rows = [(k, 0, 0, 9, f"a{k}@b.org", "", "", True) for k in range(30)] + [(k, 20, 3, 29, f"555 {k:05d}", "", "", False) for k in range(7)]
    spans = spark.createDataFrame(rows, "id long, start int, kind int, end int, value string, before string, after string, exact boolean")
    found = personal_data.examples(spans, full_weight=10).collect()
    assert {r.id for r in found if r.label == 1} == set(range(30)) and sum(r.label == 0 for r in found) == 7
    assert {(r.label, round(r.weight, 3)) for r in found} == {(1, 0.333), (0, 1)}


def test_many_spans_have_their_places(spark):
    text = "é" + " ".join(f"+1 200 555 {k:04d}" for k in range(1234))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).collect()
    assert [text[s.start : s.end] for r in found if r.doc_id == 1 for s in r.exact] == [f"+1 200 555 {k:04d}" for k in range(1234)]


def test_toxicity_is_learnt_from_unlabelled_text(spark, docs):
    draw = np.random.default_rng(1)
    text = lambda bad: " ".join([*draw.choice(WORDS, 30), *(["nastyish", "nastyly"] if bad else [])])
    rows = [(k, text(k % 5 == 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(table, toxicity.train(table, labels)).collect()}
    assert all((s >= 0.5) == (k % 5 == 0) for k, s in scores.items())
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}


def test_toxicity_examples_reach_the_driver_with_telling_features_only(spark, monkeypatch):
    rows = [(k, f"plain text of number{k} " + " ".join(f"only{k}x{n}" for n in range(50)) + (" nastyish" if k % 5 == 0 else "")) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id long, toxic int")
    taken = []
    monkeypatch.setattr(toxicity, "fit", lambda *args: taken.extend(args))
    toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    examples = next(a for a in taken if isinstance(a, list))
    assert len(examples) == 360 and 120 <= sum(map(len, examples)) <= 4 * 120  # a word and its three beginnings


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 8))
    rows = [(k, (base[k % 40] + draw.normal(size=8) * 0.15).tolist()) for k in range(200)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, rows[0][1])]
    groups = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    found = {r.vec_id: r.n_links for r in groups}
    units = np.array([np.array(v) / np.linalg.norm(v) for i, v in rows if i < 200 or i == 203])
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert [found[i] for i in (*range(200), 203)] == expected.tolist() and found[200] == found[201] == found[202] == 0
    ids, linked = np.array([*range(200), 203]), units @ units.T >= 0.95
    smallest = ids.copy()
    for _ in ids:
        smallest = np.where(linked, smallest, 999).min(axis=1)
    assert {r.vec_id: (r.component_id, r.kept) for r in groups} == {
        **{i: (c, i == c) for i, c in zip(ids.tolist(), smallest.tolist())}, **{i: (i, True) for i in (200, 201, 202)}}


def test_a_filter_on_the_remaining_text_does_not_remove_lines_twice(spark):
    docs = spark.createDataFrame([(1, "one line\nother"), (2, "one line\nmore")], "doc_id long, text string")
    left = repeated_lines.drop_repeated_lines(docs).where("trim(text) <> ''")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in left.collect()} == {1: "one line\nother", 2: "more"}


def test_leaks_are_sought_without_python_workers(spark, tmp_path):
    for name, rows in (("docs", [(1, "a few words of a text")]), ("items", [(7, "other words")])):
        spark.createDataFrame(rows, f"{'doc' if name == 'docs' else 'item'}_id long, text string").write.parquet(f"{tmp_path}/{name}")
    found = benchmark_leaks.benchmark_leaks(spark.read.parquet(f"{tmp_path}/docs"), spark.read.parquet(f"{tmp_path}/items"))
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 0
