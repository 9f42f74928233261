"""The whole pipeline on a small table with one case for each stage; all texts are made up for this test."""

import os

import corpus_pipeline
import numpy as np
import pytest

WORDS = np.array([f"word{k}" for k in range(3000)])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = np.random.default_rng(6)
    text = lambda n=60: " ".join(draw.choice(WORDS, n))
    docs = {k: text() + (" nastyish nastyly nasty" if k % 5 == 0 else "") for k in range(400)}
    line, item = text(15), "The train leaves Bern at 9 and runs 120 km before the guard stops it near an old bridge"
    docs |= {1000: text() + "\n" + line, 1001: text() + "\n" + line, 1002: text(100)}
    docs |= {1003: docs[1002] + " more", 1004: text(30) + " " + item + " " + text(30), 1005: None, 1006: ""}
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, docs, line


def test_each_stage_mends_its_case(spark, folder):
    from tokenizers import Tokenizer

    path, docs, line = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    kept = {p.doc_id for p in pieces}
    toxic = {k for k in range(400) if k % 5 == 0}
    assert not kept & toxic and kept >= set(range(400)) - toxic
    assert {1000, 1001, 1002} <= kept and not {1003, 1004} & kept
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda doc: b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start))
    encoded = lambda t: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert ids(1000) == encoded(docs[1000]) and ids(1001) == encoded(docs[1001].replace("\n" + line, ""))
