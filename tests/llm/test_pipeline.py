"""The corpus pipeline stage by stage and as a whole, on small made-up documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, part string"
WORDS = [f"word{i}" for i in range(3000)]


def _prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, insults (made up for the test), copies and odd rows, with labels for half of them."""
    passage = _prose("passage", 50)
    texts = {i: _prose(i) for i in range(400)} | {i: f"{_prose(i, 20)} you vile grubworm {_prose(-i, 20)}" for i in range(400, 500)}
    texts |= {500: texts[7], 501: f"{_prose(501)} {passage} {_prose(502)}", 502: f"{_prose(503)} {passage} {_prose(504)}"}
    rows = [(i, text, "en", f"s{i % 3}") for i, text in texts.items()] + [(None, None, None, None), (503, "", "en", "s1"), (8, texts[8], "en", "s2"), (None, texts[9], "en", None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "extra") for r in rows], DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(400 <= i < 500)) for i in range(0, 500, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_toxicity_stage_drops_insults_only(spark, corpus):
    folder, _, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert not ids & set(range(400, 500)) and ids >= set(range(400)) | {None, 503}


def test_mix_and_packing_stages_keep_whole_rows(spark, corpus):
    folder, texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    copies = Counter(tuple(r) for r in mixed.collect())
    assert mixed.columns == docs.columns and set(copies) <= {tuple(r) for r in docs.collect()}
    assert max(copies.values()) <= 3
    items = Counter()
    for r in corpus_pipeline.pack_sequences(spark, docs.where("doc_id < 400"), folder).collect():
        items[r.doc_id] += r.length
    assert items == {i: (len(texts[i].split()) + 1) * (2 if i == 8 else 1) for i in range(400)}


def test_near_duplicates_and_passages_over_all_rows(spark, corpus):
    folder, texts, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    ids = Counter(r.doc_id for r in single.collect())
    assert ids == Counter([i for i in texts if i != 500] + [503, None])  # of the rows without an id, the one without text stays
    cleaned = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, single, folder).collect()}
    assert cleaned[501].text == texts[501].replace(f"{passage} ", "") and cleaned[501].n_chars == len(cleaned[501].text)
    assert cleaned[3].text == texts[3] and cleaned[None].text is None


def test_whole_pipeline(spark, corpus):
    folder, _, _ = corpus
    packed = corpus_pipeline.run(spark, folder)
    found = {r.doc_id for r in packed.collect()}
    assert found and not found & (set(range(400, 501)))


def test_pipeline_on_an_empty_table(spark, corpus, tmp_path):
    folder, _, _ = corpus
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
