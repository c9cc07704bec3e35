"""Texts that are longer than what the operators hash at a time."""

import pytest

from ledgerline.llm import near_duplicates, substrings, suffixes

PASSAGE = " ".join(f"shared{i}" for i in range(60))


def _counted(name, first, n=250_000):
    return " ".join(f"{name}{i:08}" for i in range(first, first + n))


@pytest.fixture(scope="module")
def long_texts(spark):
    """Two texts of about 2.5 MB without repeats, but for a passage at their far ends and in a short text."""
    texts = [f"{_counted('a', 0)} {PASSAGE} end", f"{PASSAGE} {_counted('b', 0)}", f"start {PASSAGE} stop", _counted("c", 0, 50)]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_passages_across_long_texts(long_texts):
    texts, docs = long_texts
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in substrings.remove_repeats(docs).collect()}
    assert got == {0: (60, texts[0].replace(f"{PASSAGE} ", "")), 1: (60, texts[1].replace(f"{PASSAGE} ", "")), 2: (60, "start stop"), 3: (0, texts[3])}


def test_byte_repeats_across_long_texts(long_texts):
    texts, docs = long_texts
    removed = {r.doc_id: sum(b - a for a, b in r.removed) for r in suffixes.remove_repeated_bytes(docs).collect()}
    shared = len(PASSAGE)
    assert removed == {0: shared + 2, 1: shared + 1, 2: shared + 2, 3: 0}  # with the space on either side that two of them share


def test_near_copies_of_a_long_text(spark):
    text = _counted("a", 0)
    changed = text.replace("a00000100", "new").replace("a00249000", "new")
    docs = spark.createDataFrame([(1, text), (2, changed), (3, _counted("b", 0))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
