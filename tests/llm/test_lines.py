"""Shared lines against brute force on small made-up texts."""

from collections import Counter

import pytest

from ledgerline.llm import lines

LONG = "A line that stands in many documents, ünd is long"


def expected_rows(rows, min_length, min_documents):
    key = lambda line: bytes(line, "utf8").strip().lower().decode()
    rank = lambda doc_id: (doc_id is not None, doc_id or 0)
    holders = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = Counter()
    for doc_id, text, *_ in rows:
        held = (text or "").split("\n")
        kept = [x for x in held if len(key(x)) < min_length or len(holders[key(x)]) < min_documents or doc_id == max(holders[key(x)], key=rank)]
        out[doc_id, len(held), len(held) - len(kept), "\n".join(kept)] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    texts = [f"own text {i}\n {LONG.upper() if i % 2 else LONG}\t\nshort\n{LONG}{i % 9}" for i in range(60)]  # upper case of ü differs, so two groups
    texts += [None, "", "\n\n", LONG, f"{LONG}\n{LONG}", "x" * 39, "ü" * 40, "ü" * 39, "no \r\n" * 50 + LONG, f" {LONG}"]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [(*r, "k", 7, 1) for r in rows + [(3, texts[3]), (3, LONG), (None, LONG), (None, "lost id")]]


@pytest.mark.parametrize("parts", [1, 7, 40])
@pytest.mark.parametrize("least", [1, 2, 5, 61])
def test_shared_lines(spark, rows, parts, least):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, version int, lines int").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = lines.keep_lines(docs, lines.repeated_lines(docs, min_length=40, min_documents=least)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    assert Counter(map(tuple, found)) == expected_rows(rows, 40, least)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert lines.keep_lines(none, lines.repeated_lines(none)).count() == 0
