"""Importance resampling against a plain computation on small made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import importance

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall((text or "").encode().lower())  # of bytes, so only A-Z change
    return len(words), [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_any_length():
    rng = np.random.default_rng(1)
    values = [rng.integers(0, 256, n, np.uint8).tobytes() for n in (0, 1, 1, 5, 5, 5, 17, 300, 0)]
    assert importance.crc_values(pa.array(values, pa.large_binary())).tolist() == [zlib.crc32(v) for v in values]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"Wört{rng.integers(40) + (i % 3) * 10}," for _ in range(rng.integers(0, 60))) for i in range(300)]
    texts += [None, "", "...", "one", "a" * 70_000 + " b", texts[0], "x-y_z\nÄ ß9"]
    return [(i, t, 1, 2) for i, t in enumerate(texts)] + [(5, texts[5], 1, 2), (None, texts[7], 1, 2)]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw(spark, rows, longest):
    target = ["Wört1 wört2, WÖRT3" * 5, None, "unseen words", ""]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight int, part int").repartition(5)
    buckets, held = 500, [features(r[1], longest) for r in rows]
    bucket = lambda f: zlib.crc32(f) % buckets
    s = Counter(bucket(f) for _, fs in held for f in fs)
    t = Counter(bucket(f) for x in target for f in features(x, longest)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    expected = []
    for (doc_id, *_), (words, fs) in zip(rows, held):
        weight = sum(gain(bucket(f)) for f in fs)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, words, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    ranked = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = ranked[: 15 * len(ranked) // 100]
    got = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=15, longest=longest, buckets=buckets, seed=7).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert importance.resample(none, none).count() == 0
