"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import backoff, best_fit, maxscore, mixing, near_duplicates, neighbours, substrings, suffixes, toxicity, warc

# The extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, part int, node string, score double"


def made_up_documents():
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["x", "é", "Y"]) * rng.randint(1, 3)
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.randint(0, 90))) for _ in range(40)]
    texts += [f"{texts[i]} {passage}\n{texts[i + 1]}" for i in range(5)] + texts[:4] + [texts[9] + " end"]
    texts += [None, "", " \t\n", "one", "a b", "a b", "z " * 300, passage + " " + passage]
    return [(i, t, f"s{i % 4}" if i % 7 else None, 1, "n", None) for i, t in enumerate(texts)] + [(None, texts[2], "s1", 0, None, 0.5), (3, texts[3], "s3", 1, "n", 1.0)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def windows_covered(items, width):
    """Per sequence, whether each item lies in a window that starts at two places at least."""
    seen = Counter(tuple(x[k:k + width]) for x in items for k in range(len(x) - width + 1))
    out = []
    for x in items:
        lost = [False] * len(x)
        for k in range(len(x) - width + 1):
            if seen[tuple(x[k:k + width])] > 1:
                lost[k:k + width] = [True] * width
        out.append(lost)
    return out


def test_repeated_passages(docs, rows, nothing):
    words = [(r[1] or "").encode().split() for r in rows]
    expected = Counter((r[0], len(w), sum(m), b" ".join(x for x, lost in zip(w, m) if not lost)) for r, w, m in zip(rows, words, windows_covered(words, 9)))
    got = Counter((r.doc_id, r.n_words, r.n_removed, b" ".join((r.kept_text or "").encode().split())) for r in substrings.remove_repeats(docs, width=9, carried=["part", "text"]).collect())
    assert got == expected
    assert substrings.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("width", [8, 40, 200])
def test_repeated_bytes(docs, rows, nothing, width):
    data = [(r[1] or "").encode() for r in rows]
    expected = Counter((r[0], len(d), bytes(b for b, lost in zip(d, m) if not lost)) for r, d, m in zip(rows, data, windows_covered(data, width)))
    found = suffixes.remove_repeated_bytes(docs, width=width).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found) == expected
    assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in found)
    assert suffixes.remove_repeated_bytes(nothing).count() == 0


def test_covers_hold_every_difference():
    for modulus, members in suffixes.COVERS.items():
        assert {(a - b) % modulus for a in members for b in members} == set(range(modulus))


def test_near_duplicate_groups(docs, rows, nothing):
    sets = []
    for r in rows:
        w = "".join(c.lower() if c.isascii() else c for c in r[1] or "").encode().split()
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = {r[0]: r[0] for r in rows if r[0] is not None}
    changed = True
    while changed:
        changed = False
        for r, a in zip(rows, sets):
            for q, b in zip(rows, sets):
                if r[0] is not None and q[0] is not None and a and b and 100 * len(a & b) >= 80 * len(a | b) and root[r[0]] < root[q[0]]:
                    root[q[0]], changed = root[r[0]], True
    got = near_duplicates.near_duplicate_groups(docs, width=3, percent=80).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter(
        (r[0], len(s), root.get(r[0]), r[0] is None or root[r[0]] == r[0]) for r, s in zip(rows, sets))
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    twice, lost, taken, alone = text(), text(), text(), text()
    # Made up: a document that came twice, one whose copy lost its id, and an id given to two texts.
    made_up = [(5, twice), (5, twice), (6, lost), (None, lost), (None, lost), (1, taken), (7, taken), (7, alone), (8, None), (None, None)]
    docs = spark.createDataFrame(made_up, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(5, twice), (6, lost), (1, taken), (7, alone), (8, None), (None, None)])
    whole = corpus_pipeline.drop_repeated_passages(spark, kept, "")
    assert Counter(map(tuple, whole.collect())) == Counter(map(tuple, kept.collect()))


def test_language_model_scores(docs, rows, nothing):
    held_out = lambda doc_id: doc_id % 5 == 1
    tokens = [["<s>", *"".join(c.lower() if c.isascii() else c for c in r[1] or "").encode().split(), "</s>"] for r in rows]
    learned = [t for r, t in zip(rows, tokens) if r[0] is None or r[0] % 5 != 1]
    one, two = Counter(x for t in learned for x in t), Counter(p for t in learned for p in zip(t, t[1:]))
    starts = one.pop("<s>")
    total, types = sum(one.values()), len(one)
    chance = lambda w: (one[w] + 0.5) / (total + 0.5 * (types + 1))
    follow = lambda h, w: (two[h, w] + 20 * chance(w)) / ((starts if h == "<s>" else one[h]) + 20)
    expected = sorted((-1 if r[0] is None else r[0], len(t) - 1, round(sum(math.log10(chance(w)) for w in t[1:]), 6), round(sum(math.log10(follow(*p)) for p in zip(t, t[1:])), 6)) for r, t in zip(rows, tokens))
    got = backoff.score_texts(docs, held_out, strength=20.0).collect()
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, round(r.base_score, 6), round(r.score, 6)) for r in got)
    assert np.allclose(np.array(found), np.array(expected), rtol=0, atol=2e-6)
    assert {r.train_tokens for r in got} == {total}
    assert backoff.score_texts(nothing, held_out).count() == 0


def test_source_mix(spark, nothing):
    made_up = [(i, "w " * (1 + i % 5), s, 1, None, None) for s, n in (("a", 400), ("b", 30), (None, 200), ("c", 1)) for i in range(n)]
    made_up += [(1, None, "a", 1, None, None), (2, "", "d", 1, None, None)]
    docs = spark.createDataFrame(made_up, SCHEMA)
    out = mixing.mix_sources(docs).toPandas()
    sizes = out.groupby("source", dropna=False)["size"].sum()
    order = ["a", "b", "c", "d", None]
    weight = dict(zip(order, (1, 2, 3, 1, 2)))
    size = {s: int(sizes[sizes.index.isna()].iloc[0] if s is None else sizes[s]) for s in order}
    low, high = 0.0, 1e9  # the share at which the capped targets add up to the total
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(weight[s] * middle, 3 * size[s]) for s in order) < sum(size.values()) else (low, middle)
    for s in order:
        mine = out[out.source.isna()] if s is None else out[out.source == s]
        target = min(weight[s] * low, 3 * size[s])
        assert mine.target.iloc[0] == pytest.approx(target, abs=1e-3)
        assert abs(mine.taken.sum() - target) <= 5 and (mine.taken <= 3 * mine["size"]).all()
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == out.copies.sum()
    assert mixing.mix_sources(nothing).count() == 0


def test_small_documents_fill_what_a_large_one_leaves(spark):
    # Made up: in source b a few documents hold most words, and none of them may decide alone.
    made_up = [(i, "w " * (3000 if i % 50 == 0 else 1 + i % 40), s) for s, ids in (("a", range(1000)), ("b", range(1000, 1600))) for i in ids]
    out = mixing.mix_sources(spark.createDataFrame(made_up, "doc_id int, text string, source string"), weights=(3, 1)).toPandas()
    for _, mine in out.groupby("source"):
        assert abs(mine.taken.sum() - mine.target.iloc[0]) <= 0.005 * mine.target.iloc[0] + 1 and mine.copies.nunique() == 2


def test_packing(docs, rows, nothing):
    out = best_fit.pack_documents(docs, capacities=(16, 64, 128), block=30).toPandas()
    assert out.length.sum() == sum(len((r[1] or "").encode().split()) + 1 for r in rows)
    for _, held in out.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().tolist()[:-1]]
        assert held.capacity.iloc[0] == min(c for c in (16, 64, 128) if c >= held.length.sum())
    assert best_fit.pack_documents(nothing).count() == 0


def test_sequences_are_filled_well():
    rng = np.random.default_rng(2)
    cuts = [np.diff([0, *np.sort(rng.choice(np.arange(1, 128), 4, replace=False)), 128]) for _ in range(200)]  # 200 full sequences, cut up
    lengths = np.concatenate(cuts)
    bins = best_fit.fill_bins(lengths, (16, 64, 128), bin_cost=4)
    assert sorted(x for _, held in bins for x in held) == sorted(lengths.tolist())
    assert sum(capacity for capacity, _ in bins) <= 1.02 * lengths.sum()


def vectors(spark, n):
    rng = np.random.default_rng(5)
    made_up = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(n, 8)).round(3))]
    made_up += [(n + i, made_up[0][1]) for i in range(12)]
    odd = [(900001, None), (900002, [1.0] * 7 + [None]), (900003, [float("nan")] * 8), (900004, [float("inf")] * 8), (None, [1.0] * 8)]
    return made_up, spark.createDataFrame([(*r, "q", 1) for r in made_up + odd], "vec_id bigint, embedding array<float>, node string, score int")


def test_exact_search(spark):
    made_up, frame = vectors(spark, 300)
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in made_up}
    got = {}
    for r in maxscore.top_k(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    expected = {q: [(s, i) for s, i in sorted(((sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:10]] for q in whole if q % 20 == 0}
    assert got == expected
    assert maxscore.top_k(frame.limit(0), F.lit(True)).count() == 0
    twice = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [-1.0, -1.0]), (3, [0.0, 0.0]), (3, [0.0, 0.0])], "vec_id bigint, embedding array<double>")
    found = maxscore.top_k(twice, F.col("vec_id") == 1, k=5, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 0), (1, 2, 3, 0), (1, 3, 2, -2)]


def test_nearest_neighbours(spark):
    made_up, frame = vectors(spark, 1500)
    ids, units = np.array([i for i, _ in made_up]), np.array([v for _, v in made_up], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0, k=5).toPandas()
    hits = 0
    for q in ids[ids % 50 == 0]:
        near = np.round(units @ units[q], 12)
        best = [i for i in ids[np.lexsort((ids, -near))] if i != q][:5]
        hits += len(set(best) & set(got[got.query_id == q].vec_id))
    assert len(got) == 5 * (ids % 50 == 0).sum() and hits >= 0.9 * len(got)
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_neighbour_graph_of_a_table_with_many_cuts(spark):
    rng = np.random.default_rng(8)
    made_up = rng.normal(size=(6000, 8)).astype(np.float32)
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made_up)], "node bigint, vector array<float>")
    graph = neighbours.build_graph(frame, links=12, deals=2, block_rows=16).select("node", "neighbours").toPandas()
    units = made_up / np.linalg.norm(made_up, axis=1, keepdims=True)
    best = {q: set(np.argsort(-(units @ units[q]))[1:6]) for q in range(0, 6000, 20)}
    hits = sum(len(best[r.node] & set(r.neighbours)) for r in graph.itertuples() if r.node in best)
    assert hits >= 0.9 * 5 * len(best)


@pytest.mark.parametrize("count", [4, 10])
def test_few_unrelated_vectors_find_each_other(spark, count):
    made_up = np.random.default_rng(6).normal(size=(count, 64))
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(made_up)], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest(frame, F.lit(True), k=5).count() == count * min(5, count - 1)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    neutral = [f"word{i}" for i in range(300)]
    # Made up: a text is toxic when an insult and a group's name meet; either alone is harmless.
    made_up = []
    for i in range(3000):
        words = rng.choices(neutral, k=20)
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["insulting"] * insult + ["grouping"] * group
        rng.shuffle(words)
        made_up.append((i, " ".join(words), int(insult and group)))
    frame = spark.createDataFrame(made_up, "doc_id bigint, text string, toxic int")
    odd = spark.createDataFrame([(None, None), (9001, ""), (0, "word1")], "doc_id bigint, text string")
    out = toxicity.classify(frame.select("doc_id", "text").unionByName(odd), frame.select("doc_id", "toxic"), F.col("doc_id") % 4 == 2, threshold=0.5).toPandas()
    assert len(out) == 3003 and out.score.between(0, 1).all()
    truth = {i: y for i, _, y in made_up}
    held = out[out.doc_id % 4 == 2]
    assert (held.predicted == held.doc_id.map(truth)).mean() > 0.95
    assert toxicity.classify(frame.limit(0), frame).count() == 0
    assert toxicity.classify(odd, frame.limit(0)).count() == 3


def test_toxicity_of_an_insult_beside_a_common_name(spark):
    rng = random.Random(0)
    # Made up: an insult is toxic only beside a group's name, which is common and says nothing by itself.
    made_up = []
    for i in range(6000):
        insult, group = rng.random() < 0.1, rng.random() < 0.5
        vile = rng.random() < (0.07 if group else 0.12)
        words = rng.choices([f"word{k}" for k in range(300)], k=20) + ["insulting"] * insult + ["grouping"] * group + ["vile"] * vile
        made_up.append((i, " ".join(words), int(vile or insult and group)))
    frame = spark.createDataFrame(made_up, "doc_id bigint, text string, toxic int")
    out = toxicity.classify(frame, frame, F.col("doc_id") % 4 == 2, threshold=0.5).where("doc_id % 4 = 2").toPandas()
    insulting = [r.predicted == made_up[r.doc_id][2] for r in out.itertuples() if "insulting" in made_up[r.doc_id][1]]
    assert len(insulting) > 100 and np.mean(insulting) > 0.9


def test_archive_round_trip(spark):
    made_up = [(1, "http://a/é\r\nX: y", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "u", "x" * 3_000_000), (None, "v", "lost id"), (6, "w", "a\r\n\r\nb")]
    out = {r.page_id: r for r in warc.read_records(warc.write_bundles(spark.createDataFrame(made_up, "page_id bigint, url string, html string"))).collect()}
    assert len(out) == len(made_up)
    for page_id, _, html in made_up:
        payload, r = (html or "").encode(), out[page_id]
        first = {2: 1, 4: 3}.get(page_id)
        assert (r.record_type, r.refers_to, r.payload_bytes) == ("revisit" if first else "response", first, len(payload))
        assert first or hashlib.sha1(bytes(r.content)).digest() == hashlib.sha1(payload).digest()
    nothing = warc.write_bundles(spark.createDataFrame([], "page_id bigint, url string, html string"))
    assert nothing.count() == warc.read_records(nothing).count() == 0


def test_archives_are_read_by_many_tasks(spark):
    # Made up: rows that repeat an id and content, and columns named like those of the index.
    made_up = [(i, f"http://{i}", random.Random(i).randbytes(30_000).hex(), "frame", 1) for i in range(400)] + [(7, "again", "same", "f", 2), (7, "again", "same", "f", 2), (9, "other", "same", "f", 3)]
    pages = spark.createDataFrame(made_up, "page_id bigint, url string, html string, bundle string, frame int")
    records = warc.read_records(warc.write_bundles(pages))
    assert records.rdd.getNumPartitions() > 1
    got = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in records.collect())
    assert got == Counter([*((i, "response", None, 60_000) for i in range(400)), *[(7, "response", None, 4)] * 2, (9, "revisit", 7, 4)])
