"""Conversation beginnings against a plain trie over small made-up turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import prefixes


def expected_nodes(conversations):
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].encode().split()) if node else 0)
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    # Made-up turns: many conversations start alike, some are equal, some are long.
    turn = lambda: (rng.choice(["user", "assistant", ""]), " ".join(rng.choices(["a", "b"], k=rng.randint(0, 2))))
    out = {i - 20: tuple(turn() for _ in range(rng.randint(0, 5))) for i in range(300)}
    out |= {i: (("user", "hot start"), ("assistant", "b c\td")) for i in range(300, 500)}
    long_ = tuple(turn() for _ in range(90))
    return out | {600: long_, 601: long_[:70], 602: long_[:64] + (("user", "x"),), 603: long_, 604: long_[:32]}


@pytest.mark.parametrize("ranges", [1, 4, 60])
def test_nodes(spark, conversations, ranges, monkeypatch):
    rows = [(c, None if t == 0 else t, None if role == "" else role, text or None, "k", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "k", 1)], "conv_id bigint, turn int, role string, text string, key string, words int").repartition(5)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    total = sum(len(t) + 1 for t in conversations.values())
    found = prefixes.prefix_trie(turns, members, range_turns=total // ranges)
    assert Counter(map(tuple, found.collect())) == expected_nodes(conversations)


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefixes.prefix_trie(turns).count() == 0
    alone = prefixes.prefix_trie(turns, spark.createDataFrame([(7,), (3,)], "conv_id bigint")).collect()
    assert Counter(map(tuple, alone)) == expected_nodes({3: (), 7: ()})
