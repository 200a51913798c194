"""The trie of conversations against a dictionary of all their openings."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from chargeflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, depth int, role string, text string, node_a string"


def plain(conversations: dict[int, list[tuple]]):
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        found.append((
            min(convs)[0], len(path), min(members[path[:-1]])[0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(str(c) for c, ended in sorted(convs) if ended).encode()).hexdigest()))
    return sorted(found, key=str)


def table(spark, conversations):
    rows = [(conv, n, *turn, "x") for conv, turns in conversations.items() for n, turn in enumerate(turns, 1)]
    rows += [(conv, 0, None, None, None) for conv, turns in conversations.items() if not turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def conversations():
    # Made-up turns from a small set, so that openings are shared at every depth.
    pick = random.Random(5)
    turns = [("user", "hi"), ("user", "hé"), ("bot", "hi"), (None, "hi"), ("bot", None), ("user", "long " * 50)]
    made = {n: [pick.choice(turns[:1 + n % 6]) for _ in range(pick.randrange(7))] for n in range(2, 70)}
    return made | {n: turns * 2 for n in range(100, 120)} | {1: [], 500: turns * 8}


@pytest.mark.parametrize("container_size", [1, 30, 100_000])
def test_nodes_equal_a_dictionary_of_openings(spark, conversations, container_size):
    found = prefix_trie(table(spark, conversations), container_size).collect()
    assert sorted(map(tuple, found), key=str) == plain(conversations)


def test_no_conversations_and_one_without_turns(spark):
    assert prefix_trie(table(spark, {})).count() == 0
    assert list(map(tuple, prefix_trie(table(spark, {9: []})).collect())) == plain({9: []})
