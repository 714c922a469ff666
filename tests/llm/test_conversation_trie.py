"""The trie of conversations against every beginning counted in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from macroframe.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, position long, role string, text string, turn long"


def every_node(chats):
    """Rows of the trie; ``chats`` holds each conversation's (role, text) turns."""
    members = defaultdict(list)
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(chats[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        yield min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], digest


def table(spark, chats):
    rows = [(conv_id, at, role, text, 0) for conv_id, turns in chats.items() for at, (role, text) in enumerate(turns)]
    return spark.createDataFrame([(c,) for c in chats], "conv_id long"), spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("shard_turns", [1, 7, 40, 1000])
def test_every_node_is_right_however_rows_are_cut(spark, shard_turns):
    r = random.Random(shard_turns)  # invented turns, many of them alike
    chats = {c: [(r.choice(["user", "assistant"]), "né" * r.randint(0, 2)) for _ in range(r.choice([0, 1, 3, 6]))] for c in range(-5, 120)}
    chats |= {c: chats[7] for c in range(200, 260)} | {300: chats[7] * 20, 301: chats[7] * 20 + [("user", "end")]}
    got = conversation_trie(*table(spark, chats), shard_turns=shard_turns)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, every_node(chats)))


def test_nulls_repeats_and_empty_tables(spark):
    conversations = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    rows = [(1, 0, None, "hi", 5), (2, 0, "", "hi", 6), (2, 1, "user", None, 7), (None, 0, "user", "lost", 8)]  # invented turns
    got = {(row.conv_id, row.depth): (row.n_convs, row.saved_tokens) for row in conversation_trie(conversations, spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(1, 0): (3, 2), (1, 1): (2, 2), (2, 2): (1, 0)}
    assert conversation_trie(*(df.limit(0) for df in (conversations, spark.createDataFrame(rows, TURNS)))).count() == 0
