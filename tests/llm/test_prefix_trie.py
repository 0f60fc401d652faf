"""The trie of conversation prefixes against one built by listing every prefix."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from landledger.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows as ``prefix_trie`` returns them, for a mapping of ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)

    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, empty=()):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("path", F.lit("clashes")).repartition(4)
    ids = spark.createDataFrame([(c,) for c in empty], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()), key=str)


def test_shared_prefixes(spark):
    rng = random.Random(3)
    says = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("user", "longer text " * 50)]
    conversations = {c: [rng.choice(says) for _ in range(rng.randrange(7))] for c in range(-2, 150)}
    empty = [c for c, turns in conversations.items() if not turns]
    assert found(spark, conversations, empty) == plain_trie(conversations)


def test_many_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    same = [("user", "hello"), ("assistant", "good day")]
    conversations = {c: list(same) for c in range(300)} | {300: same[:1], 301: same + [("user", "bye")]}
    assert found(spark, conversations) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, 5, "", ""), (2, 6, "user", "x"), (None, 1, "user", "lost"),
            (3, 1, "user", "x"), (3, 1, "user", "x")]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes) == [
        (0, 1, 3), (1, 1, 2), (1, 3, 1), (2, 1, 2), (2, 3, 1)]
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversations_that_share_most_turns(spark):
    long = [("user", str(i)) for i in range(60)]
    conversations = {c: long[: 20 + c] + [("user", f"own {c}")] * (c % 3) for c in range(40)}
    assert found(spark, conversations) == plain_trie(conversations)
