import hashlib
import random
import re

from strata.llm import prefix_trie


def expected(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """The tree from every conversation's list of turns."""
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", other[-1][1])) for other in below if other)
        leaves = sum(all(len(conversations[c]) == len(other) for c in members[other]) for other in below)
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(node))
        above = members[node[:-1]][0] if node else None
        children = sum(len(other) == len(node) + 1 for other in below)
        out.append((inside[0], len(node), above, len(inside), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def rows_of(conversations: dict[int, list[tuple]]) -> list[tuple]:
    rows = [(c, place, *turn, "node", "parent", 5) for c, turns in conversations.items() for place, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return rows


def found(spark, conversations: dict[int, list[tuple]]) -> list[tuple]:
    turns = spark.createDataFrame(rows_of(conversations), "conv_id bigint, turn bigint, role string, text string, node string, parent string, words int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    return sorted(map(tuple, prefix_trie.prefix_tree(turns, ids).collect()), key=str)


def made_up(n: int) -> dict[int, list[tuple]]:
    """Conversations of few different turns, so that many begin alike; some are copies, some have no turns."""
    rng = random.Random(n)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a b c", "one", " ", "é à\x85b  c"]))
    out = {c - 5: [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(n)}
    out |= {1000 + c: [("user", "a b"), ("assistant", "c d e")] for c in range(n // 2)}
    return out


def test_tree_equals_comparison_of_whole_beginnings(spark):
    conversations = made_up(150)
    assert found(spark, conversations) == expected(conversations)


def test_nodes_are_put_together_from_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 3)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 7)
    conversations = made_up(60) | {2000: [("user", "x")] * 300, 2001: [("user", "x")] * 299}
    assert found(spark, conversations) == expected(conversations)


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 5, "", ""), (2, 6, "user", "a"), (2, 7, "user", "b"), (None, 1, "user", "a")]
    assert sorted(r["n_convs"] for r in prefix_trie.prefix_tree(spark.createDataFrame(rows, schema)).collect()) == [2, 2, 2, 2]
    assert prefix_trie.prefix_tree(spark.createDataFrame([], schema)).collect() == []
    alone = prefix_trie.prefix_tree(spark.createDataFrame([], schema), spark.createDataFrame([(3,), (None,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in alone] == [(3, 0, None, 1, 0, 1, 0)]
