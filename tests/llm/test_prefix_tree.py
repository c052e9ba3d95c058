"""The tree of shared beginnings against one built turn by turn. All chats are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from claimflow.llm import prefix_tree
from tests.conftest import spark


def tree(chats: dict[int, list[tuple]]) -> list[tuple]:
    """Every node with its totals, straight from their definitions."""
    members, ends = defaultdict(list), defaultdict(list)
    for chat, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(chat)
        ends[tuple(turns)].append(chat)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other != leaf and other[: len(leaf)] == leaf for other in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children), len(leaves), saved, digest))
    return sorted(rows, key=lambda row: row[:2])


def found(chats) -> list[tuple]:
    return sorted(map(tuple, prefix_tree.tree_report(chats).collect()), key=lambda row: row[:2])


def test_nodes_of_mixed_chats(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "CONTAINER", 3)
    rng = random.Random(8)
    said = [("user", "hi"), ("user", "hello"), ("assistant", "hi"), ("assistant", ""), ("", "é漢"), ("", "")]
    chats = {chat: [rng.choice(said) for _ in range(rng.randint(1, 6))] for chat in range(-5, 90)}
    chats |= {chat: [("user", "again"), ("assistant", "same")] * 8 for chat in range(100, 160)}  # many copies of one chat
    rows = [(chat, turn or None, role or None, text or None, "x") for chat, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    assert found(prefix_tree.chat_paths(prefix_tree.turn_steps(turns))) == tree(chats)


def test_chats_without_turns(spark):
    chats = spark.createDataFrame([(3, "", []), (12, "", []), (5, "", [])], "conv_id long, path string, chars array<long>")
    assert found(chats) == tree({3: [], 12: [], 5: []})
    assert found(chats.limit(0)) == []


def test_one_very_long_chat(spark):
    rows = [(chat, turn, "user", f"turn {turn}") for chat, size in ((1, 3000), (2, 1500)) for turn in range(size)]
    chats = prefix_tree.chat_paths(prefix_tree.turn_steps(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    rows = found(chats)
    saved = sum(len(f"turn {turn}") for turn in range(1500))
    assert len(rows) == 3001 and rows[0][3:7] == (2, 1, 1, saved) and rows[1500][3:7] == (2, 1, 1, len("turn 1499")) and rows[3000][3:7] == (1, 0, 1, 0)
