"""The prefix tree against one built turn by turn; all chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from shelfwise.llm.conversation_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    rows = set()
    for node, own in members.items():
        ends = ",".join(str(i) for i in sorted(own) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(own), len(node), parent, len(own), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_all_nodes_agree_with_a_tree_built_by_hand(spark):
    rng = random.Random(11)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["ja", "né", "", "ja "]))
    trunk = [say() for _ in range(40)]
    conversations = {}
    for conv_id in range(3, 400, 3):
        kept = rng.choice([0, 0, 1, 1, 2, 7, 8, 9, 16, 17, 40])
        conversations[conv_id] = trunk[:kept] + [say() for _ in range(rng.choice([0, 1, 2, 9, 20]))]
    conversations[90_001] = list(conversations[3])  # an exact copy far away, in another piece of the list of ids
    conversations[5] = []
    rows = []
    for conv_id, turns in conversations.items():
        # Turn numbers with gaps, over several spans; the first one may be missing.
        numbers = sorted(rng.sample(range(5000), len(turns)))
        rows += [(conv_id, None if not i and rng.random() < 0.3 else number, role, text or rng.choice([None, ""]), "clash")
                 for i, (number, (role, text)) in enumerate(zip(numbers, turns))]
    rows.append((None, 1, "user", "belongs to no conversation", None))
    rng.shuffle(rows)
    members = spark.createDataFrame([(i,) for i in conversations] + [(None,), (5,)], "conv_id long")
    got = [tuple(row) for row in prefix_tree(spark.createDataFrame(rows, TURNS), members).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(conversations)


def test_repeated_rows_count_as_turns_and_order_does_not_matter(spark):
    rows = [(1, 0, "user", "a", None), (1, 0, "user", "a", None), (2, 0, "user", "a", None), (2, 1, None, "b" * 300_000, None)]
    expected = _expected({1: [("user", "a")] * 2, 2: [("user", "a"), ("", "b" * 300_000)]})
    for order in (rows, rows[::-1]):
        assert {tuple(row) for row in prefix_tree(spark.createDataFrame(order, TURNS)).collect()} == expected


def test_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
