"""Tries of conversations against brute force over small made-up chats."""

import hashlib
import random
from collections import Counter, defaultdict

from rentscope.llm import prefix_trie
from rentscope.llm.prefix_trie import ROOT, ZFastTrie

TURNS = "conv_id bigint, turns array<struct<role string, text string>>"


def expected(held):
    members, below, out = defaultdict(list), defaultdict(list), []
    for number, turns in held.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        sums[path] = (sum(sums[p][0] for p in below[path]) or 1, saved + sum(sums[p][1] for p in below[path]))
    for path, some in members.items():
        ends = ",".join(str(c) for c in sorted(some) if len(held[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(some), len(path), parent, len(some), len(below[path]), *sums[path], digest))
    return Counter(out)


def chats(count, seed, most=9):
    draw = random.Random(seed)
    # Few different turns, so that beginnings repeat; a third of all chats are the same one.
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["a", "bb", "", "čtyři", "x" * 50]))
    same = [turn() for _ in range(5)]
    return {i: same if i % 3 == 0 else [turn() for _ in range(draw.randrange(most))] for i in range(count)}


def test_nodes_equal_brute_force(spark):
    held = chats(400, 1)
    held[500], held[501] = [], [("user", str(i)) for i in range(300)]
    held[502] = held[501][:170] + [("user", "other")]
    rows = spark.createDataFrame(list(held.items()), TURNS).repartition(5)
    assert Counter(map(tuple, prefix_trie.nodes(rows).collect())) == expected(held)


def test_null_turns_and_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(4, None), (None, [("user", "lost")])], TURNS)
    assert Counter(map(tuple, prefix_trie.nodes(rows).collect())) == expected({4: []})
    assert prefix_trie.nodes(rows.limit(0)).count() == 0


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, turns string")
    found = prefix_trie.conversations(turns).first().turns
    assert [tuple(t) for t in found] == [("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")]


def test_trie_finds_the_deepest_node_whatever_the_batches():
    draw = random.Random(2)
    paths = []
    for _ in range(500):
        path = [ROOT]
        for _ in range(draw.randrange(12)):
            path.append(path[-1] + draw.choice([b"a", b"b"]))
        paths.append(path)
    trie = ZFastTrie()
    for at in range(0, 500, 37):
        trie.insert(list(enumerate(paths))[at : at + 37])
    assert sum(len(n.ends) for n in trie.handles.values()) == 500
    whole = {n.path[n.depth] for n in trie.handles.values()}
    for path in paths:
        assert trie.locate(path, trie.root).path[len(path) - 1] == path[-1]
        other = [*path, path[-1] + b"c", path[-1] + b"cc"]
        assert trie.locate(other, trie.root).depth == max(d for d in range(len(path)) if path[d] in whole)
