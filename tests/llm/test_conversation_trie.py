"""The conversation trie against plain dictionaries. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from shardloom.llm import conversation_trie as module
from shardloom.llm.conversation_trie import ZFastTrie, conversation_trie, number_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(paths):
    """Nodes of {conv_id: [(role, text), ...]} as rows like those of conversation_trie."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
            if d:
                children[tuple(path[: d - 1])].add(tuple(path[:d]))
        ends[tuple(path)].append(c)

    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below[child] for child in children[node]]
        below[node] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        above = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), above, len(members[node]), len(parts), *below[node], digest))
    return sorted(rows, key=str)


def ordered(rows):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    found = []
    for c in range(300):
        path = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None])) for _ in range(rng.randint(1, 7))]
        if c % 3 == 0:
            path = [("user", "hot")] * 5 + path[: c % 4]
        found += [(c, rng.choice([i, i, None]) if c % 5 == 1 else i, *turn, "x") for i, turn in enumerate(path)]
    found += [(777, i, "user", str(i // 40), "x") for i in range(90)] + [(778, i, "user", str(i // 40), "x") for i in range(85)]
    return found + [found[5], (None, 1, "user", "nobody's", "x"), (5000, None, None, None, None)]


@pytest.mark.parametrize("part_turns", [4096, 3])
def test_trie_equals_a_plain_one(spark, rows, part_turns, monkeypatch):
    monkeypatch.setattr(module, "PART_TURNS", part_turns)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    found = conversation_trie(turns, spark.createDataFrame([(3,), (9000,), (None,)], "conv_id bigint"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(ordered(rows) | {9000: []})


def test_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(none).collect() == []
    alone = conversation_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in alone] == plain_trie({3: [], 4: []})


def test_places_follow_the_order_of_turns(spark, rows):
    found = defaultdict(dict)
    for r in number_turns(spark.createDataFrame(rows, TURNS).repartition(7)).collect():
        found[r["conv_id"]][r["place"]] = (r["role"], r["text"])
    assert {c: [t[1] for t in sorted(turns.items())] for c, turns in found.items()} == ordered(rows)


def test_edges_end_where_paths_end_or_part():
    rng = random.Random(1)
    for _ in range(300):
        paths = [[rng.choice("ab")] * rng.randint(0, 9) + rng.choices("ab", k=rng.randint(1, 9)) for _ in range(rng.randint(1, 30))]
        prefixes = ["".join(p[: i + 1]) for p in paths for i in range(len(p))]
        trie, start = ZFastTrie(prefixes), 0
        for path in paths:
            edge = trie.insert(start, len(path))
            start += len(path)
            assert prefixes[trie.starts[edge] + trie.ends[edge] - 1] == "".join(path)
        known = set(prefixes)
        forks = {p for p in known if p + "a" in known and p + "b" in known}
        assert {prefixes[s + e - 1] for s, e in zip(trie.starts, trie.ends)} == forks | {"".join(p) for p in paths}
