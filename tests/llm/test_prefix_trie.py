"""The trie of conversation prefixes against its definition, on small made-up chat turns."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from zonecast.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path int"


def by_definition(conversations):
    """All nodes, from the turns of each conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple((role or "", text or "") for role, text in conversations[conv])
        ends[turns].append(str(conv))
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    found = []
    for node, inside in members.items():
        below = [m for m in members if m[: len(node)] == node]
        found.append((
            inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children[node]), sum(not children[m] for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), sha256(",".join(ends[node]).encode()).hexdigest(),
        ))
    return sorted(found, key=lambda n: n[:2])


def built(spark, conversations, **options):
    # Made-up turns, shuffled, with two further columns whose names the operator uses itself.
    rows = [(conv, i, role, text, "x", 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options).collect()), key=lambda n: n[:2])


@pytest.mark.parametrize("turns_in_task", [10, 120, 1_000_000])
def test_equals_the_definition_however_it_is_cut(spark, turns_in_task):
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "bot"]), "é" * rng.randrange(3)) for _ in range(rng.randrange(6))] for c in range(-20, 120)}
    talks |= {c: talks[7] for c in range(500, 1400, 3)}
    talks |= {c: [("system", "same")] * 5 + [("user", str(c))] for c in range(2000, 2040)}
    assert built(spark, talks, turns_in_task=turns_in_task) == by_definition(talks)


def test_null_and_empty_turns_are_equal(spark):
    talks = {1: [(None, "a"), ("user", None)], 2: [("", "a"), ("user", "")], 3: [("a", "")], 4: [("", "a" * 100_000)], 5: []}
    assert built(spark, talks) == by_definition(talks)


def test_order_of_turns_and_missing_ids(spark):
    rows = [(1, 2, "u", "second", "", 0), (1, None, "u", "first", "", 0), (None, 1, "u", "nobody's", "", 0), (2, 5, "u", "first", "", 0)]
    got = {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation(spark):
    talks = {1: [("user", str(i % 7)) for i in range(300)], 2: [("user", str(i % 7)) for i in range(299)] + [("user", "end")]}
    assert built(spark, talks) == by_definition(talks)
