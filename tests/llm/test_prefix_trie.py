"""The trie against counts of all openings, over many small partitions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from citaflow.llm.prefix_trie import NO_MEMBERS, gather_turns, prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def trie_rows(spark, conversations):
    rows = [(number, None if turns is None else [("user", text) for text in turns], "x") for number, turns in conversations.items()]
    return prefix_trie(spark.createDataFrame(rows, TURNS).repartition(7)).collect()


def openings(conversations):
    members = defaultdict(list)
    for number, turns in conversations.items():
        turns = tuple(turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    return members


@pytest.fixture
def one_row_partitions(spark):
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "9"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(4))
def test_random_conversations_over_many_partitions(spark, one_row_partitions, seed):
    rng = random.Random(seed)
    conversations = {
        number * 3 - 20: [rng.choice("ab") + " word" for _ in range(rng.choice((0, 1, 2, 5)))] for number in range(40)
    }
    # A third of all conversations are copies of one.
    conversations |= {number: ["a word", "b word", "b word"] for number in range(1000, 1020)}
    members = openings(conversations)
    children = Counter(opening[:-1] for opening in members if opening)
    rows = {(row.conv_id, row.depth): row for row in trie_rows(spark, conversations)}
    assert len(rows) == len(members)
    for opening, found in members.items():
        row = rows[min(found), len(opening)]
        below = [other for other in members if other[: len(opening)] == opening]
        ends = ",".join(str(number) for number in sorted(found) if len(conversations[number]) == len(opening))
        assert row.parent_conv_id == (min(members[opening[:-1]]) if opening else None)
        assert (row.n_convs, row.n_children) == (len(found), children[opening])
        assert row.n_leaves == sum(not children[other] for other in below)
        assert row.saved_tokens == sum(2 * (len(members[other]) - 1) for other in below if other)
        assert row.ends_sha256 == hashlib.sha256(ends.encode()).hexdigest()


def test_conversations_without_turns(spark):
    assert trie_rows(spark, {}) == []
    (root,) = trie_rows(spark, {5: None, 2: []})
    assert tuple(root)[:7] == (2, 0, None, 2, 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"2,5").hexdigest() != NO_MEMBERS


def test_a_very_long_conversation(spark):
    long = ["again"] * 3000
    rows = {(row.conv_id, row.depth): row for row in trie_rows(spark, {1: long, 2: long[:10]})}
    assert len(rows) == 3001
    assert (rows[1, 0].n_leaves, rows[1, 0].saved_tokens, rows[1, 3000].n_convs) == (1, 10, 1)


def test_gathered_turns(spark):
    rows = [(1, 2, "b", "late"), (1, None, None, "first"), (1, 2, "a", None), (1, 2, "a", None), (None, 1, "a", "lost")]
    (row,) = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [tuple(turn) for turn in row.turns] == [("", "first"), ("a", ""), ("a", ""), ("b", "late")]
