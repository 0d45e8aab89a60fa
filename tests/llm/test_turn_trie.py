"""The turn trie against one built from all prefixes in plain Python. The conversations are made up for the tests."""

import hashlib

import pytest

from tundra.llm import turn_trie


def plain_trie(conversations):
    members, below = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for prefix in members:
        if prefix:
            below.setdefault(prefix[:-1], []).append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        children = below.get(prefix, [])
        leaves[prefix] = sum(leaves[c] for c in children) or 1
        saved[prefix] = sum(saved[c] for c in children) + (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members[prefix]) if conversations[c] == prefix)
        above = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[prefix]), len(prefix), above, len(members[prefix]), len(children), leaves[prefix], saved[prefix], digest))
    return sorted(rows, key=str)


def turns(*texts):
    return tuple(("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts))


SYSTEM = turns(*[f"shared turn {i}" for i in range(30)])
CASES = {
    "copies, no turns and empty texts": {5: (), 9: (), 12: turns("hi"), 3: turns("hi"), 100: turns("hi", ""), 7: turns("", "x"), 8: turns("ünï", "x" * 5000)},
    "long shared beginning": {i: SYSTEM + turns(f"question {i % 9}", f"answer {i % 4}") for i in range(60)} | {99: SYSTEM, 98: SYSTEM[:12]},
    "role and text do not run together": {1: (("user", "a"),), 2: (("usera", ""),), 3: (("", "usera"),)},
    "only copies": {i: turns("same", "again") for i in range(40)},
}


@pytest.mark.parametrize("most_turns", [1, 20, 20_000])
@pytest.mark.parametrize("name", CASES)
def test_trie_equals_all_prefixes(spark, name, most_turns):
    rows = [(c, [{"role": r, "text": t} for r, t in v]) for c, v in CASES[name].items()]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
    sequences = turn_trie.turn_sequences(table)
    nodes = turn_trie.turn_trie(sequences, most_turns).drop("sequence").collect()
    assert sorted((tuple(r) for r in nodes), key=str) == sorted((r[:-1] for r in plain_trie(CASES[name])), key=str)


def test_digests_of_conversations_that_end_at_a_node(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for conversations in CASES.values():
            rows = [(c, [{"role": r, "text": t} for r, t in v]) for c, v in conversations.items()]
            table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role: string, text: string>>")
            assert sorted((tuple(r) for r in turn_trie.trie_digests(table).collect()), key=str) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_are_ordered_with_nulls_first_and_repeats_kept(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = turn_trie.gather_turns(table).collect()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [("", ""), ("user", "a"), ("user", "b"), ("user", "b"), ("user", "c")]


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")
    assert turn_trie.trie_digests(table).count() == 0
