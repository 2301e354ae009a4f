"""The prefix tree against a plain one. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from carepath.llm.conversation_trie import WORDS, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree_by_hand(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under) for n in under)
        saved = sum((len(members[n]) - 1) * len(re.findall(WORDS, n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves,
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container", [20_000, 30, 1])
def test_tree_equals_plain_one(spark, container):
    rng = random.Random(3)
    said = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "a  b\tc\n\xa0d"), ("user", "wörter é")]
    talks = {i: [rng.choice(said) for _ in range(rng.randint(0, 5))] for i in range(0, 120, 2)}
    talks |= {i: [said[0]] * 40 + [said[i % 3]] for i in range(201, 230)} | {5000 + i: said[:3] for i in range(1500)}
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, turns in talks.items()
            for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = conversation_trie(turns, everyone, container).select(*COLUMNS).collect()
    want = tree_by_hand(talks)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turns).count() == 0
