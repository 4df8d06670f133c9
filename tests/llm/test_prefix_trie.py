"""The trie of conversation openings against a plain one, for any number of shards."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from airshed.llm.prefix_trie import prefix_trie
from tests.llm.brute import sha, tokens


def plain_trie(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for top, convs in members.items():
        under = [n for n in members if n[: len(top)] == top]
        children = [n for n in under if len(n) == len(top) + 1]
        leaves = [n for n in under if not any(m[: len(n)] == n and len(m) > len(n) for m in under)]
        saved = sum((len(members[n]) - 1) * len(tokens(n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(top))
        out.add((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs), len(children), len(leaves), saved, sha(ends)))
    return out


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_trie_equals_its_definition(spark, shards):
    rng = random.Random(7)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["a", "b c", " d\te ", ""]))  # made-up turns
    said = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(120)}
    said |= {i: said[5] + [("user", "copy")] for i in range(200, 260)}  # many copies: more than a shard holds
    said |= {2**60 + 1: [("user", "long")] * 300, 2**60 + 2: [("user", "long")] * 290}
    rows = [(c, None if at == 0 else at, role or None, text or None) for c, turns in said.items() for at, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([(*r, "x") for r in rows + [(None, 1, "user", "no key")]], "conv_id bigint, turn int, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id bigint")
    found = prefix_trie(df, ids, shards=shards)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain_trie(said) and len(rows) == len(set(rows))


def test_no_conversations_and_one(spark):
    df = spark.createDataFrame([(3, 1, "user", "x y")], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie(df.where("false")).collect() == []
    assert {tuple(r) for r in prefix_trie(df).collect()} == plain_trie({3: [("user", "x y")]})
