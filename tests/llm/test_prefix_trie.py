"""The trie of conversation prefixes, running sums and list ranking against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from voxtable.llm import list_ranking
from voxtable.llm.prefix_trie import prefix_trie
from voxtable.llm.running_sums import running_sums

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        inside = [below(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(n for n, _ in inside) or 1, saved + sum(s for _, s in inside)

    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *below(n), digest(n)) for n in members}


def test_trie_matches_brute_force(spark):
    # Made-up chat turns: few different ones, so that many prefixes are shared.
    rng = random.Random(2)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "", "good day é"])) for _ in range(rng.randint(1, 5))] for i in range(60)}
    chats |= {i: chats[0] for i in range(60, 90)} | {90: chats[0] + [("user", str(i)) for i in range(300)]}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], SCHEMA)
    without = spark.createDataFrame([(5,), (1000,), (None,)], "conv_id long")
    want = trie_by_hand(chats | {1000: []})
    assert [tuple(r) for r in sorted(prefix_trie(table, without).collect())] == sorted(want, key=lambda r: r[:2])


def test_repeated_turn_numbers_are_turns_of_their_own(spark):
    table = spark.createDataFrame([(1, 1, "user", "a", ""), (1, 1, "user", "a", ""), (2, 1, "user", "a", "")], SCHEMA)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in prefix_trie(table).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("short", [list_ranking.SHORT_LIST, 3])
def test_list_ranking(spark, monkeypatch, short):
    monkeypatch.setattr(list_ranking, "SHORT_LIST", short)
    order = list(range(500))
    random.Random(1).shuffle(order)
    links = [(a, b, 2) for a, b in zip(order, order[1:])] + [(order[-1], None, 0), (900, 901, 5), (901, None, 0)]
    found = {r["id"]: r["to_end"] for r in list_ranking.distances_to_end(spark.createDataFrame(links, "id long, next long, dist long")).collect()}
    assert found == {x: 2 * (499 - i) for i, x in enumerate(order)} | {900: 5, 901: 0}


def test_running_sums_span_tasks_and_groups(spark):
    rng = random.Random(4)
    rows = [(0 if rng.random() < 0.6 else rng.randint(0, 9), i, rng.randint(0, 5)) for i in range(3000)]
    table = spark.createDataFrame(rows, "g long, i long, v long").repartition(7)
    for by in (None, "g"):
        total, want = defaultdict(int), {}
        for g, i, v in sorted(rows, key=lambda r: (r[0] if by else 0, r[1])):
            want[i] = total[g if by else 0]
            total[g if by else 0] += v
        assert {r["i"]: r["v_before"] for r in running_sums(table, ["i"], ["v"], by).collect()} == want
