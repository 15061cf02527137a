"""Conversation repair and the trie of beginnings against plain Python.  All turns are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm.balanced_trie import closing_places
from tallyfold.llm.conversation_repair import AT_END, costs_before, repair_conversations, trace
from tallyfold.llm.conversations import digests, numbered_turns
from tallyfold.llm.prefix_trie import prefix_trie, turn_names

SCHEMA = "conv_id long, turn long, role string, text string, position int, audit string"
ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up conversations: faults of every kind, long runs of one role, nulls, ties, copies and a very long one."""
    rng = np.random.default_rng(8)
    rows = []
    for c in range(60):
        for turn in range(rng.integers(1, 9)):
            role = str(rng.choice(["user", "assistant", "system", "tool"], p=[0.45, 0.4, 0.1, 0.05]))
            text = f"{'ab'[c % 2]}{turn % 3}" + str(rng.choice([".", "!", "", " \n"], p=[0.6, 0.2, 0.1, 0.1]))
            rows += [(c, turn, role, text)] * rng.choice([1, 2], p=[0.9, 0.1])
    rows += [(60, t, "system", f"notice {t}.") for t in range(40)]
    rows += [(61, t, ("user", "assistant")[t % 2], f"line {t % 70}.") for t in range(300)]
    rows += [(62, t, "user", f"cut {t}") for t in range(30)]
    rows += [(63, None, None, None), (63, None, "user", "x."), (63, 4, "user", None), (64, 1, "", "  "), (None, 1, "user", "no conversation.")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)


def in_order(chats):
    found = defaultdict(list)
    for r in chats.filter("conv_id IS NOT NULL").collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: sorted(rows) for c, rows in found.items()}


def cheapest(turns):
    """Cost, initials and turns of the cheapest repair of (role, text, fault), trying every edit at every turn."""
    def with_inserts(best):
        for _ in range(3):
            for state, roles in ALLOWED.items():
                if roles[-1] in best:
                    cost, edits, made = best[roles[-1]]
                    candidate = (cost + 3, "I" + edits, [(NAMES[roles[-1]], "")] + made)
                    best[state] = min(best.get(state, candidate), candidate)
        return best

    best = with_inserts({"": (0, "", []), "a": (0, "", [])})
    for role, text, fault in reversed(turns):
        before = {}
        for state, roles in ALLOWED.items():
            options = [(best[state][0] + 4, "D" + best[state][1], best[state][2])]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                for edit, name, price in [("K", role, 0)] * (role[:1] in [*roles]) + [("R", NAMES[roles[-1]], 3)]:
                    cost, edits, made = best[name[0]]
                    options.append((cost + price + extra, edit + edits, [(name, text)] + made))
            before[state] = min(options, key=lambda o: o[:2])
        best = with_inserts(before)
    return best[""]


def repaired_in_python(rows):
    seen, turns = set(), []
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        turns.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None))
        seen.add((role, text))
    numbers = {n for known, n, _, _ in rows if known}
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    roles = [t[0][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, audit, made = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, audit), made


@pytest.mark.parametrize("chunk", [65_536, 4])
def test_repairs_are_the_cheapest_ones(spark, chats, chunk):
    audits, turns = repair_conversations(chats, chunk)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    made = defaultdict(list)
    for r in turns.collect():
        made[r.conv_id].append((r.role, r.text))
    expected = {c: repaired_in_python(rows) for c, rows in in_order(chats).items()}
    assert got == {c: summary for c, (summary, _) in expected.items()}
    assert made == {c: turns for c, (_, turns) in expected.items() if turns}


def test_chunks_run_again_only_until_costs_differ_by_a_constant():
    letters = "uauAa1usau-a" * 20
    known = costs_before(letters, AT_END)
    for after in [(0, 0, 0, 0), (5, 1, 0, 3)]:
        assert costs_before(letters, after, AT_END, known) == costs_before(letters, after)
    assert costs_before("x" * 9, AT_END, AT_END, known) == known
    assert trace("", AT_END, [0, 2, 1], True) == [("", 0, 0), ("I", 3, 2), ("II", 6, 1)]


def trie_in_python(sequences):
    members, children = defaultdict(list), defaultdict(int)
    for c in sorted(sequences):
        for depth in range(len(sequences[c]) + 1):
            members[tuple(sequences[c][:depth])].append(c)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = totals.get(node, (0, 0))
        leaves = leaves if children[node] else 1
        if node:
            saved += (len(members[node]) - 1) * len(node[-1][1].encode())
            above = totals.get(node[:-1], (0, 0))
            totals[node[:-1]] = (above[0] + leaves, above[1] + saved)
            children[node[:-1]] += 1
        totals[node] = (leaves, saved)
    ends = lambda node: ",".join(str(c) for c in members[node] if len(sequences[c]) == len(node))
    return sorted((len(n), ids[0], members[n[:-1]][0] if n else -1, len(ids), children[n], *totals[n], hashlib.sha256(ends(n).encode()).hexdigest())
                  for n, ids in members.items())


@pytest.mark.parametrize("piece", [256, 3])
def test_trie_nodes_equal_those_of_plain_python(spark, piece):
    rng = np.random.default_rng(9)
    sequences = {c: [(("user", "assistant")[i % 2], "é" * int(k)) for i, k in enumerate(rng.integers(0, 3, rng.integers(0, 9)))] for c in range(300)}
    sequences[300] = [("user", f"{i}") for i in range(50)]
    sequences[301] = sequences[300] + [("user", "more")]
    sequences[302] = sequences[300]
    rows = [(c, i, role, text, 1, "x") for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*sequences, 3, None]], "conv_id long")
    trie = prefix_trie(turn_names(spark.createDataFrame(rows, SCHEMA).repartition(5)), ids, piece)
    got = trie.select("depth", "conv_id", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    assert sorted(map(tuple, got.collect())) == trie_in_python(sequences)


def test_closing_places_match_a_stack():
    rng = np.random.default_rng(10)
    for size in (1, 5, 64, 700):
        opens, depth = [], 0
        for _ in range(size):
            closes = rng.integers(0, min(depth, 90) + 1) if rng.random() < 0.5 else 0
            opens += [0] * closes + [1]
            depth += 1 - closes
        opens += [0] * depth
        stack, expected = [], {}
        for place, is_open in enumerate(opens):
            if is_open:
                stack.append(place)
            else:
                expected[stack.pop()] = place
        assert closing_places(np.array(opens)).tolist() == [expected[p] for p in sorted(expected)]


def test_positions_and_digests_cross_tasks(spark, chats):
    numbered = numbered_turns(chats, role=F.col("role"), text=F.col("text"), turn=F.col("turn"))
    expected = {c: [(i, *row) for i, row in enumerate(rows, 1)] for c, rows in in_order(chats).items()}
    got = defaultdict(list)
    for r in numbered.collect():
        got[r.conv_id].append((r.position, r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    assert {c: sorted(rows) for c, rows in got.items()} == expected
    words = spark.createDataFrame([(1, "a"), (1, "b"), (2, "é"), (None, "c")], "key long, word string").coalesce(1)
    found = {r.key: r.sha256 for r in digests(words, ["key"], "word", ", ").collect()}
    assert found == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in [(1, "a, b"), (2, "é"), (None, "c")]}


def test_empty_tables(spark, chats):
    nothing = chats.filter("false")
    audits, turns = repair_conversations(nothing)
    assert audits.count() == 0 and turns.count() == 0
    assert prefix_trie(turn_names(nothing), nothing).count() == 0
    [root] = prefix_trie(turn_names(nothing), chats.filter("conv_id = 64")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (64, 0, 1, 1)
