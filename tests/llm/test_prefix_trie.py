"""The trie of conversation beginnings, against one built in plain Python. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import zlib

from visitflow.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, owner string, depth int"


def rebuilt(rows):
    """Conversations with the openings that their groups share."""
    plain = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            plain.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    plain = {c: [t[2:] for t in sorted(turns)] for c, turns in plain.items()}
    shared = {c: zlib.crc32(str(c).encode()) % 6 for c in plain}
    return {c: plain.get(c - c % 100, [])[: shared[c]] + turns[shared[c] :] for c, turns in plain.items()}


def plain_trie(conversations):
    members, below = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    totals, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        own, children = members[node], below.get(node, [])
        leaves = sum(totals[c][0] for c in children) or 1
        saved = sum(totals[c][1] for c in children) + (len(own) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(own), len(node), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, rows):
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA).repartition(3)
    result = [tuple(r) for r in prefix_trie(with_shared_openings(ordered_turns(table))).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_shared_beginnings_long_conversations_and_odd_turns(spark):
    rng = random.Random(4)
    rows = []
    for conv in [*range(0, 260), 1000, 1001, 777_777]:
        for turn in range(rng.choice([1, 2, 3, 6, 9])):
            rows.append((conv, turn * 10, rng.choice(["user", "assistant"]), rng.choice(["hi", "hello é", "why?"])))
    rows += [(100, t, "user", f"long {t // 40}") for t in range(1000, 1070)]  # its group shares its beginning
    rows += [(c, t, "user", f"same {t}") for c in (2000, 2001, 2002, 2003) for t in range(37)]
    rows += [(300, None, "user", "first"), (300, 1, None, None), (300, 2, "", ""), (301, 1, "user", "x"), (301, 1, "user", "x")]
    rows += [(None, 1, "user", "nobody"), (5, None, None, None)]
    assert found(spark, rows) == plain_trie(rebuilt(rows))


def test_a_conversation_can_lose_all_its_turns(spark):
    alone = next(c for c in range(1, 100) if zlib.crc32(str(c).encode()) % 6 > 1)
    rows = [(alone, 0, "user", "gone")]
    assert found(spark, rows) == plain_trie({alone: []}) == plain_trie(rebuilt(rows))


def test_no_conversations_have_no_trie(spark):
    assert found(spark, []) == set()
    assert found(spark, [(None, 1, "user", "x")]) == set()
