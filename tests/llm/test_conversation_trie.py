"""The conversation trie against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from ringlist.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, name string"


def plain_trie(rows, shared):
    """Every node by brute force: all prefixes of all conversations as tuples."""
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    full = dict(own)
    if shared:
        for c, turns in own.items():
            h = zlib.crc32(str(c).encode()) % 4
            full[c] = own.get(c - c % 20, [])[:h] + turns[h:]
    members = defaultdict(list)
    for c, turns in sorted(full.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    saved = {p: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p, m in members.items()}
    parents = {p[:-1] for p in members if p}
    children, leaves, below = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in parents
            below[p[:d]] += saved[p]
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], below[p],
             hashlib.sha256(",".join(str(c) for c in m if len(full[c]) == len(p)).encode()).hexdigest()) for p, m in members.items()}


def check(spark, rows, shared):
    got = ct.conversation_trie(spark.createDataFrame(rows, SCHEMA), shared).collect()
    want = plain_trie(rows, shared)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("shared", [False, True])
def test_equals_plain_trie(spark, shared):
    # Made-up turns: short texts from few words, so that many conversations begin alike.
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", " ".join("ab"[(c * 7 + t * c // 3 + k) % 2] for k in range(1 + (c + t) % 2)), "x")
            for c in range(130) for t in range((c * 5) % 11)]
    check(spark, rows, shared)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, 0, "user", "", "x"), (1, 5, "user", "a  b\x0bc", "x"), (2, None, "", "", "x"), (2, 3, "user", "", "x"),
            (None, 1, "user", "lost", "x"), (7, 1, "user", "same", "x"), (7, 1, "user", "same", "x"), (-3, 9, "us", "er", "x"), (21, 9, "user", "", "x")]
    check(spark, rows, False)
    check(spark, [r for r in rows if r[0] is None or r[0] >= 0], True)


def test_long_conversations_spread_over_stretches(spark, monkeypatch):
    monkeypatch.setattr(ct, "STRETCH", 16)
    rows = [(c, t, "user", f"w{t % 5}" if t < 90 or c < 2 else f"own {c} {t}", "x") for c in range(4) for t in range(100 - 7 * c)]
    check(spark, rows, False)


def test_no_conversations(spark):
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA), True).count() == 0


def test_given_conversations(spark, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/conversations.parquet")
    got = {tuple(r) for r in ct.shared_prefixes(spark, mid_dir).collect()}
    assert got == plain_trie([tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()], True)
