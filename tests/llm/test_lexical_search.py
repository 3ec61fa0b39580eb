"""Ranked lexical search against scores computed term by term."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from ringlist.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, items, best=10):
    terms = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in docs]
    number, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    holding = Counter(t for _, c in terms for t in c)
    out = set()
    for item, text in items:
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        scored = []
        for doc, own in terms:
            score = 0
            for t, times in wanted.items():
                if t in own:
                    m = 25 + 75 * own.total() * number // total
                    score += times * math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:best], 1)}
    return out


def found(spark, docs, items):
    rows = ls.best_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
                             spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, rank string")).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("small_tiles", [False, True])
def test_equals_plain_scores(spark, monkeypatch, small_tiles):
    if small_tiles:  # many tiles of items, terms and documents, several digits a weight, long texts cut, several blocks of items
        for name, value in (("DOCUMENTS", 16), ("ITEMS", 3), ("TERMS", 5), ("DIGIT", 1 << 9), ("RUN_BYTES", 50), ("BLOCK_BYTES", 300)):
            monkeypatch.setattr(ls, name, value)
    random = np.random.default_rng(1)
    words = ["Alpha", "beta", "GAMMA", "déjà", "ไทย", "x1", "42", "É", "omega", "the", "of"]
    docs = [(i, " ,\t".join(random.choice(words, random.integers(0, 30)))) for i in range(300)]
    docs += [(1000 - i, "Beta beta;the") for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "alpha omega"), (5, "alpha omega"), (2003, "the" * 200)]
    items = [(i, " ".join(random.choice(words, random.integers(1, 12)))) for i in range(12)]
    items += [(50, None), (51, "--"), (52, "unheard"), (53, "beta " * 40), (54, "the" * 200)]
    assert found(spark, docs, items) == plain(docs, items)


def test_tables_without_terms(spark):
    assert found(spark, [], [(1, "a")]) == set()
    assert found(spark, [(1, "a")], []) == set()
    assert found(spark, [(1, None)], [(1, "a")]) == set()


def test_given_items(spark, mid_dir):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{mid_dir}/{t}.parquet").select(k, "text").collect()]
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in ls.benchmark_matches(spark, mid_dir).collect()} == plain(docs, items)
