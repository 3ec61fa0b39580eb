"""Best-fit packing: ids, pieces and sequences, and the bound on their number."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ringlist.llm import best_fit


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], best_fit.TOKENIZER)


def test_ids_are_those_of_whole_texts(path):
    tokenizer = Tokenizer.from_file(path)
    texts = ["", None, "It's A  test here and\x1cthere, don't!", "café ́x <|endoftext|>end <|startoftext|>", "12 345\x0b\x0c\r\n67",
             "\n" * 5000, " ", "İstanbul ΣΣ ﬁ", "x" * 3000, "ab\u0085cd 　 ​"]
    ids, begins = best_fit.word_ids(tokenizer, pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[begins[i] : begins[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def fewest(lengths, room):
    """The least number of bins, by trying all ways."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in {free: b for b, free in enumerate(bins)}.values():
            if bins[b] >= lengths[i]:
                place(i + 1, [*bins[:b], bins[b] - lengths[i], *bins[b + 1 :]])
        place(i + 1, [*bins, room - lengths[i]])

    place(0, [])
    return best


def test_bound_and_packing_enclose_the_optimum():
    random = np.random.default_rng(5)
    tight = 0
    for _ in range(150):
        room = int(random.integers(4, 30))
        lengths = np.sort(random.integers(1, room + 1, random.integers(0, 9)))[::-1]
        bins, offsets = best_fit.best_fit_decreasing(lengths, room)
        best = fewest(lengths.tolist(), room)
        assert best_fit.lower_bound(lengths, room) <= best <= len(set(bins.tolist()))
        tight += best_fit.lower_bound(lengths, room) == best
        for b in set(bins.tolist()):
            inside = sorted(zip(offsets[bins == b], lengths[bins == b]))
            assert [o for o, _ in inside] == [0, *itertools.accumulate(int(n) for _, n in inside)][:-1]
            assert sum(n for _, n in inside) <= room
    assert tight > 120


def check(rows, texts, tokenizer, length):
    """Every id lies in exactly one place, sequences have no gaps, and only long documents are cut."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in pieces] == [
            (n, at, min(length, len(ids) - at)) for n, at in enumerate(range(0, len(ids), length))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) for r in pieces)
    for inside in by_sequence.values():
        inside.sort(key=lambda r: r.offset)
        assert [r.offset for r in inside] == [0, *itertools.accumulate(r.length for r in inside)][:-1]
        assert sum(r.length for r in inside) <= length
    return len(by_sequence)


def test_exchange_between_groups(spark, path):
    random = np.random.default_rng(3)
    texts = {i: " ".join(["word"] * int(random.choice([3, 7, 11, 12, 13, 21, 22, 40, 95]))) for i in range(1200)} | {-1: None, -2: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, sequence_id string")
    tokenizer = Tokenizer.from_file(path)
    used = check(best_fit.fewest_sequences(docs, path, 32, 1 << 10).collect(), texts, tokenizer, 32)
    lengths = [n for t in texts.values() for n in [len(tokenizer.encode(t or "").ids) + 1]]
    rests = np.array([n % 32 for n in lengths if n % 32])
    bound = best_fit.lower_bound(rests, 32) + sum(n // 32 for n in lengths)
    assert bound <= used <= bound * 1.01 + 1


def test_repeated_rows_and_no_rows(spark, path):
    schema = "doc_id long, text string"
    rows = best_fit.fewest_sequences(spark.createDataFrame([(1, "a b")] * 3 + [(None, "c")], schema), path).collect()
    assert sorted((r.doc_id or 0, r.length, r.offset) for r in rows)[0][:2] == (0, 2) and len({(r.sequence_id, r.offset) for r in rows}) == 4
    assert best_fit.fewest_sequences(spark.createDataFrame([], schema), path).count() == 0


def test_given_documents(spark, mid_dir, path):
    texts = dict(spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = best_fit.packed_documents(spark, mid_dir).collect()
    used = check(rows, texts, Tokenizer.from_file(path), best_fit.SEQUENCE)
    assert used <= -(-sum(r.length for r in rows) // best_fit.SEQUENCE) * 1.01 + 1
