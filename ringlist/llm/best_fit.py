"""Packing documents into as few training sequences as possible, whole wherever they fit.

Only a document longer than a sequence is cut. What is left meets in randomised groups, each small
enough for one task, and every group packs its own by best-fit decreasing: the longest first, into
the fullest sequence with room. A lower bound from dual feasible functions then says how few
sequences the group could need at best. A group that reaches its bound is done but for its
emptiest sequence; one that misses it gives up the emptier half of its sequences. What groups gave
up is dealt anew and packed again, as long as that saves sequences."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

SEQUENCE = 2048          # tokens in a sequence
END = 0                  # token after each document
GROUP_TOKENS = 1 << 23   # of a group, on average
ROUNDS = 12              # of exchange, at most
TOKENIZER = "word_bpe_49k.json"
RUN_BYTES = 1 << 24      # of text tokenized at a time; a longer document is a run of its own
WORDS = 1 << 12          # distinct words in the tokenizer's hands at a time
FUNCTIONS = 64           # rounding functions that a bound tries

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and where each text's ids begin, with the end.

    The vocabulary drops white space and no token reaches over it, so each distinct word is
    tokenized once for all its places."""
    words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    coded = words.values.dictionary_encode()
    ids, sizes = array("I"), array("I", [0])
    for first in range(0, len(coded.dictionary), WORDS):
        for word in tokenizer.encode_batch_fast(coded.dictionary.slice(first, WORDS).to_pylist(), add_special_tokens=False):
            ids.extend(word.ids)
            sizes.append(len(word.ids))
    ids, ends = np.frombuffer(ids, np.uint32) if ids else np.zeros(0, np.uint32), np.cumsum(sizes, dtype=np.int64)
    at = coded.indices.to_numpy()
    counts = ends[at + 1] - ends[at]
    before = np.concatenate([[0], np.cumsum(counts)])
    return ids[np.arange(before[-1]) + np.repeat(ends[at] - before[:-1], counts)], before[words.offsets.to_numpy()]


def lower_bound(lengths: np.ndarray, room: int) -> int:
    """A number of bins that no packing of ``lengths`` into bins of ``room`` can go below.

    A dual feasible function changes lengths so that whatever fits a bin still fits it; the sum of
    the changed lengths over the room is a bound. One family drops the items below a length k and
    lets those above ``room - k`` fill a bin; the other rounds lengths to multiples of room / k."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=room + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(room + 1))
    k = np.arange(room // 2 + 1)
    large = number[-1] - number[room - k]
    best = int((large + -(-(total[room - k] - np.where(k > 0, total[k - 1], 0)) // room)).max())
    size = np.flatnonzero(counts)
    for k in range(1, FUNCTIONS + 1):
        whole = (k + 1) * size % room == 0
        rounded = np.where(whole, k * size, (k + 1) * size // room * room)  # in units of 1 / (k * room)
        best = max(best, -(-int((rounded * counts[size]).sum()) // (k * room)))
    return best


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item. Bins are kept by the room left in them; the set
    bits of one number say for which room there are any."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    some, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = some >> need
        if fits:
            left = need + (fits & -fits).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                some ^= 1 << left
        else:
            left, chosen, used = room, used, used + 1
        bins[i], offsets[i] = chosen, room - left
        by_room[left - need].append(chosen)
        some |= 1 << (left - need)
    return bins, offsets


def _cut(path: str, length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        tokenizer = Tokenizer.from_file(path)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            first = 0
            while first < len(batch):
                base = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, base + RUN_BYTES, "right")))
                ids, begins = word_ids(tokenizer, batch.column(1).slice(first, last - first))
                pieces = []
                for i, doc in enumerate(batch.column(0).slice(first, last - first).to_pylist()):
                    own = np.append(ids[begins[i] : begins[i + 1]], np.uint32(END)).astype("<u4")
                    pieces += [(doc, n, at, len(part := own[at : at + length]), zlib.crc32(part))
                               for n, at in enumerate(range(0, len(own), length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*pieces), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])
                first = last
    return cut


def _pack(length: int, turn: int) -> Callable:
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("row", kind="stable")
        lengths = pieces["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, length)
        filled = np.bincount(bins, lengths)
        reached = len(filled) <= lower_bound(lengths, length)
        given = np.zeros(len(filled), bool)
        given[np.argsort(filled, kind="stable")[: 1 if reached else (len(filled) + 1) // 2]] = True
        return pieces.assign(sequence_id=(turn << 58) + (int(key[0]) << 28) + bins, offset=offsets, given=given[bins])[
            ["row", "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "given"]]
    return pack


def fewest_sequences(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text): doc_id, piece (from 0), start
    (tokens of the document before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), sequence_id and offset (in that sequence).

    ``tokenizer`` is the path of a tokenizer file that every executor can open; its tokens must not
    depend on white space. Each document ends with token 0. A null or empty text is that token
    alone; rows without doc_id, repeated rows and equal lengths are packed like any other. Other
    columns are ignored. An empty table gives no rows."""
    folder = run_folder(docs.sparkSession, "best-fit")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stage(docs.mapInArrow(_cut(tokenizer, length), PIECES).withColumn("row", F.monotonically_increasing_id()), f"{folder}/pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    full = pieces.filter(F.col("length") == length)
    done = [full.withColumn("sequence_id", -1 - F.col("row")).withColumn("offset", F.lit(0).cast("long")).select(*columns)]
    open_, before, old = pieces.filter(F.col("length") < length), None, None
    for turn in range(ROUNDS):
        groups = 1 + (open_.agg(F.sum("length")).first()[0] or 0) // group_tokens
        group = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups))
        packed = stage(open_.groupBy(group.alias("group")).applyInPandas(
            _pack(length, turn), f"row long, {PIECES}, sequence_id long, offset long, given boolean"), f"{folder}/packed-{turn}")
        used, given = packed.filter("offset = 0").agg(F.count("*"), F.count_if("given")).first()
        if before is not None and used >= before:  # the exchange saved nothing: what was given up stays as it was
            done.append(old.select(*columns))
            break
        if groups == 1 or turn == ROUNDS - 1:
            done.append(packed.select(*columns))
            break
        done.append(packed.filter("NOT given").select(*columns))
        open_, before = packed.filter("given").select(*pieces.columns), given
        old = packed.filter("given")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole table of documents in as few sequences of 2,048 tokens as found. The tokenizer's
    folder is the environment variable TOKENIZER_DIR."""
    return fewest_sequences(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
