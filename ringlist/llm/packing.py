"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenized where they lie and cut into pieces of at most one sequence. Pieces meet
in randomised groups of documents, each small enough for one task, and every group packs its own
by first-fit decreasing: the longest piece first, into the first sequence with room, found in a
tournament tree over the room left in each sequence. Only piece lengths are shuffled, never
texts."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

SEQUENCE = 1024        # tokens in a sequence
END = 0                # token after each document
GROUP_TOKENS = 1 << 23  # of a group, on average
RANKS = "byte_bpe_50k.tiktoken"
ADDED = {"<|endoftext|>": 50256}  # tokens of the vocabulary beside its ranks, one id wherever a text holds them
# How this vocabulary splits texts before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space too long for the pattern's engine. Such texts go through the same vocabulary in the other
# library's form, which takes longer; it lies beside the ranks.
LONG_BLANK = re.compile(r"\s{100000}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A file with a line for each token: its bytes in base64, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item. The tree's root holds the most room of any
    bin; going down to the left child wherever it has enough finds the first bin that fits."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def _pieces(ranks: str, length: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens=ADDED)
        slower = None
        for batch in batches:
            pieces = []
            for doc, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                if LONG_BLANK.search(text or ""):
                    slower = slower or Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
                    ids = slower.encode(text, add_special_tokens=False).ids
                else:
                    ids = encoding.encode(text or "", allowed_special="all")
                ids = np.array([*ids, END], "<u4")
                pieces += [(doc, key, at, len(part := ids[at : at + length]), zlib.crc32(part), len(ids)) for at in range(0, len(ids), length)]
            if pieces:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pieces)], names=["doc_id", "key", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _pack(length: int) -> Callable:
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["key", "start"], kind="stable")
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), length)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)[
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]
    return pack


def packed_sequences(docs: DataFrame, ranks: str, length: int = SEQUENCE) -> DataFrame:
    """One row for each piece of each row of ``docs`` (doc_id, text): doc_id, start (tokens of
    the document before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset (in that sequence).

    ``ranks`` is the path of a file of byte-pair ranks that every executor can open, with the same
    vocabulary as a ``.json`` tokenizer file beside it. Each document
    ends with token 0. A null or empty text is that token alone; rows without doc_id and
    repeated rows are packed like any other. Other columns are ignored."""
    folder = run_folder(docs.sparkSession, "packing")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    pieces = stage(docs.mapInArrow(_pieces(ranks, length), "doc_id long, key long, start long, length long, ids_crc32 long, doc_tokens long"), f"{folder}/pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = 1 + tokens // GROUP_TOKENS
    # A document far longer than a group is spread by its pieces, so no group outgrows a task.
    group = F.pmod(F.xxhash64("key", (F.col("start") / F.lit(GROUP_TOKENS)).cast("long")), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(
        _pack(length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole table of documents packed into sequences of 1,024 tokens. The tokenizer's
    folder is the environment variable TOKENIZER_DIR."""
    return packed_sequences(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
