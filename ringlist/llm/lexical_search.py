"""Ranked search for many texts at once: the best documents for each item of a query set.

Documents become rows of impacts, items rows of term weights, and a tile of scores is one dense
matrix product. All numbers are whole. A product adds up in float64, which is exact below 2^53;
weights are split into digits small enough that no sum in a tile can reach that, and the digits'
products are put together in 64-bit integers. Each task keeps its best documents for each item,
ties included, so only those are shuffled.

Documents are tokenized once for each block of items, of which a small query set has one."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlist.llm.texts import LOWER, Hasher, blocks, mix
from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

BEST = 10                 # documents for each item
DOCUMENTS = 512           # in a tile
ITEMS = 256               # in a tile
TERMS = 4096              # in a tile
DIGIT = 1 << 21           # TERMS * DIGIT * 10^6, above any sum in a tile, is below 2^53
BLOCK_BYTES = 1 << 24     # text of the items whose terms are held in memory at a time
RUN_BYTES = 1 << 22       # text of documents hashed at a time

# Bytes of terms: digits, letters and all parts of characters beyond ASCII.
IN_TERM = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of terms: the number of each term's text, and a 64-bit hash of its lower-case bytes.
    A long text is cut between terms."""
    for first, data, offsets in blocks(texts):
        at = 0
        while at < len(data):
            end = min(len(data), at + RUN_BYTES)
            if end < len(data) and IN_TERM[data[end]]:
                outside = np.flatnonzero(~IN_TERM[data[at:end]])
                later = np.flatnonzero(~IN_TERM[data[end:]]) if not len(outside) else None
                end = at + int(outside[-1]) + 1 if len(outside) else end + int(later[0]) if len(later) else len(data)
            run = LOWER[data[at:end]]
            begins = np.clip(offsets - at, 0, len(run))
            inside, before, after = IN_TERM[run], np.zeros(len(run) + 1, bool), np.zeros(len(run) + 1, bool)
            before[1:], after[:-1] = inside, inside
            before[begins] = after[begins] = False  # terms don't reach over texts
            starts, ends = np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1
            # Padding by the length keeps terms apart that differ only in it.
            hashes = mix(Hasher(run).windows(starts, ends) + (ends - starts).astype(np.uint64))
            yield first + np.searchsorted(begins, starts, "right") - 1, hashes
            at = end


def _postings(vocabulary) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            lengths, keys = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for text, hashes in term_hashes(batch.column(1)):
                lengths += np.bincount(text, minlength=len(batch))
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[term] == hashes
                keys.append(text[hit] * len(known) + term[hit])
            keys, times = np.unique(np.concatenate(keys), return_counts=True)
            where = np.searchsorted(keys, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(where, pa.array(x, pa.int32())) for x in (keys % len(known), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths), *lists], names=["doc_id", "n", "terms", "times"])
    return count


def tiles(items: list[Counter], weights: dict[int, int]) -> list[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Tiles of weights: the first item, the terms of the columns, and the digits of the weights,
    lowest first, each a matrix of items by terms in float64."""
    out = []
    for first in range(0, len(items), ITEMS):
        some = items[first : first + ITEMS]
        terms = np.array(sorted({t for item in some for t in item}), np.int64)
        for at in range(0, len(terms), TERMS):
            columns = terms[at : at + TERMS]
            place = {t: i for i, t in enumerate(columns.tolist())}
            whole = np.zeros((len(some), len(columns)), np.int64)
            for row, item in enumerate(some):
                for term, times in item.items():
                    if term in place:
                        whole[row, place[term]] = times * weights[term]
            digits = []
            while whole.any():
                digits.append((whole % DIGIT).astype(np.float64))
                whole //= DIGIT
            out.append((first, columns, digits))
    return out


def top(item: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Positions of the ``best`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    begins = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - begins < best]


def _scored(shared, documents: int, total: int, best: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_items, n_terms, weights = shared.value
        found = [np.zeros(0, np.int64)] * 3                 # item, document, score
        least = np.ones(n_items, np.int64)                  # a score that counts
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            where = batch.column(2).offsets.to_numpy()
            terms, times = (batch.column(c).values.to_numpy().astype(np.int64) for c in (2, 3))
            for at in range(0, len(batch), DOCUMENTS):
                end = min(len(batch), at + DOCUMENTS)
                own = slice(where[at], where[end])
                row = np.repeat(np.arange(end - at), np.diff(where[at : end + 1]))
                damping = (25 + 75 * n[at:end] * documents // total)[row]
                impact = 1_000_000_000 * times[own] // (1000 * times[own] + 8 * damping)
                scores = np.zeros((end - at, n_items), np.int64)
                for first, columns, digits in weights:
                    place = np.full(n_terms, -1)
                    place[columns] = np.arange(len(columns))
                    column = place[terms[own]]
                    used = column >= 0
                    tile = np.zeros((end - at, len(columns)))
                    tile[row[used], column[used]] = impact[used]
                    for power, digit in enumerate(digits):
                        scores[:, first : first + len(digit)] += (tile @ digit.T).astype(np.int64) * DIGIT**power
                if end - at > best:  # below a tile's own best, ties kept
                    bar = np.maximum(least, np.partition(scores, -best, axis=0)[-best])
                else:
                    bar = least
                doc, item = np.nonzero(scores >= bar)
                both = [np.concatenate(x) for x in zip(found, (item, ids[at:end][doc], scores[doc, item]))]
                keep = top(*both, best)
                found = [x[keep] for x in both]
                number = np.bincount(found[0], minlength=n_items)
                last = np.cumsum(number) - 1
                full = number == best
                least[full] = found[2][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["item", "doc_id", "score"])
    return score


def _ranked(docs: DataFrame, items: list, folder: str, best: int) -> DataFrame | None:
    """The best documents for items held in memory, or None where no term of any item occurs."""
    spark = docs.sparkSession
    counts = [Counter() for _ in items]
    for text, hashes in term_hashes(pa.array([r["text"] for r in items], pa.large_string())):
        for i, h in zip(text.tolist(), hashes.tolist()):
            counts[i][h] += 1
    known = np.array(sorted({h for c in counts for h in c}), np.uint64)
    if not len(known):
        return None
    place = {h: i for i, h in enumerate(known.tolist())}
    postings = stage(docs.mapInArrow(_postings(spark.sparkContext.broadcast(known)), "doc_id long, n long, terms array<int>, times array<int>"),
                     f"{folder}/postings")
    documents, total = postings.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each term of the items
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(known))}
    shared = spark.sparkContext.broadcast((len(items), len(known), tiles([Counter({place[h]: n for h, n in c.items()}) for c in counts], weights)))
    found = postings.filter("n > 0 AND doc_id IS NOT NULL").mapInArrow(
        _scored(shared, documents, total, best), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """For each row of ``items`` (item_id, text) the ``best`` documents of ``docs`` (doc_id, text)
    with a score above 0: item_id, rank (from 1), doc_id and score, equal scores by doc_id.

    Null and empty texts have no terms: such documents don't count, such items find nothing.
    Documents without doc_id count in all statistics but can't be found. Repeated documents are
    documents of their own. Items that repeat another in both columns are left out; other items that share an
    item_id are ranked each for itself. Other columns are ignored."""
    spark = docs.sparkSession
    folder = run_folder(spark, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.filter(F.octet_length("text") > 0).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    block_count = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = None
    for block in range(block_count):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block).collect()  # about BLOCK_BYTES of text
        ranked = _ranked(docs, some, f"{folder}/{block}", best)
        if ranked is not None:
            out = ranked if out is None else out.unionByName(ranked)
    return out if out is not None else spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
