"""Lines repeated across documents, found with two Bloom filters.

A first pass sets each line's bits in a filter of lines seen once and, where they were set
before, in a filter of lines seen twice. Filters of different tasks merge by bit operations. A
second pass looks every line up in the second filter; only lines found there, the suspected
repeats, are shuffled to confirm the repeat on a 128-bit hash and to choose the document that
keeps the line. The filters grow with the number of documents up to 16 MB each. Beyond that they
fill up, suspect more lines and cost more shuffle, but the result stays the same."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

LEAST_LENGTH = 10    # code points of a line that counts
PARTS = 32           # pieces of each filter, merged side by side
BITS = 128           # bits of a filter for each document
MOST_BITS = 1 << 27
COMMON = 1000        # a line in more than this part of all suspected repeats is common


def line_key(line: bytes) -> bytes:
    """The line without white space at its ends and with A-Z in lower case."""
    return line.strip(b" \t\n\x0b\x0c\r").lower()


def counts(key: bytes) -> bool:
    return len(key) >= LEAST_LENGTH and (key.isascii() or len(key.decode()) >= LEAST_LENGTH)


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of the filter and two bits in it for 64-bit hashes."""
    low = np.uint64(bits - 1)
    return tuple(x.astype(np.int64) for x in (hashes >> np.uint64(59), hashes & low, hashes >> np.uint64(24) & low))


def _add(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Add a document's distinct hashes to a part's filters, held as one byte a bit."""
    distinct, times = np.unique(hashes, return_counts=True)
    _, a, b = _positions(distinct, len(once))
    again = (times > 1) | once[a] & once[b]
    twice[a[again]] = twice[b[again]] = True
    once[a] = once[b] = True


def _keys(text: str | None) -> list[bytes]:
    """The distinct keys of a text's lines that are long enough to count."""
    return [k for k in {line_key(x) for x in (text or "").encode().split(b"\n")} if counts(k)]


def _filters(bits: int) -> Callable:
    """The parts of a task's two filters, each of ``bits`` bits."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for text in batch.column(0).to_pylist() for k in _keys(text)], np.uint64)
            hashes.sort()
            ends = np.searchsorted(hashes >> np.uint64(59), np.arange(PARTS + 1))
            for part in np.flatnonzero(np.diff(ends)).tolist():
                if part not in filters:
                    filters[part] = np.zeros(bits, bool), np.zeros(bits, bool)
                _add(*filters[part], hashes[ends[part] : ends[part + 1]])
        for part, both in filters.items():
            once, twice = (zlib.compress(np.packbits(x).tobytes(), 1) for x in both)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([once], pa.binary()), pa.array([twice], pa.binary())], names=["part", "once", "twice"])
    return build


def _unpacked(column: pa.Array, row: int) -> np.ndarray:
    return np.frombuffer(zlib.decompress(column[row].as_py()), np.uint8)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters of all tasks, part by part: a line that two tasks saw once is seen twice."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row, part in enumerate(batch.column(0).to_pylist()):
            once, twice = _unpacked(batch.column(1), row), _unpacked(batch.column(2), row)
            if part in merged:
                before = merged[part]
                before[1] = before[1] | twice | before[0] & once
                before[0] = before[0] | once
            else:
                merged[part] = [once, twice]
    for part, (_, twice) in merged.items():
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([zlib.compress(twice.tobytes(), 1)], pa.binary())], names=["part", "twice"])


def _suspects(filters: Callable[[], dict[int, bytes]]) -> Callable:
    """Each document's lines that the filter of lines seen twice holds."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = {part: np.frombuffer(zlib.decompress(x), np.uint8) for part, x in filters().items()}
        for batch in batches:
            keys = [(doc, k) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) if doc is not None for k in _keys(text)]
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for _, k in keys], np.uint64)
            seen = np.zeros(len(keys), bool)
            for part, held in twice.items():
                own = np.flatnonzero(hashes >> np.uint64(59) == part)
                _, a, b = _positions(hashes[own], 8 * len(held))
                seen[own] = (held[a >> 3] << (a & 7) & held[b >> 3] << (b & 7) & 128) > 0
            found = [keys[i] for i in np.flatnonzero(seen)]
            yield pa.RecordBatch.from_arrays([pa.array([doc for doc, _ in found], pa.int64()),
                                              pa.array([xxhash.xxh3_128_digest(k) for _, k in found], pa.binary())], names=["doc_id", "line"])
    return find


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, dropped, texts = [], [], []
        for text, gone in zip(*(c.to_pylist() for c in batch.columns[:2])):
            lines = kept = (text or "").split("\n")
            if gone:
                gone = set(gone)
                kept = [x for x in lines if xxhash.xxh3_128_digest(line_key(x.encode())) not in gone]
            total.append(len(lines))
            dropped.append(len(lines) - len(kept))
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string()), *batch.columns[2:]],
                                         names=["n_lines", "n_dropped", "kept_text", *batch.schema.names[2:]])


def without_repeated_lines(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """n_lines, n_dropped, kept_text, doc_id and the columns in ``carry`` of every row of ``docs``
    (doc_id, text).

    Lines are compared without white space at their ends and regardless of the case of A-Z. Of
    a line of at least 10 characters that stands in several documents, only the document with
    the smallest doc_id keeps its copies (all of them). A null or empty text is one empty
    line. Rows with equal doc_id are one document; a row without doc_id keeps all its lines.
    Columns in neither are ignored."""
    spark = docs.sparkSession
    folder = run_folder(spark, "line-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carry)
    bits = min(MOST_BITS, max(1 << 20, 1 << (BITS * docs.count()).bit_length())) // PARTS
    merged = (docs.select("text").mapInArrow(_filters(bits), "part long, once binary, twice binary")
              .repartition(PARTS, "part").mapInArrow(_merge, "part long, twice binary"))
    # At most PARTS rows of half a megabyte each.
    held = spark.sparkContext.broadcast({part: bytes(twice) for part, twice in merged.collect()})
    suspects = stage(docs.select("doc_id", "text").mapInArrow(_suspects(lambda: held.value), "doc_id long, line binary"), f"{folder}/suspects")
    repeated = stage(suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("copies"))
                     .filter("first < last").drop("last"), f"{folder}/repeated")
    # Fewer than COMMON lines can each make up more than that part of all suspects. They are
    # broadcast, so that the documents of a very common line don't meet in one task.
    often = suspects.count() // COMMON
    common = F.broadcast(repeated.filter(F.col("copies") > often))
    others = suspects.join(common, "line", "left_anti").join(repeated.filter(F.col("copies") <= often), "line")
    gone = (suspects.join(common, "line").unionByName(others).filter("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone")))
    rows = docs.join(gone, "doc_id", "left").select("text", "gone", "doc_id", *carry)
    shape = StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType()), StructField("kept_text", StringType()), *rows.schema.fields[2:]])
    return rows.mapInArrow(_drop, shape)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's count of lines, how many were dropped as repeats, and the SHA-256 of
    the text that remains."""
    kept = without_repeated_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
