"""Toxic documents, recognised by their toxic passages.

Word and character n-gram vectors are averaged over a passage of a few words and read by a
softmax (see ``subwords``), so an insult counts the same in a short and in a very long text. A document's score follows from its
two worst passages and from how toxic it is on average: one doubtful word weighs less than several.
Labels speak of whole documents, so the passages to learn from are found in turns: at first those
whose words and n-grams are most typical of toxic documents, then those that the last model finds
most toxic in each document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.llm import subwords, texts
from ringlist.sources.tables import read_table

PASSAGE = 8   # words
NEUTRAL = 10.0  # log-odds below -10 don't count
THRESHOLD = 0.3
TURNS = 2     # of choosing passages and training
WORST = 6     # most passages of a toxic document to learn from
FOLDS = 4


def passages(model: subwords.Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-odds of the passage at each word, the word it begins with, and the number of
    words before each text. A passage ends with its text, so a short text is one passage."""
    sums, counts, first = model.word_sums(data, offsets)
    end = np.minimum(np.arange(first[-1]) + PASSAGE, np.repeat(first[1:], np.diff(first)))
    begin = np.maximum(end - PASSAGE, np.repeat(first[:-1], np.diff(first)))
    return (sums[end] - sums[begin]) / np.maximum(counts[end] - counts[begin], 1) + model.bias, begin, first


def signals(model: subwords.Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the log-odds of its worst passage and of the worst one apart from it, and how
    toxic its words are on average."""
    odds, _, first = passages(model, data, offsets)
    found = np.tile([-NEUTRAL, -NEUTRAL, np.log(0.01)], (len(first) - 1, 1))
    full, starts = texts.segments(first)
    if len(full):
        odds = np.clip(odds, -NEUTRAL, None)
        text = np.repeat(np.arange(len(full)), np.diff(first)[full])
        found[full, 0] = np.maximum.reduceat(odds, starts)
        hit = np.flatnonzero(odds == found[full, 0][text])
        worst = hit[np.searchsorted(hit, starts)]
        apart = np.where(np.abs(np.arange(len(odds)) - worst[text]) < PASSAGE, -NEUTRAL, odds)
        found[full, 1] = np.maximum.reduceat(apart, starts)
        found[full, 2] = np.log(0.01 + np.add.reduceat(np.clip(odds, 0, None), starts) / np.diff(first)[full])
    return found


def _worst(odds: np.ndarray, most: int) -> list[int]:
    """Places of passages that don't overlap, the worst first, as long as they are at least half as bad."""
    found: list[int] = []
    for i in np.argsort(-odds, kind="stable")[: 4 * PASSAGE * most].tolist():
        if len(found) == most or found and odds[i] < odds[found[0]] / 2:
            break
        if all(abs(i - j) >= PASSAGE for j in found):
            found.append(i)
    return found


def _bags(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """The buckets of the passages that begin with these words of a block."""
    if not len(begins):
        return []
    starts, ends, first = texts.words(data, offsets)
    text = np.searchsorted(first, begins, "right")
    # The word before shows whether the first one repeats it.
    led = (begins > first[text - 1]).astype(np.int64)
    pieces = [data[a:b] for a, b in zip(starts[begins - led], ends[np.minimum(begins + PASSAGE, first[text]) - 1])]
    bucket, word, first = subwords.features(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]))
    order = np.argsort(word, kind="stable")
    bucket, word = bucket[order], word[order]
    return [bucket[a:b] for a, b in zip(np.searchsorted(word, first[:-1] + led), np.searchsorted(word, first[1:]))]


def train(found: pa.Array, labels: np.ndarray) -> subwords.Model:
    """A calibrated model. Labels of one class only, or none, give a score of their share."""
    if len(set(labels.tolist())) < 2:
        return subwords.constant(labels, 3)
    rng = np.random.default_rng(3)
    counts = subwords.document_counts(subwords.text_bags(found), labels)
    known = subwords.known_buckets(counts)
    shares = (counts + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    model = subwords.Model(np.where(known, np.log(shares[1] / shares[0]), 0), 0.0)
    for _ in range(TURNS):
        bags, of = [], []
        for at, data, offsets in texts.blocks(found, subwords.STRETCH // 4):
            odds, begin, first = passages(model, data, offsets)
            chosen = []
            for label, a, b in zip(labels[at:], first, first[1:]):
                # Of a clean text another passage keeps ordinary words in view.
                places = [] if a == b else _worst(odds[a:b], WORST) if label else [int(odds[a:b].argmax()), int(rng.integers(b - a))]
                chosen += [a + i for i in places]
                of += [label] * len(places)
            bags += _bags(data, offsets, begin[np.array(chosen, np.int64)])
        model = subwords.train(bags, np.array(of), known)
    odds = np.concatenate([signals(model, data, offsets) for _, data, offsets in texts.blocks(found, subwords.STRETCH // 4)])
    model.calibrate(odds, labels)
    return model


def _scores(model: Callable[[], subwords.Model]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts.blocks(batch.column(1)):
                odds = signals(model(), data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(odds)), pa.array(model().probability(odds))], names=["doc_id", "score"])
    return score


def held_out() -> Column:
    """Documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 2


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs`` (doc_id, text), learnt
    from ``labels`` (doc_id, toxic) of documents that aren't held out.

    A null, empty or blank text gets the score of a text that says nothing. A row without
    doc_id is scored and counts as not held out. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = docs.sparkSession.sparkContext.broadcast(train(*subwords.labelled_texts(docs, labels.filter(~held_out()), "toxic")))
    scores = docs.mapInArrow(_scores(lambda: model.value), "doc_id long, score double")
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole table of documents."""
    return toxicity_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
