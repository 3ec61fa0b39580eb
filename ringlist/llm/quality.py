"""Document quality, learnt from labelled documents.

Learned vectors of words and character n-grams are averaged over the whole document and read by
a softmax (see ``subwords``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.llm import subwords, texts
from ringlist.sources.tables import read_table

THRESHOLD = 0.5
FOLDS = 3


def document_odds(model: subwords.Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log-odds of each text from the average over all its words and n-grams."""
    sums, counts, first = model.word_sums(data, offsets)
    return np.diff(sums[first])[:, None] / np.maximum(np.diff(counts[first]), 1)[:, None] + model.bias


def train(found: pa.Array, labels: np.ndarray) -> subwords.Model:
    """A calibrated model. Labels of one class only, or none, give a score of their share."""
    if len(set(labels.tolist())) < 2:
        return subwords.constant(labels)
    rng = np.random.default_rng(5)
    held, bags = rng.random(len(labels)) < 0.25, [(own, times.astype(np.float32)) for own, times in subwords.text_bags(found)]
    own, times = ([bags[i][k] for i in np.flatnonzero(~held)] for k in (0, 1))
    model = subwords.train(own, labels[~held], subwords.known_buckets(subwords.document_counts(bags, labels)), times=times)
    odds = np.concatenate([document_odds(model, data, offsets) for _, data, offsets in texts.blocks(found, subwords.STRETCH // 4)])
    some = held if len(set(labels[held].tolist())) == 2 else np.ones(len(held), bool)
    model.calibrate(odds[some], labels[some])
    return model


def _scores(model: Callable[[], subwords.Model]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts.blocks(batch.column(1)):
                found = model().probability(document_odds(model(), data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(found)), pa.array(found)], names=["doc_id", "score"])
    return score


def held_out() -> Column:
    """Documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 1


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every row of ``docs`` (doc_id, text), learnt
    from ``labels`` (doc_id, quality) of documents that aren't held out.

    A null, empty or blank text gets the score of a text that says nothing. A row without
    doc_id is scored and counts as not held out. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = docs.sparkSession.sparkContext.broadcast(train(*subwords.labelled_texts(docs, labels.filter(~held_out()), "quality")))
    scores = docs.mapInArrow(_scores(lambda: model.value), "doc_id long, score double")
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole table of documents."""
    return quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
