"""Word and character n-gram vectors, trained with a softmax output in numpy.

Every word and every character n-gram inside a word hashes to a vector. A text is the average
of its vectors, and a linear softmax over two classes reads that average; vectors and softmax
are trained together by stochastic gradient descent. A misspelt word shares most n-grams, and
so most of its meaning, with the word it stands for.

A trained model is linear in the average, so each vector shrinks to one number: its part in the
difference between the two classes. Scoring sums those numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlist.llm import texts

BUCKETS = 1 << 21
SIZES = (3, 4, 5, 6)  # characters of an n-gram
DIMENSIONS = 8
DECAY = 0.003
LEAST_STEPS = 600
LEAST_DOCUMENTS = 4
LABELLED = 4000     # most labelled documents that a model is trained on
STRETCH = 1 << 20   # bytes of a long text whose features are held at a time


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts of a block: the bucket of each word and n-gram, the number of the word it
    comes from, and the number of words before each text and the end."""
    data = texts.LOWER[data]
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.where(chars > 0xFFFF, chars & np.uint32(0xFFFF) | np.uint32(0x8000), chars)  # none of them a blank
    places = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts, ends, first = texts.words(chars, places[offsets])
    hasher = texts.Hasher(chars)
    sizes = ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(word)) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) if len(starts) else word
    whole = texts.mix(hasher.windows(starts, ends))
    again = np.flatnonzero(whole[1:] == whole[:-1]) + 1  # a word said twice in a row is a feature too
    again = again[~np.isin(again, first)]
    found, of = [whole, np.full(len(again), 1, np.uint64)], [np.arange(len(starts)), again]
    for size in SIZES:
        fits = at + size <= ends[word]
        found.append(texts.mix(hasher.windows(at[fits], at[fits] + size) + np.uint64(size)))
        of.append(word[fits])
        # What begins or ends a word counts once more, as such.
        long = np.flatnonzero(sizes >= size)
        for mark, begin in enumerate((starts[long], ends[long] - size)):
            found.append(texts.mix(hasher.windows(begin, begin + size) + np.uint64(100 + 10 * mark + size)))
            of.append(long)
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(of), first


def stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The features of a block, word numbers and number of words of each text, as ``features`` has
    them; of a single long text, stretch by stretch, so that memory doesn't grow with its features."""
    if len(offsets) > 2 or len(data) <= 2 * STRETCH:
        yield features(data, offsets)
        return
    starts, ends, _ = texts.words(data, offsets)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), STRETCH)), len(starts))).tolist()
    for a, b in zip(cuts, cuts[1:]):
        # The word before shows whether the first one repeats it.
        led = int(a > 0)
        piece = data[starts[a - led] : ends[b - 1]]
        bucket, word, _ = features(piece, np.array([0, len(piece)]))
        own = word >= led
        yield bucket[own], word[own] - led, np.array([0, b - a])


@dataclass
class Model:
    """weights: each bucket's part in the log-odds of class 1, averaged over its features; slopes, the
    last of them a constant, turn a text's signals into calibrated log-odds."""
    weights: np.ndarray
    bias: float
    slopes: np.ndarray | None = None

    def word_sums(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Running sums over words of their weights and of their number of features, and the
        number of words before each text."""
        weights, counts, first = [np.zeros(1)], [np.zeros(1)], np.zeros(len(offsets), np.int64)
        for bucket, word, words in stretches(data, offsets):
            weights.append(np.bincount(word, self.weights[bucket], words[-1]))
            counts.append(np.bincount(word, minlength=words[-1]))
            first = first + words
        return np.cumsum(np.concatenate(weights)), np.cumsum(np.concatenate(counts)), first

    def probability(self, signals: np.ndarray) -> np.ndarray:
        """Of class 1, from each text's signals (a column each)."""
        return 1 / (1 + np.exp(-np.clip(signals @ self.slopes[:-1] + self.slopes[-1], -40, 40)))

    def calibrate(self, signals: np.ndarray, labels: np.ndarray) -> None:
        """Fit slopes and shift to labels by Newton steps, towards soft labels so that separable
        classes don't push them without end."""
        ones, scale = labels.sum(), signals.std(0) + 1e-6
        aim = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
        x, w = np.column_stack([signals / scale, np.ones(len(signals))]), np.zeros(signals.shape[1] + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
            w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - aim) + 0.1 * w), -2, 2)
        self.slopes = w / np.append(scale, 1)


def constant(labels: np.ndarray, signals: int = 1) -> Model:
    """For labels of one class only, or none: every score is their share."""
    share = (labels.sum() + 0.01) / (len(labels) + 1)
    return Model(np.zeros(BUCKETS, np.float32), 0.0, np.append(np.zeros(signals), np.log(share / (1 - share))))


def text_bags(found: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct buckets of each whole text, and how often it has them."""
    for _, data, offsets in texts.blocks(found, STRETCH // 4):
        bags: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in offsets[1:]]
        for bucket, word, first in stretches(data, offsets):
            order = np.argsort(word, kind="stable")
            cuts = np.searchsorted(word[order], first)
            for bag, a, b in zip(bags, cuts, cuts[1:]):
                bag.append(np.unique(bucket[order[a:b]], return_counts=True))
        for bag in bags:
            if len(bag) == 1:
                yield bag[0]
            else:
                own, where = np.unique(np.concatenate([np.zeros(0, np.int32), *(x[0] for x in bag)]), return_inverse=True)
                yield own, np.bincount(where, np.concatenate([np.zeros(0), *(x[1] for x in bag)]), len(own)).astype(np.int64)


def document_counts(bags: Iterable[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """In how many documents of class 0 and of class 1 each bucket occurs."""
    times = np.zeros((2, BUCKETS), np.int32)
    for label, (own, _) in zip(labels, bags):
        times[label, own] += 1
    return times


def known_buckets(counts: np.ndarray) -> np.ndarray:
    """Buckets that occur in several documents; from others a model would learn documents by heart."""
    return counts.sum(0) >= LEAST_DOCUMENTS


def train(bags: list[np.ndarray], labels: np.ndarray, known: np.ndarray, epochs: int = 4, rate: float = 2.0, seed: int = 7,
          times: list[np.ndarray] | None = None) -> Model:
    """Vectors and softmax from bags of buckets with labels 0 and 1. ``times`` may tell how often
    each bucket is in its bag. Few bags are gone through more often, so that any number of them
    gets at least LEAST_STEPS steps."""
    epochs = max(epochs, -(-LEAST_STEPS * 32 // max(len(bags), 1)))
    place, whole = np.cumsum(known, dtype=np.int32) - 1, np.array([len(bag) for bag in bags] if times is None else [n.sum(dtype=float) for n in times])
    times = times and [n[known[bag]] for n, bag in zip(times, bags)]
    bags = [place[bag[known[bag]]] for bag in bags]  # the others stay zero, but count in averages
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (np.count_nonzero(known), DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for some in np.split(order, range(32, len(order), 32)):
            some = [i for i in some if len(bags[i])]
            if not some:
                continue
            sizes = np.array([len(bags[i]) for i in some])
            bucket, now = np.concatenate([bags[i] for i in some]), rate * (1 - done / steps)
            weight = np.concatenate([times[i] for i in some])[:, None] if times else np.float32(1)
            hidden = np.add.reduceat(vectors[bucket] * weight, np.cumsum(sizes) - sizes) / whole[some][:, None]
            odds = hidden @ output + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            back = (now * np.clip(error @ output.T, -1, 1)).astype(np.float32)
            output -= now * (hidden.T @ error / len(some) + DECAY * output)
            bias -= now * error.mean(0)
            # A vector moves by the mean over its places in the batch: common ones stay stable, rare ones learn.
            distinct, which, places = np.unique(bucket, return_inverse=True, return_counts=True)
            places = np.bincount(which, weight[:, 0]) if times else places
            shares = np.repeat(back, sizes, axis=0) * weight
            vectors[distinct] -= np.stack([np.bincount(which, shares[:, d], len(distinct)) / places for d in range(DIMENSIONS)], 1).astype(np.float32)
            done += len(some)
    change = output[:, 1] - output[:, 0]
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = vectors @ change
    return Model(weights, float(bias[1] - bias[0]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> tuple[pa.Array, np.ndarray]:
    """At most LABELLED documents with a label of 0 or 1, spread evenly by a hash of doc_id."""
    chosen = (labels.filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), rows["label"].to_numpy().astype(np.int64)
