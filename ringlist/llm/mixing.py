"""Mixing documents of several sources, languages and topics to target weights.

Tokens are counted in each cell of source, language and topic. Iterative proportional fitting
rakes the cells' sampling probabilities until sources, languages and topics each have their
target share of the sampled tokens, never taking more of a cell than there is. Documents are then
drawn by their cell's probability, by a hash of doc_id, so a rerun draws the same ones.

Topics come with the documents or are learnt from them: k-means over the tf-idf vectors of all
documents finds the topics, and every document belongs to the one nearest to its whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.llm import texts
from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

SIDES = ("source", "lang", "topic")
TOPICS = 16         # learnt where documents have none
VOCABULARY = 8192   # words that tell of topics
UNIT = 65535        # length of the documents' vectors, whose entries are whole numbers
NONE = "(none)"
BUDGET = 0.8        # share of all tokens to draw
TEMPER = 0.7        # power that evens out shares without a stated target
OTHER = "(other)"   # categories that stated targets don't name


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = texts.words(data, offsets)
    return texts.mix(texts.Hasher(texts.LOWER[data]).windows(starts, ends)), first


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(own: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(own), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    own, held = [], 0
    for batch in batches:
        for _, data, offsets in texts.blocks(batch.column(0)):
            word, first = _word_hashes(data, offsets)
            own += [np.unique(word[a:b]) for a, b in zip(first[:-1], first[1:])]
            held += len(word)
            if held >= 1 << 20:
                yield counted(own)
                own, held = [], 0
    if own:
        yield counted(own)


@dataclass
class Vocabulary:
    """Sorted hashes of the words, and the inverse document frequency of each."""
    words: np.ndarray
    rarity: np.ndarray

    def places(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are in the vocabulary, and where."""
        at = np.minimum(np.searchsorted(self.words, word), max(len(self.words) - 1, 0))
        known = np.flatnonzero(self.words[at] == word) if len(self.words) else np.zeros(0, np.int64)
        return known, at[known]

    def vectors(self, word: np.ndarray, first: np.ndarray) -> pa.Array:
        """The tf-idf vector of each text: pairs of a word's place and its value, for values above zero."""
        known, place = self.places(word)
        n, width = len(first) - 1, max(len(self.words), 1)
        entry, times = np.unique((np.searchsorted(first, known, "right") - 1) * width + place, return_counts=True)
        text, place = entry // width, entry % width
        value = times * self.rarity[place]
        value = np.rint(value / np.maximum(np.sqrt(np.bincount(text, value**2, n)), 1e-9)[text] * UNIT)
        pairs = np.stack([place, value], 1)[value > 0].astype(np.uint16)
        bounds = np.searchsorted(text[value > 0], np.arange(n + 1)) * pairs.itemsize * 2
        return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(pairs.tobytes())])


def _unpacked(vectors: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each vector begins, and the places and values of all."""
    pairs = np.frombuffer(b"".join(vectors), np.uint16).reshape(-1, 2)
    starts = np.cumsum([0, *map(len, vectors)])[:-1] // (pairs.itemsize * 2)
    return starts, pairs[:, 0].astype(np.intp), pairs[:, 1].astype(np.float32)


def _stretches(batches: Iterator[pa.RecordBatch], size: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def _products(starts: np.ndarray, places: np.ndarray, values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Inner product of each centre (row) with each vector (column)."""
    return np.stack([np.add.reduceat(np.take(c, places, mode="clip") * values, starts) for c in centres])


def _units(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def far_vectors(rows: DataFrame, centres: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, drawn with chances in proportion to their distance from the nearest centre."""
    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _stretches(batches):
            near = _products(*_unpacked(part["vector"].to_pylist()), centres).max(0) / UNIT if len(centres) else np.zeros(len(part))
            luck = texts.mix(part["key"].to_numpy().view(np.uint64) + np.uint64(len(centres))) / 2.0**64
            turn = -np.log(np.maximum(luck, 1e-20)) / np.maximum(1 - near, 1e-9)
            first = np.argsort(turn, kind="stable")[:count]
            first = first[near[first] < 0.999]  # not copies of a centre
            yield pa.RecordBatch.from_arrays([pa.array(turn[first]), part["vector"].take(pa.array(first))], names=["turn", "vector"])

    found = rows.mapInArrow(drawn, "turn double, vector binary").orderBy("turn", "vector").limit(count).toArrow()["vector"].to_pylist()
    dense = np.zeros((len(found), centres.shape[1]), np.float32)
    starts, places, values = _unpacked(found)
    dense[np.repeat(np.arange(len(found)), np.diff(starts, append=len(places))), places] = values
    return _units(dense)


def group_sums(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """For each centre the sum of the vectors that are nearest to it. Sums of whole numbers are the same
    in any order, so they don't depend on how the table is divided."""
    count, width = centres.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count * width)
        for part in _stretches(batches):
            starts, places, values = _unpacked(part["vector"].to_pylist())
            home = _products(starts, places, values, centres).argmax(0)
            total += np.bincount(np.repeat(home, np.diff(starts, append=len(places))) * width + places, values, len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell].astype(np.int64))], names=["cell", "total"])

    found = rows.mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(count * width)
    sums[found["cell"].to_numpy()] = found["total"].to_numpy()
    return sums.reshape(count, width)


def clusters(rows: DataFrame, width: int, count: int, turns: int = 30) -> np.ndarray:
    """Centres of spherical k-means over all vectors of a stored table (key, vector).

    Vectors far from each other are drawn in three rounds, twice as many as centres each time, and
    all others are grouped around them; the first centres are groups far apart, large ones more likely."""
    drawn = np.zeros((0, width), np.float32)
    for _ in range(3):
        drawn = np.vstack([drawn, far_vectors(rows, drawn, 2 * count)])
    if not len(drawn):
        return np.zeros((1, width), np.float32)
    sums = group_sums(rows, drawn)
    groups, weight = _units(sums), np.linalg.norm(sums, axis=1) / UNIT
    rng, chosen = np.random.default_rng(12), [int(weight.argmax())]
    while len(chosen) < count:
        far = weight * np.clip(1 - (groups @ groups[chosen].T).max(1), 0, None)
        if far.sum() < 1e-3:
            break
        chosen.append(int(rng.choice(len(far), p=far / far.sum())))
    centres = groups[chosen]
    for _ in range(turns):
        sums = group_sums(rows, centres)
        centres, before = np.where(sums.any(axis=1, keepdims=True), _units(sums), centres), centres
        if np.abs(centres - before).max() < 1e-5:
            break
    return centres


def vocabulary(docs: DataFrame) -> Vocabulary:
    """The words that most texts hold, of those in more than one, with counts over all texts."""
    counts = (docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .filter("n > 1").orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow())
    words, times = counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(words)
    return Vocabulary(words[order], np.log(max(docs.count(), 1) / np.maximum(times[order], 1)).clip(0).astype(np.float32))


def _described(known: Callable[[], Vocabulary | None]) -> Callable:
    """Each document's number of words instead of its text, and its vector if there is a vocabulary."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts.blocks(batch.column(0)):
                word, first = _word_hashes(data, offsets)
                rest = [c.slice(at, len(first) - 1) for c in batch.columns[1:]]
                vectors = {"vector": known().vectors(word, first)} if known() else {}
                yield pa.RecordBatch.from_pydict(dict(zip(batch.schema.names[1:], rest)) | {"n_tokens": pa.array(np.diff(first))} | vectors)
    return describe


def learned_topics(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, lang, topic and n_tokens of documents, with topics learnt from all texts. A text without a
    word that tells of topics has topic "(none)".

    Spark counts words and adds up vectors; the driver holds the vocabulary and the centres."""
    words = vocabulary(docs)
    model = docs.sparkSession.sparkContext.broadcast(words)
    rows = docs.select("text", "doc_id", "source", "lang", F.xxhash64("doc_id", "text").alias("key"))
    rows = stage(rows.mapInArrow(_described(lambda: model.value), "doc_id long, source string, lang string, key long, n_tokens long, vector binary"), f"{folder}/vectors")
    centres = clusters(rows.select("key", "vector").filter("length(vector) > 0"), len(words.words), TOPICS)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _stretches(batches):
            vectors, topic = part["vector"].to_pylist(), np.full(len(part), NONE, object)
            if any(vectors):
                topic[[bool(v) for v in vectors]] = _products(*_unpacked([v for v in vectors if v]), centres).argmax(0).astype(str)
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(topic, pa.string()), part["n_tokens"]], names=["doc_id", "source", "lang", "topic", "n_tokens"])

    return rows.select("doc_id", "source", "lang", "n_tokens", "vector").mapInArrow(nearest, "doc_id long, source string, lang string, topic string, n_tokens long")


def tempered_targets(cells: pd.DataFrame, side: str) -> dict[str, float]:
    """Target shares of all categories from the tokens there are, with small ones raised."""
    return (cells.groupby(side)["n_tokens"].sum().astype(float) ** TEMPER).to_dict()


def raked(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], budget: float = BUDGET, turns: int = 500) -> np.ndarray:
    """Each cell's sampling probability, given its tokens and the targets of each side. Targets that
    no probabilities up to 1 can meet are met as nearly as the turns bring them."""
    tokens, chance = cells["n_tokens"].to_numpy(float), np.full(len(cells), budget)
    sides = []
    for side, shares in targets.items():
        code, names = pd.factorize(cells[side])
        aim = np.array([shares.get(x, 0.0) for x in names])
        sides.append((code, aim / max(aim.sum(), 1e-300) * budget * tokens.sum()))
    for _ in range(turns):
        before = chance
        for code, aim in sides:
            chance = np.minimum(chance * (aim / np.maximum(np.bincount(code, tokens * chance, len(aim)), 1e-300))[code], 1)
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def mixed_documents(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = BUDGET) -> DataFrame:
    """doc_id, source, lang, topic, n_tokens (words), probability and drawn of every row of ``docs``
    (doc_id, text, source, lang, and topic if there is one; else topics are learnt).

    ``targets`` may give shares for source, lang and topic by name. Names without a share share
    that of "(other)"; a side without targets gets its own shares, somewhat evened out, each
    category by itself. The tokens of each combination that occurs are raked on the driver. A null
    source, language or topic counts as "(none)". A text without words has no weight in the mix and is
    drawn with the budget's probability. Repeated rows are drawn together, as are all rows
    without doc_id. Other columns are ignored."""
    folder = run_folder(docs.sparkSession, "mixing")
    name = lambda side: F.coalesce(F.col(side).cast("string"), F.lit(NONE)).alias(side)
    given = "topic" in docs.columns
    rows = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), name("source"), name("lang"), *[name("topic")] * given)
    if given:
        rows = rows.mapInArrow(_described(lambda: None), "doc_id long, source string, lang string, topic string, n_tokens long")
    else:
        rows = learned_topics(rows, folder)
    rows = stage(rows, f"{folder}/rows")
    stated = {side: dict(shares) for side, shares in (targets or {}).items() if shares}
    known = lambda side: F.when(F.col(side).isin([*stated[side]]), F.col(side)).otherwise(OTHER) if side in stated else F.col(side)
    cells = (rows.filter("n_tokens > 0").groupBy(*[known(side).alias(f"in_{side}") for side in SIDES])
             .agg(F.sum("n_tokens").alias("n_tokens")).toArrow().to_pandas().sort_values([f"in_{side}" for side in SIDES], ignore_index=True))
    cells["probability"] = raked(cells, {f"in_{side}": stated.get(side) or tempered_targets(cells, f"in_{side}") for side in SIDES}, budget)
    shape = pa.schema([(f"in_{side}", pa.string()) for side in SIDES] + [("probability", pa.float64())])
    chances = docs.sparkSession.createDataFrame(pa.Table.from_pandas(cells.drop(columns="n_tokens"), shape, preserve_index=False))
    chances = stage(chances, f"{folder}/chances")  # its size tells Spark how to join
    mixed = rows.withColumns({f"in_{side}": known(side) for side in SIDES}).join(chances, [f"in_{side}" for side in SIDES], "left")
    chance = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(budget)
    luck = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    return mixed.select("doc_id", *SIDES, "n_tokens", chance.alias("probability"), (luck < chance).alias("drawn"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability and draw of the whole table of documents."""
    return mixed_documents(read_table(spark, base_dir, "documents"))
