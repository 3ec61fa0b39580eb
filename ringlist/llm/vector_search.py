"""Nearest neighbours through learned partitions.

A sample of vectors is joined to a neighbour graph, and the graph is cut into parts of equal
size that keep neighbours together. A softmax classifier learns from it which parts a vector's
neighbours lie in. It places every vector in its most probable part and sends each query to as
many of the most probable parts as the sample needs for RECALL. Where a table needs more parts
than one classifier can tell apart, each part is cut again in the same way, all parts side by side.
In the last parts the query meets all vectors, in blocks of bounded size, and the best of all
blocks are ranked. Parts stay of one size however large the table, so work grows with its rows."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

NEIGHBOURS = 20
SAMPLE = 8192        # vectors that the cut of a part is learnt from
BRANCHES = 64        # most parts that a table, or a part, is cut into at once
LEAST_ROWS = 320     # vectors in a last part, on average: this in small tables,
MOST_ROWS = 8192     # and up to this in large ones
BLOCK_ROWS = 8192    # vectors, or queries, that one task compares at a time
DEGREE = 10          # neighbours of a vector in the graph
RECALL = 0.97        # aimed at on the samples, over all cuts together


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n rows with the largest inner product with each query: query's place, row's place and
    score. Ties go to the smaller id; a row with the query's id is no neighbour of it."""
    found = []
    for first in range(0, len(queries), 256):
        rough = queries[first : first + 256] @ vectors.T
        rough[query_ids[first : first + 256, None] == ids[None]] = -np.inf
        cut = np.partition(rough, -n, axis=1)[:, -n] if n < len(ids) else np.full(len(rough), -np.inf)
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
        q, v = np.nonzero((rough >= (cut - slack)[:, None]) & np.isfinite(rough))
        # Summed row by row, equal vectors get equal scores wherever they stand.
        score = (queries[first + q] * vectors[v]).sum(axis=1)
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < n
        found.append((first + q[top], v[top], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def balanced_parts(links: np.ndarray, parts: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    """Cut a graph (a row of neighbours for each node) into parts of about equal size. Nodes move
    in turn to the part that holds most of their neighbours, weighed by the room left in it."""
    nodes = len(links)
    part = rng.permutation(nodes) % parts
    size, most = np.bincount(part, minlength=parts).astype(float), 1.05 * nodes / parts + 1
    back: list[list[int]] = [[] for _ in range(nodes)]
    for node, near in enumerate(links.tolist()):
        for other in near:
            back[other].append(node)
    for _ in range(turns):
        for node in rng.permutation(nodes).tolist():
            size[part[node]] -= 1
            held = np.bincount(part[[*links[node], *back[node][: 4 * DEGREE]]], minlength=parts)
            part[node] = np.argmax((held + 0.01) * np.maximum(1 - size / most, 0))
            size[part[node]] += 1
    return part


class Router:
    """Probabilities of the parts that a vector's neighbours lie in."""

    def __init__(self, sample: np.ndarray, parts: int, n: int, recall: float = RECALL, seed: int = 11):
        rng, count = np.random.default_rng(seed), len(sample)
        ids = np.arange(count)
        self.weights, self.mass = np.zeros((sample.shape[1] + 1, parts)), 1.0
        # Visits go on until they meet this many rows, of which the query may be one.
        self.least, self.held = n + 1, np.bincount([0] * count, minlength=parts)
        if parts == 1 or count <= parts:
            return
        degree = min(DEGREE, count - 1)
        q, v, _ = nearest(sample, ids, sample, ids, degree)
        part = balanced_parts(v.reshape(count, degree), parts, rng)
        aims = np.zeros((count, parts))
        np.add.at(aims, (q, part[v]), 1 / degree)
        aims[ids, part] += 1
        aims /= aims.sum(1, keepdims=True)
        inputs, speed = self._inputs(sample), np.zeros_like(self.weights)
        for _ in range(300):
            speed = 0.9 * speed + inputs.T @ (self._softmax(inputs) - aims) / count
            self.weights -= speed
        self.weights = self.weights.astype(np.float32)
        # How much probability the visited parts must hold, for the aimed recall on the sample.
        asked = rng.permutation(count)[:512]
        q, v, _ = nearest(sample, ids, sample[asked], asked, min(n, count - 1))
        chances = self.chances(sample)
        home = chances.argmax(1)
        self.held = np.bincount(home, minlength=parts)
        order = np.argsort(-chances[asked], axis=1)
        before = np.cumsum(np.take_along_axis(chances[asked], order, 1), 1) - np.take_along_axis(chances[asked], order, 1)
        needed = before[q, np.argsort(order, axis=1)[q, home[v]]]
        self.mass = float(np.quantile(needed, recall))

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([4 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))])

    def _softmax(self, inputs: np.ndarray) -> np.ndarray:
        odds = inputs @ self.weights
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        return self._softmax(self._inputs(vectors))

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The parts to search for each query, the most probable first."""
        chances = self.chances(vectors)
        order = np.argsort(-chances, axis=1)
        ranked = np.take_along_axis(chances, order, 1)
        held = self.held[order]
        wanted = (np.cumsum(ranked, 1) - ranked <= self.mass + 1e-12) | (np.cumsum(held, 1) - held < self.least)
        return [parts[:k] for parts, k in zip(order, wanted.sum(1))]


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), np.float64)


def _learn(n: int, parts: dict[int, int], recall: float) -> Callable:
    """The pickled router of a part from a sample of its vectors."""
    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        part = int(sample["part"].iloc[0])
        router = Router(_matrix(sample.sort_values("id")["vector"]), parts[part], n, recall)
        return pd.DataFrame({"part": [part], "router": [pickle.dumps(router)]})
    return learn


def _place(routers: Callable[[], dict[int, Router]], query: bool) -> Callable:
    """Move vectors on to the most probable part within theirs, and queries to all that they visit.
    The parts within part p have the numbers p * BRANCHES + 1 and up."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(2).to_numpy()
            for part in np.unique(held).tolist():
                own, router = np.flatnonzero(held == part), routers().get(part)
                if router is None:  # a query in a part that no vector is in
                    continue
                some = batch.take(pa.array(own))
                vectors = _matrix(some.column(1))
                within = router.visits(vectors) if query else router.chances(vectors).argmax(1)[:, None]
                row = np.repeat(np.arange(len(own)), [len(x) for x in within])
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in some.columns[:2]), pa.array(part * BRANCHES + 1 + np.concatenate(within), pa.int64())],
                                                 names=["id", "vector", "part"])
    return place


def _search(n: int) -> Callable:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asked = rows["id"].to_numpy(), queries["id"].to_numpy()
        q, v, score = nearest(_matrix(rows["vector"]), ids, _matrix(queries["vector"]), asked, n)
        return pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": score})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, n: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score (inner product) of the n nearest rows of ``vectors`` to each
    row of ``queries``, both (vec_id, embedding). Ties go to the smaller vec_id.

    Rows without vec_id take no part, nor do vectors that are null, zero, of another length than
    most, or hold anything but finite numbers. Repeated rows count once. Of equal vectors only the
    n + 1 with the smallest ids can be among the nearest, so only these are searched. Other columns
    are ignored."""
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector-search")

    def usable(df: DataFrame) -> DataFrame:
        kind = "array<float>" if df.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
        df = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("vector"), F.lit(0).cast("long").alias("part"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.filter("id IS NOT NULL").filter(finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (x.filter(F.size("vector") == size["size"]).dropDuplicates(["id"]) for x in (rows, asked))
    copies = Window.partitionBy("vector").orderBy("id")
    rows = stage(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= n + 1).drop("copy"), f"{folder}/rows")
    count = rows.count()
    target = min(max(count / BRANCHES, LEAST_ROWS), MOST_ROWS)
    cuts = 1
    while target * BRANCHES**cuts < count:
        cuts += 1
    for cut in range(cuts):
        # One row for each part that is cut: at most one for MOST_ROWS vectors.
        parts = {r["part"]: min(BRANCHES, math.ceil(r["count"] / target)) for r in rows.groupBy("part").count().collect()}
        drawn = Window.partitionBy("part").orderBy(F.xxhash64("id"), "id")
        sample = rows.withColumn("drawn", F.row_number().over(drawn)).filter(F.col("drawn") <= SAMPLE).drop("drawn")
        learnt = sample.groupBy("part").applyInPandas(_learn(n, parts, RECALL ** (1 / cuts)), "part long, router binary").collect()
        model = spark.sparkContext.broadcast({r["part"]: pickle.loads(r["router"]) for r in learnt})
        rows = stage(rows.mapInArrow(_place(lambda model=model: model.value, False), rows.schema), f"{folder}/placed-{cut}")
        asked = stage(asked.mapInArrow(_place(lambda model=model: model.value, True), asked.schema), f"{folder}/asked-{cut}")

    # Every block of a part's rows meets every block of its queries.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    # Written first, its size tells Spark to join without moving the vectors once more.
    both = stage(blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), "part"), f"{folder}/blocks")
    own = lambda count: F.pmod(F.xxhash64("id"), count)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    key = ["part", "row_block", "query_block"]
    found = (rows.join(both, "part").select("id", "vector", "part", own("row_blocks").alias("row_block"), each("query_blocks").alias("query_block")).groupBy(*key)
             .cogroup(asked.join(both, "part").select("id", "vector", "part", own("query_blocks").alias("query_block"), each("row_blocks").alias("row_block")).groupBy(*key))
             .applyInPandas(_search(n), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among the whole table."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
