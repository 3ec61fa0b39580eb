"""Connected components of large graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlist.sources.workspace import stage

# Links that one task joins to components, on average.
TOGETHER = 1 << 20


def _joined(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
    """Each node of some links, and the smallest node that it reaches through them."""
    nodes, at = np.unique(np.concatenate([links["a"], links["b"]]), return_inverse=True)
    a, b = at[: len(links)], at[len(links) :]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
    return pd.DataFrame({"a": nodes, "b": nodes[label]})


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of an undirected graph of links (a, b): the smallest node reachable.

    Links are first joined in groups of bounded size, which replaces each group by a link from every
    node to its smallest. With one group that is the answer. Otherwise labels spread along the
    groups' links and then jump to their label's label, so the rounds grow with the logarithm of a
    long chain. Each round is a written table."""
    links = stage(links.select("a", "b"), f"{folder}/given")
    groups = 1 + links.count() // TOGETHER
    links = stage(links.groupBy(F.pmod(F.xxhash64("a"), F.lit(groups)).alias("group")).applyInPandas(_joined, "a long, b long"), f"{folder}/joined")
    if groups == 1:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), f"{folder}/labels-0")
    turn, moved = 0, 1
    while moved:
        turn += 1
        spread = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("seen")))
        best = labels.join(spread, "node").select("node", F.col("label").alias("old"), F.least("label", "seen").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("higher"))
        best = stage(best.join(above, "label").select("node", "old", F.least("label", "higher").alias("label")), f"{folder}/labels-{turn}")
        moved = best.filter("label <> old").limit(1).count()
        labels = best.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))
