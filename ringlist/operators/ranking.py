"""Ordered operations that scale: global ranks without a single-task window, and
"first row per key" without shipping whole groups.

Row order is part of the meaning of the lists: it decides which duplicate survives, which
rows fit under the cap and which caller gets each row. It is always carried as explicit
columns ending in a unique load key, never as physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Unique-key values per ranking chunk. A chunk is ranked inside one task, so this bounds
# the rows a single task sorts (load keys are dense, so a chunk holds about this many rows).
DEFAULT_CHUNK_WIDTH = 1 << 20
# Chunk numbers whose sizes one task adds up. With sparse keys a chunk may hold a single row; 64-bit
# keys still make at most 2^22 chunks for each task, and as many totals of them.
CHUNKS_TOGETHER = 1 << 22


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def rank_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    unique_col: str,
    out_col: str = "position",
    partition_cols: Sequence[str] = (),
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add a gap-free 1-based rank by ``(*order_cols, unique_col)`` within ``partition_cols``.

    ``Window.orderBy`` without a partition moves every row into one task. Instead rows are
    cut into chunks by ``(*partition_cols, *order_cols, floor(unique_col / chunk_width))``;
    each chunk is ranked in its own task, and running sums over the chunk sizes, first within
    stretches of chunks and then over the stretches, give each chunk its offset. Ranks depend only on the values, never on how the
    input is partitioned. ``order_cols`` should have few distinct values; ``unique_col``
    must be unique within a partition group.
    """
    order_cols = list(order_cols)
    partition_cols = list(partition_cols)
    chunked = df.withColumn("_chunk", F.floor(F.col(unique_col) / F.lit(chunk_width)).cast("long"))
    chunk_keys = [*partition_cols, *order_cols, "_chunk"]

    within = Window.partitionBy(*chunk_keys).orderBy(F.col(unique_col).asc_nulls_first())
    ranked = chunked.withColumn("_local", F.row_number().over(within))
    # Sizes come from the ranked rows, so both branches share the one shuffle by chunk (Spark
    # reuses the exchange) and the input plan runs once.
    sizes = ranked.groupBy(*chunk_keys).agg(F.max("_local").alias("_size"))
    sizes = sizes.withColumn("_stretch", F.floor(F.col("_chunk") / F.lit(CHUNKS_TOGETHER)))
    stretch_keys = [*partition_cols, *order_cols, "_stretch"]

    def earlier(keys: Sequence[str], order: Sequence[str]):
        return Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1)

    totals = sizes.groupBy(*stretch_keys).agg(F.sum("_size").alias("_total")).withColumn(
        "_before", F.coalesce(F.sum("_total").over(earlier(partition_cols, [*order_cols, "_stretch"])), F.lit(0)))
    totals = totals.select(*[F.col(c).alias(f"_s_{c}") for c in stretch_keys], "_before")
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier(stretch_keys, ["_chunk"])), F.lit(0)))
    cond = F.lit(True)
    for c in stretch_keys:
        cond = cond & sizes[c].eqNullSafe(totals[f"_s_{c}"])
    offsets = sizes.join(totals, cond).select(
        *[F.col(c).alias(f"_k_{c}") for c in chunk_keys], (F.col("_offset") + F.col("_before")).cast("long").alias("_offset"))

    cond = F.lit(True)
    for c in chunk_keys:
        cond = cond & ranked[c].eqNullSafe(offsets[f"_k_{c}"])
    joined = ranked.join(offsets, cond, "inner")
    out = joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
    return out.drop("_chunk", "_local", "_offset", *[f"_k_{c}" for c in chunk_keys])


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first by ``order_cols`` (which must end in a unique column).

    Written as ``min(struct(order..., payload...))`` so Spark combines map-side before the
    shuffle: a key held by a third of all rows still sends one row per map task. Each column is
    sent once. Null keys form one group. The result has the input's columns.
    """
    key_cols = list(key_cols)
    order_cols = [c for c in order_cols if c not in key_cols]
    payload = [*order_cols, *[c for c in df.columns if c not in key_cols and c not in order_cols]]
    agg = df.groupBy(*key_cols).agg(F.min(F.struct(*payload)).alias("_first"))
    return agg.select(*key_cols, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(*df.columns)
