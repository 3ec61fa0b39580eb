"""Candidate pools: per-source band scans, the stacked pool, deduplication by phone,
the uncapped hot pool and the waterfall-capped Non-A pool.

The pool order ``ORD`` is ``(band_rank, source_rank, row_id)``: earlier bands first, then
source priority, then load order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE
from ringlist.functions.text import ustrip
from ringlist.operators.candidates import (
    DEFAULT_SOURCES,
    activity_prefilter,
    prepare_candidates,
    source_rank,
    with_inactive_days,
)
from ringlist.operators.ranking import first_per_key, rank_rows

ORD = ("band_rank", "source_rank", "row_id")
# Columns every candidate scan returns, in order.
CANDIDATE_COLUMNS = ("row_id", "username", "phone", "source_key", "last_login", "last_seen",
                     "reward_tier", "tier", "ark_gem_balance", "window_label")
# Daily Non-A capacity when no caller is available.
NO_CALLER_TARGET = 100_000
# Ranges of load keys that a pass over the pool counts to find where the cap falls.
CAP_CELLS = 1024


def candidate_scan(accounts: DataFrame, bands: DataFrame, source: str, band_label: str,
                   as_of: dt.date | str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accounts of one source (trimmed ``source_key`` equal to ``source``) whose inactive days
    fall in the named band's range, in the standard candidate columns, tagged with the source
    and band label. Repeated accounts stay repeated.

    The band's limits are read from the band table with a one-row lookup and also applied as
    a raw-timestamp predicate, so the Parquet scan prunes row groups."""
    band = bands.filter(F.col("window_label") == F.lit(band_label)).select("min_days", "max_days").limit(1).collect()
    if not band:
        return accounts.limit(0).withColumn("window_label", F.lit(band_label)).select(*CANDIDATE_COLUMNS)
    lo, hi = band[0]["min_days"], band[0]["max_days"]
    types = dict((f.name, f.dataType.simpleString()) for f in accounts.schema.fields)
    df = accounts.filter(ustrip("source_key") == F.lit(source))
    if types.get("last_login") == "timestamp_ntz" and types.get("last_seen") == "timestamp_ntz":
        df = df.filter(activity_prefilter(int(lo), None if hi is None else int(hi), as_of))
    df = with_inactive_days(df, as_of, zone)
    inside = F.col("inactive_days") >= F.lit(lo)
    if hi is not None:
        inside = inside & (F.col("inactive_days") <= F.lit(hi))
    df = df.filter(inside)
    return df.withColumn("source_key", F.lit(source)).withColumn("window_label", F.lit(band_label)).select(*CANDIDATE_COLUMNS)


def union_pools(pools: Sequence[tuple[int, int, DataFrame]]) -> DataFrame:
    """Stack ``(band_rank, source_rank, pool)`` triples by column name into one pool that
    carries its ranks, so the stacking order survives as data. Empty pools add nothing."""
    stamped = [p.withColumn("band_rank", F.lit(b).cast("int")).withColumn("source_rank", F.lit(s).cast("int"))
               for b, s, p in pools]
    out = stamped[0]
    for p in stamped[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def banded_pool(accounts: DataFrame, as_of: dt.date | str, aliases: DataFrame | None = None,
                sources: Sequence[str] = DEFAULT_SOURCES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Prepared candidates that fall in one of the fixed bands (3+ inactive days)."""
    types = dict((f.name, f.dataType.simpleString()) for f in accounts.schema.fields)
    src = accounts
    if types.get("last_login") == "timestamp_ntz" and types.get("last_seen") == "timestamp_ntz":
        src = src.filter(activity_prefilter(3, None, as_of))
    return prepare_candidates(src, as_of, aliases, sources, zone).filter(F.col("band_rank").isNotNull())


def dedupe_by_phone(pool: DataFrame, key: str = "phone_key", order: Sequence[str] = ORD) -> DataFrame:
    """One row per phone key: the first in ``order`` (earliest band, then source priority,
    then load order). Null or empty keys form one group like any other."""
    return first_per_key(pool, [key], list(order))


def hot_pool(pool: DataFrame, key: str = "phone_key") -> DataFrame:
    """Hot-band rows of all sources, one per phone key by (source_rank, row_id), uncapped,
    regardless of tier, numbered ``position`` in that order."""
    hot = pool.filter(F.col("band_rank") == F.lit(0))
    kept = first_per_key(hot, [key], ["source_rank", "row_id"])
    return rank_rows(kept, ["source_rank"], "row_id", "position")


def rank_pool(pool: DataFrame, out_col: str = "position") -> DataFrame:
    """Number a pool 1..n in ``ORD`` without gaps."""
    return rank_rows(pool, ["band_rank", "source_rank"], "row_id", out_col)


def up_to_cap(pool: DataFrame, target: int) -> DataFrame:
    """Rows of ``pool`` among which its first ``target`` rows in ``ORD`` are, and few more.

    Rows are counted by band and source, then by ranges of the load key where the cap falls, in ever
    narrower ranges until what is left beyond the cap is small next to it. Only counts reach the
    driver. Each pass reads three columns of the pool, so the pool should be a stored table."""
    groups = sorted(pool.groupBy("band_rank", "source_rank").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("lo"), F.max("row_id").alias("hi")).collect())
    missing = target
    for band, source, rows, lo, hi in groups:
        if rows >= missing:
            break
        missing -= rows
    else:
        return pool
    here = (F.col("band_rank") == band) & (F.col("source_rank") == source)
    while rows - missing > max(CAP_CELLS, target // 10) and lo < hi:
        width = (hi - lo) // CAP_CELLS + 1
        cell = F.expr(f"(row_id - {lo}L) div {width}L")
        counts = pool.filter(here & F.col("row_id").between(lo, hi)).groupBy(cell.alias("cell")).count().collect()
        for number, rows in sorted(counts):
            if rows >= missing:
                break
            missing -= rows
        lo, hi = lo + number * width, min(hi, lo + (number + 1) * width - 1)
    earlier = (F.col("band_rank") < band) | ((F.col("band_rank") == band) & (F.col("source_rank") < source))
    return pool.filter(earlier | (here & (F.col("row_id") <= hi)))


def waterfall_fill(deduped: DataFrame, target: int | DataFrame) -> DataFrame:
    """The first ``target`` rows of a deduplicated pool in ``ORD`` (all rows if fewer), numbered
    ``position``.

    Adding bands one by one until the target is met and keeping the first ``target`` rows
    selects exactly these rows, because a later band never displaces an earlier row. Only rows up
    to where the cap falls are ranked (:func:`up_to_cap`), and the cap is a filter on that distributed
    rank, not a single-task ``limit``. ``target`` may be a number or a one-row DataFrame with a
    ``target`` column."""
    if isinstance(target, DataFrame):
        target = target.first()["target"]
    return rank_pool(up_to_cap(deduped, int(target))).filter(F.col("position") <= F.lit(int(target)))


def day_target(callers: DataFrame, per_caller_target: int) -> DataFrame:
    """One-row ``target``: available callers x ``max(1, per_caller_target)``, or the
    no-caller default when nobody is available."""
    per = max(1, int(per_caller_target))
    k = callers.agg(F.count(F.lit(1)).alias("k"))
    return k.select(
        F.when(F.col("k") > 0, F.col("k") * F.lit(per)).otherwise(F.lit(NO_CALLER_TARGET)).cast("long").alias("target")
    )


def band_fill_counts(pool: DataFrame, bands: DataFrame, target: int, key: str = "phone_key") -> DataFrame:
    """Cumulative distinct phone keys after each band is added, before any cap, for bands up
    to and including the first whose total meets ``target`` (all if none does). Bands without
    rows still appear."""
    first_band = pool.groupBy(key).agg(F.min("band_rank").alias("band_rank"))
    per_band = first_band.groupBy("band_rank").agg(F.count(F.lit(1)).alias("_new"))
    all_bands = bands.select(F.col("band_rank").cast("int"), "window_label")
    joined = all_bands.join(per_band, "band_rank", "left").fillna(0, ["_new"])
    w = Window.orderBy("band_rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = joined.withColumn("cumulative_phones", F.sum("_new").over(w).cast("long"))
    prev = F.lag("cumulative_phones").over(Window.orderBy("band_rank"))
    flagged = cum.withColumn("_prev", prev)
    kept = flagged.filter(F.col("_prev").isNull() | (F.col("_prev") < F.lit(int(target))))
    return kept.select("band_rank", "window_label", "cumulative_phones")


def band_priority_order(df: DataFrame) -> DataFrame:
    """Rank every labelled row by band priority (unknown labels rank 9999 and go last), then
    load order, into ``position``."""
    return rank_rows(df, ["band_rank"], "row_id", "position")


def table_banded_pool(accounts: DataFrame, aliases: DataFrame | None, bands: DataFrame, as_of: dt.date | str,
                      sources: Sequence[str] = DEFAULT_SOURCES, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Prepared candidates placed in the user-edited band table (rows in no band dropped),
    with sources mapped through the alias table. The smallest band start is looked up in the
    (small) band table and applied as a raw-timestamp predicate the scan can use."""
    from ringlist.operators.bands import classify_with_table

    types = dict((f.name, f.dataType.simpleString()) for f in accounts.schema.fields)
    src = accounts
    if types.get("last_login") == "timestamp_ntz" and types.get("last_seen") == "timestamp_ntz":
        lowest = bands.agg(F.min("min_days")).first()[0]
        if lowest is not None:
            src = src.filter(activity_prefilter(int(lowest), None, as_of))
    return classify_with_table(prepare_candidates(src, as_of, aliases, sources, zone), bands, how="inner")
