"""Dealing the Non-A pool among available callers.

Every caller gets exactly the common share ``T = min(max(0, target), pool // callers)``;
within it the source mix decides how many rows come from each source's queue. Leftover rows
stay unassigned (caller ``''``).

The work splits in three:

* Spark counts the queues and the callers (partial aggregates, nothing collected);
* one tiny group holding those counts is planned by :mod:`ringlist.operators.drawplan`,
  giving runs of callers that draw alike;
* Spark joins the runs back to callers and to queue positions with bucketed range joins,
  so every row learns its caller without any task holding a whole queue.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringlist.functions.text import is_blank, mix_flag, roster_flag, ustrip, usable_weight
from ringlist.operators import drawplan
from ringlist.operators.candidates import DEFAULT_SOURCES
from ringlist.operators.ranking import rank_rows

SHARED_BUCKET = "shared"
DEFAULT_PER_CALLER_TARGET = 80
# Accepted names of the roster's name column (compared trimmed and lower-cased), by priority.
ROSTER_NAME_ALIASES = ("name", "caller", "telesale")
# Accepted names of the mix's source column, by priority.
MIX_SOURCE_ALIASES = ("source_key", "source")
# Width, in caller ranks and in queue positions, of the buckets of the range joins.
RANGE_BUCKET = 1 << 16


def resolve_column(columns: Sequence[str], aliases: Sequence[str], fallback_first: bool = True) -> str | None:
    """The first column whose name, trimmed and lower-cased, equals an alias (aliases in
    priority order); else the first column when ``fallback_first``."""
    norm = {}
    for c in columns:
        norm.setdefault(c.strip().lower(), c)
    for a in aliases:
        if a in norm:
            return norm[a]
    return columns[0] if (fallback_first and columns) else None


def available_callers(roster: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Callers available today in roster order: ``caller_rank`` (1-based), ``caller`` (the
    trimmed name) and ``row_id``. Blank names are skipped; a roster without an availability
    column makes everyone available. A repeated name keeps both ranks and both shares."""
    name_col = resolve_column([c for c in roster.columns if c != order_col], ROSTER_NAME_ALIASES)
    flag_col = resolve_column(roster.columns, ("available",), fallback_first=False)
    df = roster.select(F.col(order_col).cast("long").alias("row_id"), ustrip(F.col(f"`{name_col}`")).alias("caller"),
                       (roster_flag(F.col(f"`{flag_col}`")) if flag_col else F.lit(True)).alias("_flag"))
    df = df.filter(~is_blank("caller") & F.col("_flag")).drop("_flag")
    return rank_rows(df, [], "row_id", "caller_rank").select("caller_rank", "caller", "row_id")


def _mix_rows(source_mix: DataFrame, require_enabled: bool) -> DataFrame:
    key_col = resolve_column([c for c in source_mix.columns if c != "row_id"], MIX_SOURCE_ALIASES)
    df = source_mix.select(
        F.col("row_id").cast("long").alias("row_id"),
        ustrip(F.col(f"`{key_col}`")).alias("source_key"),
        usable_weight(F.col("mix_weight")).alias("_w"),
        (mix_flag(F.col("enabled")) if (require_enabled and "enabled" in source_mix.columns) else F.lit(True)).alias("_on"),
    )
    return df.filter(F.col("_on") & ~is_blank("source_key") & F.col("_w").isNotNull())


def _scaled(kept: DataFrame, out_col: str) -> DataFrame:
    """Last weight and first position per key, ranked by position, scaled to sum 1 (summed in
    position order). The mix is a configuration table of a few rows."""
    per_key = kept.groupBy("source_key").agg(
        F.max_by("_w", "row_id").alias("_w"), F.min("row_id").alias("_first")
    )
    ordered = Window.orderBy("_first")
    ranked = per_key.withColumn("mix_rank", F.row_number().over(ordered).cast("int"))
    total = F.sum("_w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.withColumn(out_col, F.col("_w") / total).select("mix_rank", "source_key", out_col)


def mix_weights(source_mix: DataFrame) -> DataFrame:
    """Enabled sources with a finite positive weight, trimmed, the last weight and first
    position of a repeated key, scaled to sum 1: ``mix_rank``, ``source_key``, ``mix_weight``.
    With no usable row the result is empty (no mix)."""
    return _scaled(_mix_rows(source_mix, True), "mix_weight")


def normalize_mix(source_mix: DataFrame, defaults: Sequence[str] = DEFAULT_SOURCES, enabled_only: bool = False) -> DataFrame:
    """Like :func:`mix_weights`, by default without the enabled check, and with an even split over
    ``defaults`` when no usable weight remains: ``mix_rank``, ``source_key``, ``weight``."""
    kept = _scaled(_mix_rows(source_mix, enabled_only), "weight").withColumn("_default", F.lit(False))
    spark = source_mix.sparkSession
    even = spark.createDataFrame(
        [(i + 1, s, 1.0 / len(defaults), True) for i, s in enumerate(defaults)],
        "mix_rank int, source_key string, weight double, _default boolean",
    )
    both = kept.unionByName(even)
    real = F.count_if(~F.col("_default")).over(Window.partitionBy(F.lit(1)))
    return both.withColumn("_real", real).filter(F.col("_default") == (F.col("_real") == 0)).select(
        "mix_rank", "source_key", "weight"
    )


def apportion(mix: DataFrame, weight_col: str = "mix_weight", total_col: str = "total") -> DataFrame:
    """Largest-remainder quotas for each ``total`` present on the rows of ``mix`` (one row per
    total and source): ``floor(total * w)`` in doubles, plus a seat for each of the
    ``total - sum(floors)`` largest fractional parts, ties to the earlier ``mix_rank``."""
    ideal = F.col(total_col).cast("double") * F.col(weight_col)
    df = mix.withColumn("_base", F.floor(ideal).cast("long")).withColumn("_frac", ideal - F.floor(ideal))
    per_total = Window.partitionBy(total_col)
    spare = F.col(total_col) - F.sum("_base").over(per_total)
    seat = F.row_number().over(Window.partitionBy(total_col).orderBy(F.col("_frac").desc(), F.col("mix_rank")))
    quota = F.when(F.col(total_col) <= 0, F.lit(0)).otherwise(
        F.col("_base") + F.when(seat <= spare, F.lit(1)).otherwise(F.lit(0))
    )
    return df.withColumn("quota", quota.cast("long")).drop("_base", "_frac")


def source_queues(pool: DataFrame, mix: DataFrame, order_cols: Sequence[str] = ("band_rank", "source_rank"),
                  unique_col: str = "row_id", source_col: str = "source_key") -> DataFrame:
    """Put each pool row in its source's first-in-first-out queue (``bucket`` = the trimmed
    source when the mix weights it) or the shared queue, with ``queue_pos`` the 1-based rank
    in pool order inside the queue. Disabled and unlisted sources share one queue."""
    keys = mix.select(F.col("source_key").alias("_mix_key"))
    src = ustrip(F.col(source_col))
    tagged = pool.withColumn("_src", src)
    joined = tagged.join(keys, tagged["_src"] == keys["_mix_key"], "left")
    bucketed = joined.withColumn("bucket", F.coalesce(F.col("_mix_key"), F.lit(SHARED_BUCKET))).drop("_src", "_mix_key")
    return rank_rows(bucketed, list(order_cols), unique_col, "queue_pos", partition_cols=["bucket"])


def equal_share(queues: DataFrame, callers: DataFrame, mix: DataFrame,
                per_caller_target: int = DEFAULT_PER_CALLER_TARGET) -> DataFrame:
    """One row per non-empty queue: ``bucket``, ``rows`` and the common ``share``
    ``min(max(0, target), pool rows // callers)`` (0 with no callers)."""
    counts = queues.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    k = callers.agg(F.count(F.lit(1)).alias("rows")).withColumn("bucket", F.lit(None).cast("string"))
    both = counts.withColumn("_kind", F.lit("queue")).unionByName(k.withColumn("_kind", F.lit("callers")))
    whole = Window.partitionBy(F.lit(1))
    pool_rows = F.sum(F.when(F.col("_kind") == "queue", F.col("rows"))).over(whole)
    n_callers = F.max(F.when(F.col("_kind") == "callers", F.col("rows"))).over(whole)
    share = F.when(n_callers > 0, F.least(F.lit(max(0, int(per_caller_target))), F.floor(pool_rows / n_callers))).otherwise(0)
    return both.withColumn("share", share.cast("long")).filter(F.col("_kind") == "queue").select(
        "bucket", F.col("rows").cast("long"), "share"
    )


RUN_SCHEMA = T.StructType([
    T.StructField("run_first", T.LongType()),
    T.StructField("run_count", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("quota_rows", T.LongType()),
    T.StructField("topup_rows", T.LongType()),
    T.StructField("shared_rows", T.LongType()),
    T.StructField("start_offset", T.LongType()),
    T.StructField("share", T.LongType()),
    T.StructField("run_repeats", T.LongType()),
    T.StructField("run_period", T.LongType()),
    T.StructField("cycle_rows", T.LongType()),
])


def _plan_group(per_caller_target: int):
    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        queues = pdf[pdf["_kind"] == "queue"]
        weighted = queues[queues["mix_rank"].notna()].sort_values("mix_rank")
        shared = int(queues.loc[queues["mix_rank"].isna(), "rows"].sum())
        k = int(pdf.loc[pdf["_kind"] == "callers", "rows"].sum())
        sizes = [int(x) for x in weighted["rows"]]
        weights = [float(x) for x in weighted["weight"]]
        names = list(weighted["bucket"])
        share = min(max(0, int(per_caller_target)), (sum(sizes) + shared) // k) if k > 0 else 0
        quotas = drawplan.hamilton(share, weights)
        rows = []
        for run in drawplan.plan_runs(sizes, quotas, shared, share, k):
            for i, name in enumerate(names):
                if run.draw.base[i] + run.draw.topup[i] > 0:
                    rows.append((run.first, run.count, name, run.draw.base[i], run.draw.topup[i], 0, run.taken[i], share,
                                 run.repeats, run.period, run.cycle[i]))
            if run.draw.shared > 0:
                rows.append((run.first, run.count, SHARED_BUCKET, 0, 0, run.draw.shared, run.shared_taken, share,
                             run.repeats, run.period, run.cycle_shared))
        return pd.DataFrame(rows, columns=[f.name for f in RUN_SCHEMA.fields])

    return plan


def draw_runs(queues: DataFrame, callers: DataFrame, mix: DataFrame,
              per_caller_target: int = DEFAULT_PER_CALLER_TARGET) -> DataFrame:
    """Runs of callers that draw alike: per run and queue, the rows each caller of the run
    takes in the quota, top-up and shared passes, and the queue rows drawn before the run.
    A run covers callers ``run_first + k * run_period + i`` for ``k < run_repeats`` and
    ``i < run_count``; each repetition advances the queue by ``cycle_rows``.

    The input of the plan is one small group: a row per queue (size, mix rank, weight) and
    one with the caller count. Weighted queues with no rows still take part."""
    counts = queues.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    w = mix.select(F.col("source_key").alias("bucket"), "mix_rank", F.col("mix_weight").alias("weight"))
    per_queue = w.join(counts, "bucket", "full").select(
        "bucket", F.col("mix_rank").cast("double"), F.col("weight").cast("double"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), F.lit("queue").alias("_kind"),
    )
    k = callers.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(None).cast("string").alias("bucket"), F.lit(None).cast("double").alias("mix_rank"),
        F.lit(None).cast("double").alias("weight"), "rows", F.lit("callers").alias("_kind"),
    )
    inputs = per_queue.unionByName(k).withColumn("_plan", F.lit(0))
    return inputs.groupBy("_plan").applyInPandas(_plan_group(per_caller_target), RUN_SCHEMA)


def _spread(df: DataFrame, lo: str, hi: str, width: int, out: str) -> DataFrame:
    """Repeat each row once for every ``width``-wide bucket that ``[lo, hi]`` touches."""
    first = F.floor(F.col(lo) / width).cast("long")
    last = F.floor(F.col(hi) / width).cast("long")
    return df.withColumn(out, F.explode(F.sequence(first, last)))


def caller_draws(runs: DataFrame, callers: DataFrame) -> DataFrame:
    """Per (caller, queue) with at least one row: ``caller_rank``, ``caller``, ``bucket``,
    the rows of each pass, their total ``rows`` and the queue positions ``lo``..``hi`` taken.

    Callers are matched to runs by rank with a bucketed range join; within a repeated run a
    caller belongs to it when its place in the cycle falls inside the run."""
    last = F.col("run_first") + (F.col("run_repeats") - 1) * F.col("run_period") + F.col("run_count") - 1
    r = _spread(runs.withColumn("_last", last), "run_first", "_last", RANGE_BUCKET, "_b")
    c = callers.withColumn("_b", F.floor(F.col("caller_rank") / RANGE_BUCKET).cast("long"))
    since = c["caller_rank"] - r["run_first"]
    cond = (c["_b"] == r["_b"]) & c["caller_rank"].between(r["run_first"], r["_last"]) & (F.pmod(since, r["run_period"]) < r["run_count"])
    j = c.join(r, cond, "inner")
    per = F.col("quota_rows") + F.col("topup_rows") + F.col("shared_rows")
    since = F.col("caller_rank") - F.col("run_first")
    repetition = F.floor(since / F.col("run_period"))
    lo = F.col("start_offset") + repetition * F.col("cycle_rows") + F.pmod(since, F.col("run_period")) * per + 1
    return j.select(
        "caller_rank", "caller", "bucket", "quota_rows", "topup_rows", "shared_rows",
        per.alias("rows"), lo.alias("lo"), (lo + per - 1).alias("hi"),
    )


def attach_callers(queues: DataFrame, runs: DataFrame, callers: DataFrame) -> DataFrame:
    """Every queue row with ``caller``: the trimmed name of the caller who draws it, or ``''``.

    A row ``o = p - start_offset - 1`` places after a run's start belongs to repetition
    ``o // cycle_rows`` and, inside it, to the run's caller number ``(o % cycle_rows) //
    rows_per_caller`` when ``o % cycle_rows`` falls inside the run's share of the cycle.
    Rows and run intervals meet in a bucketed range join on queue position, then the caller
    rank is looked up by equality. A row that nobody draws looks up a negative rank of its own, so
    the many unassigned rows don't meet in one task."""
    per = F.col("quota_rows") + F.col("topup_rows") + F.col("shared_rows")
    hi = F.col("start_offset") + (F.col("run_repeats") - 1) * F.col("cycle_rows") + per * F.col("run_count")
    r = runs.select(
        F.col("bucket").alias("_rbucket"), "run_first", "start_offset", per.alias("_per"),
        (per * F.col("run_count")).alias("_span"), "run_period", "cycle_rows",
        (F.col("start_offset") + 1).alias("_lo"), hi.alias("_hi"),
    )
    r = _spread(r, "_lo", "_hi", RANGE_BUCKET, "_b")
    q = queues.withColumn("_b", F.floor(F.col("queue_pos") / RANGE_BUCKET).cast("long"))
    into = q["queue_pos"] - r["start_offset"] - 1
    cond = ((q["_b"] == r["_b"]) & (q["bucket"] == r["_rbucket"]) & q["queue_pos"].between(r["_lo"], r["_hi"])
            & (F.pmod(into, r["cycle_rows"]) < r["_span"]))
    j = q.join(r, cond, "left")
    into = F.col("queue_pos") - F.col("start_offset") - 1
    rank = (F.col("run_first") + F.floor(into / F.col("cycle_rows")) * F.col("run_period")
            + F.floor(F.pmod(into, F.col("cycle_rows")) / F.col("_per")))
    j = j.withColumn("_caller_rank", F.coalesce(rank.cast("long"), -F.col("queue_pos"))).drop(
        "_rbucket", "run_first", "start_offset", "_per", "_span", "run_period", "cycle_rows", "_lo", "_hi", "_b")
    names = callers.select(F.col("caller_rank").alias("_caller_rank"), F.col("caller").alias("_caller"))
    out = j.join(names, "_caller_rank", "left")
    return out.withColumn("caller", F.coalesce(F.col("_caller"), F.lit(""))).drop("_caller_rank", "_caller")


def assign_callers(pool: DataFrame, callers: DataFrame, mix: DataFrame,
                   per_caller_target: int = DEFAULT_PER_CALLER_TARGET,
                   order_cols: Sequence[str] = ("band_rank", "source_rank")) -> DataFrame:
    """All pool rows, each with its ``bucket``, ``queue_pos`` and ``caller`` (``''`` when
    unassigned). Callers are ``available_callers`` rows; ``mix`` is ``mix_weights``."""
    queues = source_queues(pool, mix, order_cols)
    runs = draw_runs(queues, callers, mix, per_caller_target)
    return attach_callers(queues, runs, callers)
