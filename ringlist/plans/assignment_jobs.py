"""Named queries of caller assignment: mix, quotas, callers, queues, shares and the deal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.text import ustrip
from ringlist.operators import assignment, pools
from ringlist.operators.ranking import rank_rows
from ringlist.operators.assignment import DEFAULT_PER_CALLER_TARGET, RUN_SCHEMA
from ringlist.plans.common import AS_OF, sql_strip
from ringlist.plans.pool_jobs import CALLERS_SQL, WATERFALL_FILL_SQL, _POOL_SQL
from ringlist.sources.tables import Inputs
from ringlist.sources.workspace import run_folder, stage

# Highest total of the quota table.
QUOTA_TABLE_MAX = 100
# Rows each caller takes in the fixed draw that exercises the write-back of callers.
ATTACH_ROWS_PER_CALLER = 5


def _mix_sql(enabled: bool) -> str:
    flag = f"coalesce(lower({sql_strip('enabled')}) IN ('1','true','yes','y'), false)" if enabled else "true"
    return f"""
mix_rows AS (SELECT row_id, {sql_strip('source_key')} AS k, TRY_CAST({sql_strip('mix_weight')} AS DOUBLE) AS w,
                    {flag} AS en FROM source_mix),
mix_kept AS (SELECT k, arg_max(w, row_id) AS w, min(row_id) AS first FROM mix_rows
             WHERE en AND coalesce(k, '') <> '' AND w IS NOT NULL AND NOT isnan(w) AND w > 0 AND NOT isinf(w) GROUP BY k),
mix AS (SELECT (row_number() OVER (ORDER BY first))::INT AS mix_rank, k AS source_key, w / sum(w) OVER () AS weight
        FROM mix_kept)
"""


def normalize_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable weights scaled to one, without the enabled check; even PC/mobile split if none."""
    return assignment.normalize_mix(Inputs(spark, base_dir).source_mix)


NORMALIZE_MIX_SQL = f"""
WITH {_mix_sql(False)}
SELECT mix_rank, source_key, weight FROM mix
UNION ALL SELECT * FROM (VALUES (1, 'pc_th', 0.5), (2, 'mobile_th', 0.5)) d(mix_rank, source_key, weight)
WHERE NOT EXISTS (SELECT 1 FROM mix)
"""


def mix_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled sources with positive weights, scaled to sum to one, in configuration order."""
    return assignment.mix_weights(Inputs(spark, base_dir).source_mix)


MIX_WEIGHTS_SQL = f"WITH {_mix_sql(True)} SELECT mix_rank, source_key, weight AS mix_weight FROM mix"


def apportion_quotas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest-remainder quotas of each total 0..100 over the source mix."""
    mix = assignment.mix_weights(Inputs(spark, base_dir).source_mix)
    totals = mix.withColumn("total", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(QUOTA_TABLE_MAX).cast("long"))))
    return assignment.apportion(totals).select("total", "source_key", "quota")


def _quota_sql(total: str, src: str) -> str:
    return f"""
SELECT {total} AS total, source_key, mix_rank,
  (CASE WHEN {total} <= 0 THEN 0 ELSE base + CASE WHEN
     row_number() OVER (PARTITION BY {total} ORDER BY frac DESC, mix_rank) <= {total} - sum(base) OVER (PARTITION BY {total})
   THEN 1 ELSE 0 END END)::BIGINT AS quota
FROM (SELECT *, floor({total} * weight)::BIGINT AS base, {total} * weight - floor({total} * weight) AS frac FROM {src})
"""


APPORTION_QUOTAS_SQL = f"""
WITH {_mix_sql(True)}, t AS (SELECT range AS total, mix.* FROM range(0, 101), mix)
SELECT total, source_key, quota FROM ({_quota_sql('total', 't')})
"""


def available_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callers available today in roster order."""
    return assignment.available_callers(Inputs(spark, base_dir).roster)


AVAILABLE_CALLERS_SQL = f"WITH {CALLERS_SQL} SELECT row_number() OVER (ORDER BY row_id) AS caller_rank, caller, row_id FROM callers"


class _Deal:
    """Inputs of the day's deal: callers, mix (by default that of the input tables) and the capped,
    queued Non-A pool."""

    def __init__(self, spark: SparkSession, base_dir: str, mix: DataFrame | None = None):
        t = Inputs(spark, base_dir)
        folder = run_folder(spark, "deal")
        self.callers = stage(assignment.available_callers(t.roster), f"{folder}/callers")
        self.mix = assignment.mix_weights(t.source_mix) if mix is None else mix
        deduped = stage(pools.dedupe_by_phone(pools.banded_pool(t.accounts, AS_OF)), f"{folder}/deduped")
        capped = stage(pools.waterfall_fill(deduped, pools.day_target(self.callers, DEFAULT_PER_CALLER_TARGET)),
                       f"{folder}/capped")
        self.queues = stage(assignment.source_queues(capped, self.mix), f"{folder}/queues")

    def runs(self) -> DataFrame:
        return assignment.draw_runs(self.queues, self.callers, self.mix, DEFAULT_PER_CALLER_TARGET)

    def draws(self) -> DataFrame:
        return assignment.caller_draws(self.runs(), self.callers)


def equal_share_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per queue of the capped Non-A pool and the common share of every caller."""
    d = _Deal(spark, base_dir)
    return assignment.equal_share(d.queues, d.callers, d.mix, DEFAULT_PER_CALLER_TARGET)


_DEAL_SQL = f"""
{_POOL_SQL}, {CALLERS_SQL}, {_mix_sql(True)},
capped AS (SELECT p.* FROM pool p JOIN ({WATERFALL_FILL_SQL}) w ON w.row_id = p.row_id),
queued AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY band_rank, source_rank, row_id) AS queue_pos
           FROM (SELECT c.*, coalesce(m.source_key, 'shared') AS bucket FROM capped c
                 LEFT JOIN mix m ON m.source_key = {sql_strip('c.source_key')})),
params AS (SELECT k, n, CASE WHEN k > 0 THEN least(80, n // k) ELSE 0 END AS t FROM
           (SELECT (SELECT count(*) FROM callers) AS k, (SELECT count(*) FROM queued) AS n)),
sizes AS (SELECT m.mix_rank, m.source_key, m.weight, (SELECT count(*) FROM queued q WHERE q.bucket = m.source_key) AS n FROM mix m),
quotas AS ({_quota_sql('(SELECT t FROM params)', 'sizes')}),
two AS (SELECT (SELECT n FROM sizes WHERE mix_rank = 1) AS na, (SELECT n FROM sizes WHERE mix_rank = 2) AS nb,
               (SELECT quota FROM quotas WHERE mix_rank = 1) AS qa, (SELECT quota FROM quotas WHERE mix_rank = 2) AS qb,
               (SELECT source_key FROM sizes WHERE mix_rank = 1) AS ka, (SELECT source_key FROM sizes WHERE mix_rank = 2) AS kb,
               (SELECT t FROM params) AS t, (SELECT k FROM params) AS k),
ranked_callers AS (SELECT row_number() OVER (ORDER BY row_id) AS caller_rank, caller FROM callers),
cum AS (
  SELECT c.caller_rank AS i, c.caller, ka, kb,
         CASE WHEN t > 0 THEN least(na, greatest(c.caller_rank * qa, c.caller_rank * t - nb)) ELSE 0 END AS ca,
         CASE WHEN t > 0 THEN least(nb, greatest(c.caller_rank * qb, c.caller_rank * t - na)) ELSE 0 END AS cb,
         CASE WHEN t > 0 THEN greatest(0, c.caller_rank * t - na - nb) ELSE 0 END AS cs
  FROM ranked_callers c, two)
"""
# The deal in SQL uses the closed form of two weighted sources: after i callers, the rows
# taken from source a are min(n_a, max(i q_a, i T - n_b)) (b alike) and from the shared
# queue max(0, i T - n_a - n_b). It states the result for mixes of two weighted sources.

EQUAL_SHARE_TARGET_SQL = f"""
WITH {_DEAL_SQL}
SELECT bucket, count(*)::BIGINT AS rows, (SELECT t FROM params)::BIGINT AS share FROM queued GROUP BY bucket
"""


def source_queues(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deduplicated banded pool row in its source's queue, or the shared queue."""
    t = Inputs(spark, base_dir)
    deduped = pools.dedupe_by_phone(pools.banded_pool(t.accounts, AS_OF))
    q = assignment.source_queues(deduped, assignment.mix_weights(t.source_mix))
    return q.select("row_id", "bucket", "queue_pos")


SOURCE_QUEUES_SQL = f"""
WITH {_POOL_SQL}, {_mix_sql(True)}
SELECT row_id, bucket, row_number() OVER (PARTITION BY bucket ORDER BY band_rank, source_rank, row_id) AS queue_pos
FROM (SELECT p.*, coalesce(m.source_key, 'shared') AS bucket FROM pool p LEFT JOIN mix m ON m.source_key = {sql_strip('p.source_key')})
"""


def assign_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The capped pool dealt among available callers; every caller gets the common share."""
    d = _Deal(spark, base_dir)
    return assignment.attach_callers(d.queues, d.runs(), d.callers).select("row_id", "bucket", "caller")


ASSIGN_CALLERS_SQL = f"""
WITH {_DEAL_SQL}
SELECT q.row_id, q.bucket, coalesce((
  SELECT arg_min(c.caller, c.i) FROM cum c
  WHERE (q.bucket = c.ka AND c.ca >= q.queue_pos) OR (q.bucket = c.kb AND c.cb >= q.queue_pos)
     OR (q.bucket = 'shared' AND c.cs >= q.queue_pos)), '') AS caller
FROM queued q
"""


def caller_draw_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each available caller receives from each queue today."""
    return _Deal(spark, base_dir).draws().select("caller_rank", "caller", "bucket", "rows")


CALLER_DRAW_COUNTS_SQL = f"""
WITH {_DEAL_SQL},
steps AS (SELECT i, caller, ka, kb, ca - coalesce(lag(ca) OVER (ORDER BY i), 0) AS da,
                 cb - coalesce(lag(cb) OVER (ORDER BY i), 0) AS db, cs - coalesce(lag(cs) OVER (ORDER BY i), 0) AS ds FROM cum)
SELECT caller_rank, caller, bucket, rows FROM (
  SELECT i AS caller_rank, caller, ka AS bucket, da AS rows FROM steps
  UNION ALL SELECT i, caller, kb, db FROM steps
  UNION ALL SELECT i, caller, 'shared', ds FROM steps) WHERE rows > 0
"""


def _pass(spark: SparkSession, base_dir: str, col: str) -> DataFrame:
    draws = _Deal(spark, base_dir).draws()
    return draws.filter(F.col(col) > 0).select("caller_rank", "caller", "bucket", F.col(col).alias("rows"))


def quota_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """First pass: rows each caller takes from each weighted queue, up to its quota."""
    return _pass(spark, base_dir, "quota_rows")


def shortfall_top_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second pass: rows a short caller takes from the weighted queues with most rows left."""
    return _pass(spark, base_dir, "topup_rows")


def unweighted_top_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third pass: rows taken from the shared queue of unweighted and disabled sources."""
    return _pass(spark, base_dir, "shared_rows")


# Sources and weights of the three-source mix, in mix order.
THREE_SOURCES = (("pc_th", 0.5), ("mobile_th", 0.25), ("web_th", 0.25))


def pass_counts(draws: DataFrame) -> DataFrame:
    """One row for each caller, pass and queue with rows drawn: ``draw_pass`` is ``quota``, ``top_up`` or ``shared``."""
    passes = F.array(*[F.struct(F.lit(name).alias("draw_pass"), F.col(column).alias("rows"))
                       for name, column in (("quota", "quota_rows"), ("top_up", "topup_rows"), ("shared", "shared_rows"))])
    return draws.select("caller_rank", "caller", "bucket", F.inline(passes)).filter("rows > 0").select(
        "caller_rank", "caller", "draw_pass", "bucket", "rows")


def caller_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that each caller draws from each queue in each pass under a mix of three sources."""
    mix = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(THREE_SOURCES, 1)], "mix_rank int, source_key string, mix_weight double")
    return pass_counts(_Deal(spark, base_dir, mix).draws())


def attach_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """PC accounts (ranked by row_id) with the caller of a fixed draw of five rows per
    available caller in roster order; rows beyond the draw get ''."""
    t = Inputs(spark, base_dir)
    callers = assignment.available_callers(t.roster)
    pool = t.accounts.filter(ustrip("source_key") == "pc_th").withColumn("bucket", F.lit("pc_th"))
    queues = rank_rows(pool, [], "row_id", "queue_pos")
    runs = callers.agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") > 0).select(
        F.lit(1).cast("long").alias("run_first"), F.col("_k").cast("long").alias("run_count"),
        F.lit("pc_th").alias("bucket"), F.lit(ATTACH_ROWS_PER_CALLER).cast("long").alias("quota_rows"),
        F.lit(0).cast("long").alias("topup_rows"), F.lit(0).cast("long").alias("shared_rows"),
        F.lit(0).cast("long").alias("start_offset"), F.lit(ATTACH_ROWS_PER_CALLER).cast("long").alias("share"),
        F.lit(1).cast("long").alias("run_repeats"), F.col("_k").cast("long").alias("run_period"),
        (F.col("_k") * F.lit(ATTACH_ROWS_PER_CALLER)).cast("long").alias("cycle_rows"),
    ).select(*[f.name for f in RUN_SCHEMA.fields])
    return assignment.attach_callers(queues, runs, callers).select("row_id", "caller")


ATTACH_CALLERS_SQL = f"""
WITH {CALLERS_SQL}, rc AS (SELECT row_number() OVER (ORDER BY row_id) AS k, caller FROM callers),
pool AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS pos FROM accounts WHERE {sql_strip('source_key')} = 'pc_th')
SELECT p.row_id, coalesce(rc.caller, '') AS caller FROM pool p LEFT JOIN rc ON rc.k = (p.pos - 1) // 5 + 1
"""
