"""Named queries over candidate pools: scans, stacking, deduplication, ranking and the cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.phones import phone_digits, phone_key
from ringlist.functions.text import ustrip
from ringlist.operators import pools
from ringlist.operators.assignment import DEFAULT_PER_CALLER_TARGET, available_callers
from ringlist.operators.bands import classify_with_table
from ringlist.operators.candidates import DEFAULT_BANDS, UNKNOWN_BAND_RANK, canonical_source, is_tier_a, with_inactive_days
from ringlist.operators.ranking import first_per_key, rank_rows
from ringlist.plans.common import AS_OF, sql_band_rank, sql_canonical, sql_digits, sql_inactive, sql_phone_key, sql_source_rank, sql_strip
from ringlist.sources.tables import Inputs
from ringlist.sources.workspace import run_folder, stage

# Standard error of the approximate distinct count; the report promises 5% for every group.
APPROX_RSD = 0.01


def _banded(spark: SparkSession, base_dir: str, aliases: bool = False) -> DataFrame:
    t = Inputs(spark, base_dir)
    return pools.banded_pool(t.accounts, AS_OF, t.source_aliases if aliases else None)


# Deduplicated banded pool in SQL: first row per phone key in band, source, load order.
_POOL_SQL = f"""
pool AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY band_rank, source_rank, row_id) AS rn
    FROM (SELECT *, {sql_phone_key('phone')} AS phone_key, {sql_source_rank('source_key')} AS source_rank,
                 ({sql_band_rank('d')})::INT AS band_rank
          FROM (SELECT *, {sql_inactive()} AS d FROM accounts))
    WHERE band_rank IS NOT NULL) WHERE rn = 1)
"""


def candidate_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """PC accounts in the Hot Lead band, tagged with source and band."""
    t = Inputs(spark, base_dir)
    return pools.candidate_scan(t.accounts, t.bands, "pc_th", "Hot Lead", AS_OF)


CANDIDATE_SCAN_SQL = f"""
SELECT row_id, username, phone, 'pc_th' AS source_key, last_login, last_seen, reward_tier, tier, ark_gem_balance,
       'Hot Lead' AS window_label
FROM accounts WHERE {sql_strip('source_key')} = 'pc_th' AND {sql_inactive()} BETWEEN 3 AND 7
"""


def union_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    """PC and mobile band pools stacked in band then source order, numbered by position.

    One scan yields every (band, source) pool as ranks on the rows, which is what stacking
    the per-source, per-band pools produces, without scanning the table once per pool."""
    p = _banded(spark, base_dir).filter(F.col("source_rank") < 2)
    return pools.rank_pool(p).select("position", "row_id", "band_rank", "source_rank")


UNION_POOLS_SQL = f"""
SELECT row_number() OVER (ORDER BY band_rank, source_rank, row_id) AS position, row_id, band_rank, source_rank FROM (
  SELECT row_id, ({sql_band_rank('d')})::INT AS band_rank, ({sql_source_rank('source_key')})::INT AS source_rank
  FROM (SELECT *, {sql_inactive()} AS d FROM accounts))
WHERE band_rank IS NOT NULL AND source_rank < 2
"""


def dedupe_by_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """One banded candidate per phone key: earliest band, then source priority, then load order."""
    return pools.dedupe_by_phone(_banded(spark, base_dir)).select("phone_key", "row_id", "band_rank")


DEDUPE_BY_PHONE_SQL = f"WITH {_POOL_SQL} SELECT phone_key, row_id, band_rank FROM pool"


def hot_pool(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot-band accounts of all sources, one per phone key, uncapped, regardless of tier."""
    return pools.hot_pool(_banded(spark, base_dir)).select("position", "row_id", "phone_key")


HOT_POOL_SQL = f"""
SELECT row_number() OVER (ORDER BY source_rank, row_id) AS position, row_id, phone_key FROM (
  SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY source_rank, row_id) AS rn FROM (
    SELECT row_id, {sql_phone_key('phone')} AS phone_key, {sql_source_rank('source_key')} AS source_rank
    FROM accounts WHERE {sql_inactive()} BETWEEN 3 AND 7)) WHERE rn = 1
"""


def serial_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free list numbers 1..n of the deduplicated banded pool in priority order."""
    deduped = pools.dedupe_by_phone(_banded(spark, base_dir))
    return pools.rank_pool(deduped, "serial_no").select("serial_no", "row_id")


SERIAL_NUMBER_SQL = f"WITH {_POOL_SQL} SELECT row_number() OVER (ORDER BY band_rank, source_rank, row_id) AS serial_no, row_id FROM pool"


def band_priority_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account labelled from the band table ('Unknown' when in no band) and ranked by
    band priority, unknown labels last."""
    t = Inputs(spark, base_dir)
    a = with_inactive_days(t.accounts, AS_OF)
    labelled = classify_with_table(a, t.bands, how="left")
    label = F.coalesce(F.col("window_label"), F.lit("Unknown"))
    rank = (F.when(label == "Hot Lead", 0).when(label == "Cold", 1).when(label == "Hibernated", 2)
            .otherwise(UNKNOWN_BAND_RANK).cast("int"))
    df = labelled.withColumn("window_label", label).withColumn("band_rank", rank)
    return pools.band_priority_order(df).select("position", "row_id", "window_label", "band_rank")


BAND_PRIORITY_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY band_rank, row_id) AS position, row_id, window_label, band_rank FROM (
  SELECT a.row_id, coalesce(b.window_label, 'Unknown') AS window_label,
         (CASE coalesce(b.window_label, 'Unknown') WHEN 'Hot Lead' THEN 0 WHEN 'Cold' THEN 1 WHEN 'Hibernated' THEN 2
          ELSE 9999 END)::INT AS band_rank
  FROM (SELECT row_id, {sql_inactive()} AS d FROM accounts) a
  LEFT JOIN bands b ON a.d >= b.min_days AND (b.max_days IS NULL OR a.d <= b.max_days))
"""


def waterfall_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Non-A pool: the first callers x 80 deduplicated banded rows in priority order."""
    t = Inputs(spark, base_dir)
    deduped = stage(pools.dedupe_by_phone(_banded(spark, base_dir)), f"{run_folder(spark, 'waterfall')}/deduped")
    target = pools.day_target(available_callers(t.roster), DEFAULT_PER_CALLER_TARGET)
    return pools.waterfall_fill(deduped, target).select("position", "row_id", "band_rank")


def _sql_callers() -> str:
    t = f"lower({sql_strip('available')})"
    flag = (f"coalesce({t} IN ('1','true','yes','y','1.0','t') OR "
            f"coalesce(NOT isnan(TRY_CAST({sql_strip('available')} AS DOUBLE)) AND TRY_CAST({sql_strip('available')} AS DOUBLE) <> 0, false), false)")
    return f"callers AS (SELECT row_id, {sql_strip('name')} AS caller FROM roster WHERE coalesce({sql_strip('name')}, '') <> '' AND {flag})"


CALLERS_SQL = _sql_callers()

WATERFALL_FILL_SQL = f"""
WITH {_POOL_SQL}, {CALLERS_SQL},
ranked AS (SELECT row_number() OVER (ORDER BY band_rank, source_rank, row_id) AS position, row_id, band_rank FROM pool)
SELECT * FROM ranked WHERE position <= (SELECT CASE WHEN count(*) > 0 THEN count(*) * 80 ELSE 100000 END FROM callers)
"""


def band_fill_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative distinct phones after each band, up to the first meeting 100,000."""
    bands = spark.createDataFrame([b[:2] for b in DEFAULT_BANDS], "band_rank int, window_label string")
    return pools.band_fill_counts(_banded(spark, base_dir), bands, pools.NO_CALLER_TARGET)


BAND_FILL_COUNTS_SQL = f"""
WITH {_POOL_SQL},
per AS (SELECT band_rank, count(*) AS n FROM pool GROUP BY band_rank),
cum AS (SELECT b.band_rank::INT AS band_rank, b.window_label,
               (sum(coalesce(p.n, 0)) OVER (ORDER BY b.band_rank))::BIGINT AS cumulative_phones
        FROM bands b LEFT JOIN per p ON p.band_rank = b.band_rank)
SELECT band_rank, window_label, cumulative_phones FROM (
  SELECT *, lag(cumulative_phones) OVER (ORDER BY band_rank) AS prev FROM cum)
WHERE prev IS NULL OR prev < 100000
"""


def quiet_tier_a_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-value accounts that went quiet 3 to 7 days ago, one per phone, numbered.

    Deduplication comes first, so a non-A account can hide an A account with its phone."""
    hot = _banded(spark, base_dir).filter(F.col("band_rank") == 0)
    kept = first_per_key(hot, ["phone_key"], ["source_rank", "row_id"]).filter(is_tier_a("tier"))
    return rank_rows(kept, ["source_rank"], "row_id", "serial_no").select("serial_no", "row_id", "username", "inactive_days", "tier")


QUIET_TIER_A_ACCOUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_rank, row_id) AS serial_no, row_id, username, inactive_days, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY source_rank, row_id) AS rn FROM (
    SELECT row_id, username, tier, ({sql_inactive()})::INT AS inactive_days, {sql_phone_key('phone')} AS phone_key,
           {sql_source_rank('source_key')} AS source_rank
    FROM accounts WHERE {sql_inactive()} BETWEEN 3 AND 7))
WHERE rn = 1 AND coalesce(starts_with(upper({sql_strip('tier')}), 'A-'), false)
"""


def approx_band_phone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct phone keys per band and source (HyperLogLog, 2% error)."""
    p = _banded(spark, base_dir)
    return p.groupBy("window_label", "source_key").agg(
        F.approx_count_distinct("phone_key", rsd=APPROX_RSD).cast("long").alias("phones"))


def ingest_candidates(accounts: DataFrame, aliases: DataFrame, bands: DataFrame, as_of) -> DataFrame:
    """Typed candidates of every account row: phone digits and key, canonical source,
    inactive days, band from the band table (null if none), Tier A flag."""
    df = canonical_source(accounts, aliases)
    df = df.withColumn("phone_digits", phone_digits("phone")).withColumn("phone_key", phone_key("phone"))
    df = with_inactive_days(df, as_of)
    df = classify_with_table(df, bands, how="left")
    return df.withColumn("is_tier_a", is_tier_a("tier")).select(
        "row_id", "username", "phone_digits", "phone_key", "source_key", "inactive_days", "band_rank",
        "window_label", "is_tier_a", "tier", "reward_tier", "ark_gem_balance")


def candidate_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed candidates and quarantine rows without a usable phone (reason 'no phone');
    returns the candidate table as written."""
    t = Inputs(spark, base_dir)
    typed = ingest_candidates(t.accounts, t.source_aliases, t.bands, AS_OF)
    folder = run_folder(spark, "candidate-ingest")
    typed.filter(F.col("phone_key") != "").write.mode("overwrite").parquet(f"{folder}/candidates")
    (t.accounts.filter(phone_key("phone") == "").withColumn("reason", F.lit("no phone"))
     .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    return spark.read.parquet(f"{folder}/candidates")


CANDIDATE_INGEST_SQL = f"""
SELECT a.row_id, a.username, {sql_digits('a.phone')} AS phone_digits, {sql_phone_key('a.phone')} AS phone_key,
       {sql_canonical('a.source_key')} AS source_key, ({sql_inactive('a.')})::INT AS inactive_days,
       b.band_rank, b.window_label, coalesce(starts_with(upper({sql_strip('a.tier')}), 'A-'), false) AS is_tier_a,
       a.tier, a.reward_tier, a.ark_gem_balance
FROM accounts a LEFT JOIN bands b ON {sql_inactive('a.')} >= b.min_days
     AND (b.max_days IS NULL OR {sql_inactive('a.')} <= b.max_days)
WHERE {sql_phone_key('a.phone')} <> ''
"""
