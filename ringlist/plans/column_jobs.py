"""Named queries over single columns: phones, sources, days, bands, tiers, flags, weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import day_key as day_key_expr
from ringlist.functions.dates import month_title
from ringlist.functions.phones import drop_trunk_zero, phone_digits, phone_key
from ringlist.functions.text import mix_flag, roster_flag, usable_weight
from ringlist.operators.assignment import MIX_SOURCE_ALIASES, ROSTER_NAME_ALIASES, resolve_column
from ringlist.operators.bands import classify_with_table
from ringlist.operators.bands import tag_band as tag_band_op
from ringlist.operators.candidates import canonical_source, is_tier_a, with_fixed_band, with_inactive_days
from ringlist.operators.keys import KEY, with_contact_key
from ringlist.operators.layouts import conform_schema as conform_schema_op
from ringlist.plans.common import AS_OF, sql_band_label, sql_band_rank, sql_canonical, sql_digits, sql_inactive, sql_phone_key, sql_strip
from ringlist.sources.tables import Inputs

# Prefix of the monthly container titles.
TITLE_PREFIX = "OUT"
# Calling code written by the spreadsheet layout (a formula); lists for people use "+66".
SHEET_CALLING_CODE = "=+66"


def normalize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digits-only phone text of every account (leading zero and Thai digits kept)."""
    a = Inputs(spark, base_dir).accounts
    return a.select("row_id", "phone", phone_digits("phone").alias("phone_digits"))


NORMALIZE_PHONES_SQL = f"SELECT row_id, phone, {sql_digits('phone')} AS phone_digits FROM accounts"


def canonical_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every phone key of accounts and call history with the rows carrying it in each."""
    t = Inputs(spark, base_dir)
    a = t.accounts.select(phone_key("phone").alias("phone_key"), F.lit(1).alias("_a"), F.lit(0).alias("_c"))
    c = t.call_log.select(phone_key("phone").alias("phone_key"), F.lit(0).alias("_a"), F.lit(1).alias("_c"))
    return a.unionByName(c).groupBy("phone_key").agg(
        F.sum("_a").cast("long").alias("accounts_rows"), F.sum("_c").cast("long").alias("call_log_rows"))


CANONICAL_PHONE_SQL = f"""
SELECT phone_key, sum(a)::BIGINT AS accounts_rows, sum(c)::BIGINT AS call_log_rows FROM (
  SELECT {sql_phone_key('phone')} AS phone_key, 1 AS a, 0 AS c FROM accounts
  UNION ALL SELECT {sql_phone_key('phone')}, 0, 1 FROM call_log) GROUP BY phone_key
"""


def split_calling_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calling-code column and local number without its trunk zero, for every account."""
    a = Inputs(spark, base_dir).accounts
    return a.select("row_id", F.lit(SHEET_CALLING_CODE).alias("calling_code"),
                    drop_trunk_zero(phone_digits("phone")).alias("local_number"))


SPLIT_CALLING_CODE_SQL = f"SELECT row_id, '=+66' AS calling_code, {sql_phone_key('phone')} AS local_number FROM accounts"


def inactive_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local calendar days since last login (else last seen, else -1) for every account."""
    a = with_inactive_days(Inputs(spark, base_dir).accounts, AS_OF)
    return a.select("row_id", "inactive_days")


INACTIVE_DAYS_SQL = f"SELECT row_id, {sql_inactive()}::INT AS inactive_days FROM accounts"


def classify_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed band label and rank of every account (null when in no band)."""
    a = with_fixed_band(with_inactive_days(Inputs(spark, base_dir).accounts, AS_OF))
    return a.select("row_id", "inactive_days", "window_label", "band_rank")


CLASSIFY_BAND_SQL = f"""
SELECT row_id, d::INT AS inactive_days, {sql_band_label('d')} AS window_label, ({sql_band_rank('d')})::INT AS band_rank
FROM (SELECT row_id, {sql_inactive()} AS d FROM accounts)
"""


def tag_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account stamped with the constant band label 'Cold'."""
    return tag_band_op(Inputs(spark, base_dir).accounts, "Cold").select("row_id", "username", "window_label")


TAG_BAND_SQL = "SELECT row_id, username, 'Cold' AS window_label FROM accounts"


def tier_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier A flag of every account from its free-text tier."""
    a = Inputs(spark, base_dir).accounts
    return a.select("row_id", "tier", is_tier_a("tier").alias("is_tier_a"))


TIER_SPLIT_SQL = f"SELECT row_id, tier, coalesce(starts_with(upper({sql_strip('tier')}), 'A-'), false) AS is_tier_a FROM accounts"


def day_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day key and monthly container title of each (list, day) in the history."""
    h = Inputs(spark, base_dir).call_log.select("list_name", "assign_date").distinct()
    return h.select("list_name", "assign_date", day_key_expr("assign_date").alias("day_key"),
                    month_title(TITLE_PREFIX, "list_name", "assign_date").alias("month_title"))


DAY_KEY_SQL = """
SELECT DISTINCT list_name, assign_date, strftime(assign_date, '%d-%m-%Y') AS day_key,
       'OUT-' || list_name || ' - ' || strftime(assign_date, '%m-%Y') AS month_title FROM call_log
"""


def contact_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct contact key of the call history with its row count."""
    t = Inputs(spark, base_dir)
    keyed = with_contact_key(t.call_log, t.source_aliases, "source")
    return keyed.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("rows"))


CONTACT_KEY_SQL = f"""
SELECT {sql_phone_key('phone')} AS phone_key, username, {sql_canonical('source')} AS source_key, count(*)::BIGINT AS rows
FROM call_log GROUP BY ALL
"""


def parse_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boolean availability (roster) and enabled (source mix) flags from free text."""
    t = Inputs(spark, base_dir)
    r = t.roster.select(F.lit("roster").alias("table_name"), F.col("row_id").cast("long"), roster_flag("available").alias("flag"))
    m = t.source_mix.select(F.lit("source_mix").alias("table_name"), F.col("row_id").cast("long"), mix_flag("enabled").alias("flag"))
    return r.unionByName(m)


def _sql_roster_flag(c: str) -> str:
    t = f"lower({sql_strip(c)})"
    return (f"coalesce({t} IN ('1','true','yes','y','1.0','t') OR "
            f"coalesce(NOT isnan(TRY_CAST({sql_strip(c)} AS DOUBLE)) AND TRY_CAST({sql_strip(c)} AS DOUBLE) <> 0, false), false)")


def _sql_mix_flag(c: str) -> str:
    return f"coalesce(lower({sql_strip(c)}) IN ('1','true','yes','y'), false)"


PARSE_FLAGS_SQL = f"""
SELECT 'roster' AS table_name, row_id, {_sql_roster_flag('available')} AS flag FROM roster
UNION ALL SELECT 'source_mix', row_id, {_sql_mix_flag('enabled')} FROM source_mix
"""


def parse_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-mix rows whose weight text is a finite number above zero, with that number."""
    m = Inputs(spark, base_dir).source_mix
    return m.select(F.col("row_id").cast("long"), usable_weight("mix_weight").alias("weight")).filter(F.col("weight").isNotNull())


PARSE_WEIGHTS_SQL = f"""
SELECT row_id, w AS weight FROM (SELECT row_id, TRY_CAST({sql_strip('mix_weight')} AS DOUBLE) AS w FROM source_mix)
WHERE w IS NOT NULL AND NOT isnan(w) AND w > 0 AND NOT isinf(w)
"""


def resolve_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster names and mix sources found through their column aliases, after renaming the
    columns to ' Caller ' and 'SOURCE' the way a hand-edited sheet might."""
    t = Inputs(spark, base_dir)
    roster = t.roster.withColumnRenamed("name", " Caller ")
    mix = t.source_mix.withColumnRenamed("source_key", "SOURCE")
    name_col = resolve_column([c for c in roster.columns if c != "row_id"], ROSTER_NAME_ALIASES)
    key_col = resolve_column([c for c in mix.columns if c != "row_id"], MIX_SOURCE_ALIASES)
    r = roster.select(F.lit("roster").alias("table_name"), F.col("row_id").cast("long"), F.col(f"`{name_col}`").alias("value"))
    m = mix.select(F.lit("source_mix").alias("table_name"), F.col("row_id").cast("long"), F.col(f"`{key_col}`").alias("value"))
    return r.unionByName(m)


RESOLVE_COLUMNS_SQL = """
SELECT 'roster' AS table_name, row_id, name AS value FROM roster
UNION ALL SELECT 'source_mix', row_id, source_key FROM source_mix
"""


def canonical_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's source mapped to its canonical spelling through the alias table."""
    t = Inputs(spark, base_dir)
    a = t.accounts.withColumn("raw_source", F.col("source_key"))
    return canonical_source(a, t.source_aliases).select("row_id", "raw_source", "source_key")


CANONICAL_SOURCES_SQL = f"SELECT row_id, source_key AS raw_source, {sql_canonical('source_key')} AS source_key FROM accounts"


def band_table_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts placed in the band table by their inactive days; rows in no band left out."""
    t = Inputs(spark, base_dir)
    a = with_inactive_days(t.accounts, AS_OF)
    return classify_with_table(a, t.bands).select("row_id", "inactive_days", "band_rank", "window_label")


BAND_TABLE_CLASSIFY_SQL = f"""
SELECT a.row_id, a.d::INT AS inactive_days, b.band_rank, b.window_label
FROM (SELECT row_id, {sql_inactive()} AS d FROM accounts) a
JOIN bands b ON a.d >= b.min_days AND (b.max_days IS NULL OR a.d <= b.max_days)
"""


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call history forced to an exact column list; the absent 'Telesale' column is blank."""
    h = Inputs(spark, base_dir).call_log
    cols = ("assign_date", "username", "phone", "Telesale", "answer_status", "result")
    return conform_schema_op(h, cols, required=("username",), strict=True)


CONFORM_SCHEMA_SQL = "SELECT assign_date, username, phone, '' AS Telesale, answer_status, result FROM call_log"
