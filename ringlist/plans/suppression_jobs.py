"""Named queries of the suppression rules: each rule alone, all rules together, the audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.statuses import ANSWERED, INVALID_NUMBER, LIFETIME_BAN_RESULTS, NOT_INTERESTED, NOT_OWNER, UNREACHABLE_STATUSES
from ringlist.operators import pools, suppression
from ringlist.operators.keys import KEY, join_on_key, with_contact_key
from ringlist.plans.common import AS_OF, MONTH_START_SQL, AS_OF_SQL, sql_canonical, sql_inactive, sql_phone_key, sql_source_rank
from ringlist.sources.tables import Inputs
from ringlist.sources.workspace import run_folder


def _accounts(t: Inputs) -> DataFrame:
    return with_contact_key(t.accounts, t.source_aliases, "source_key")


def _history(t: Inputs) -> DataFrame:
    return suppression.keyed_history(t.call_log, t.source_aliases)


def _drop_keys(t: Inputs, keys: DataFrame) -> DataFrame:
    return join_on_key(_accounts(t), keys.select(*KEY).distinct(), "left_anti").select("row_id")


_Q = "'"
_UNREACH_SQL = ", ".join(_Q + s + _Q for s in UNREACHABLE_STATUSES)
_KEYED_SQL = f"""
acc AS (SELECT row_id, username, {sql_phone_key('phone')} AS phone_key, {sql_canonical('source_key')} AS source_key FROM accounts),
hist AS (SELECT list_name, assign_date, username, {sql_phone_key('phone')} AS phone_key, {sql_canonical('source')} AS source_key,
                answer_status, result, caller FROM call_log),
month_hist AS (SELECT * FROM hist WHERE assign_date >= {MONTH_START_SQL} AND assign_date < {AS_OF_SQL})
"""


def _sql_match(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in KEY)


def _sql_drop(cond_table: str) -> str:
    return f"SELECT row_id FROM acc a WHERE NOT EXISTS (SELECT 1 FROM {cond_table} k WHERE {_sql_match('a', 'k')})"


def drop_blacklisted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing those matching a blacklist entry on all three key parts."""
    t = Inputs(spark, base_dir)
    return _drop_keys(t, suppression.keyed_blacklist(t.blacklist, t.source_aliases))


DROP_BLACKLISTED_SQL = f"""
WITH {_KEYED_SQL}, bl AS (SELECT username, {sql_phone_key('phone')} AS phone_key, {sql_canonical('source_key')} AS source_key FROM blacklist)
{_sql_drop('bl')}
"""


def unreachable_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contact key, this month's calls that ended in an unreachable status."""
    h = _history(Inputs(spark, base_dir)).filter(
        suppression.this_month(AS_OF) & F.col("answer_status").isin(*UNREACHABLE_STATUSES))
    return h.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("unreachable_calls"))


UNREACHABLE_COUNTS_SQL = f"""
WITH {_KEYED_SQL}
SELECT phone_key, username, source_key, count(*)::BIGINT AS unreachable_calls FROM month_hist
WHERE answer_status IN ({_UNREACH_SQL}) GROUP BY ALL
"""


def drop_unreachable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing contacts unreachable twice or more this month."""
    counts = unreachable_counts(spark, base_dir)
    n = suppression.clamp_unreachable_min(suppression.DEFAULT_UNREACHABLE_MIN)
    return _drop_keys(Inputs(spark, base_dir), counts.filter(F.col("unreachable_calls") >= n))


DROP_UNREACHABLE_SQL = f"""
WITH {_KEYED_SQL}, u AS (SELECT phone_key, username, source_key FROM month_hist WHERE answer_status IN ({_UNREACH_SQL})
                         GROUP BY ALL HAVING count(*) >= 2)
{_sql_drop('u')}
"""


def drop_answered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing contacts who answered a call this month."""
    t = Inputs(spark, base_dir)
    return _drop_keys(t, _history(t).filter(suppression.this_month(AS_OF) & (F.col("answer_status") == ANSWERED)))


DROP_ANSWERED_SQL = f"""
WITH {_KEYED_SQL}, k AS (SELECT * FROM month_hist WHERE answer_status = '{ANSWERED}')
{_sql_drop('k')}
"""


def drop_not_interested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing contacts who said they were not interested this month."""
    t = Inputs(spark, base_dir)
    return _drop_keys(t, _history(t).filter(suppression.this_month(AS_OF) & (F.col("result") == NOT_INTERESTED)))


DROP_NOT_INTERESTED_SQL = f"""
WITH {_KEYED_SQL}, k AS (SELECT * FROM month_hist WHERE result = '{NOT_INTERESTED}')
{_sql_drop('k')}
"""


def drop_lifetime_banned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing contacts ever marked invalid number or not the owner."""
    t = Inputs(spark, base_dir)
    return _drop_keys(t, _history(t).filter(suppression.before(AS_OF) & F.col("result").isin(*LIFETIME_BAN_RESULTS)))


DROP_LIFETIME_BANNED_SQL = f"""
WITH {_KEYED_SQL}, k AS (SELECT * FROM hist WHERE assign_date < {AS_OF_SQL} AND result IN ('{INVALID_NUMBER}', '{NOT_OWNER}'))
{_sql_drop('k')}
"""


def redeemed_today(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usernames that redeemed a reward on the local as_of day."""
    return suppression.redeemed_today(Inputs(spark, base_dir).redemptions, AS_OF)


REDEEMED_TODAY_SQL = """
SELECT DISTINCT username FROM redemptions
WHERE created_at >= TIMESTAMPTZ '2026-02-27 00:00:00+07' AND created_at < TIMESTAMPTZ '2026-02-28 00:00:00+07'
  AND username IS NOT NULL
"""


def drop_redeemed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts left after removing usernames that redeemed today, on any source."""
    t = Inputs(spark, base_dir)
    red = suppression.redeemed_today(t.redemptions, AS_OF)
    return t.accounts.join(red, "username", "left_anti").select("row_id")


DROP_REDEEMED_SQL = f"""
SELECT row_id FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM ({REDEEMED_TODAY_SQL}) r WHERE r.username = a.username)
"""


def _own_result_kept(t: Inputs, word: str) -> DataFrame:
    h = t.call_log
    return h.filter(~F.col("result").eqNullSafe(F.lit(word))).select("list_name", "assign_date", "username", "phone", "result")


def drop_invalid_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose own result is not "invalid number" (nulls kept)."""
    return _own_result_kept(Inputs(spark, base_dir), INVALID_NUMBER)


DROP_INVALID_NUMBER_SQL = f"""
SELECT list_name, assign_date, username, phone, result FROM call_log WHERE result IS DISTINCT FROM '{INVALID_NUMBER}'
"""


def drop_not_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose own result is not "not the account owner" (nulls kept)."""
    return _own_result_kept(Inputs(spark, base_dir), NOT_OWNER)


DROP_NOT_OWNER_SQL = f"""
SELECT list_name, assign_date, username, phone, result FROM call_log WHERE result IS DISTINCT FROM '{NOT_OWNER}'
"""


def _flags(t: Inputs) -> DataFrame:
    return suppression.contact_flags(_history(t), AS_OF, suppression.keyed_blacklist(t.blacklist, t.source_aliases))


def suppress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that pass every suppression rule at once, all rules on."""
    t = Inputs(spark, base_dir)
    red = suppression.redeemed_today(t.redemptions, AS_OF)
    return suppression.suppress(_accounts(t), _flags(t), red).select("row_id")


_RULES_SQL = f"""
bl AS (SELECT DISTINCT username, {sql_phone_key('phone')} AS phone_key, {sql_canonical('source_key')} AS source_key FROM blacklist),
red AS ({REDEEMED_TODAY_SQL}),
unr AS (SELECT phone_key, username, source_key FROM month_hist WHERE answer_status IN ({_UNREACH_SQL}) GROUP BY ALL HAVING count(*) >= 2),
ans AS (SELECT DISTINCT phone_key, username, source_key FROM month_hist WHERE answer_status = '{ANSWERED}'),
ni AS (SELECT DISTINCT phone_key, username, source_key FROM month_hist WHERE result = '{NOT_INTERESTED}'),
inv AS (SELECT DISTINCT phone_key, username, source_key FROM hist WHERE assign_date < {AS_OF_SQL} AND result = '{INVALID_NUMBER}'),
nown AS (SELECT DISTINCT phone_key, username, source_key FROM hist WHERE assign_date < {AS_OF_SQL} AND result = '{NOT_OWNER}')
"""


def _sql_rule_flags(src: str) -> str:
    def ex(t: str) -> str:
        return f"EXISTS (SELECT 1 FROM {t} k WHERE {_sql_match('p', 'k')})"

    return f"""SELECT p.row_id, {ex('bl')} AS blacklist, {ex('unr')} AS unreachable, {ex('ans')} AS answered,
       {ex('ni')} AS not_interested, EXISTS (SELECT 1 FROM red r WHERE r.username = p.username) AS redeemed,
       {ex('inv')} AS invalid_number, {ex('nown')} AS not_owner FROM {src} p"""


SUPPRESS_SQL = f"""
WITH {_KEYED_SQL}, {_RULES_SQL}, f AS ({_sql_rule_flags('acc')})
SELECT row_id FROM f WHERE NOT (blacklist OR unreachable OR answered OR not_interested OR redeemed OR invalid_number OR not_owner)
"""


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct contact keys removed by the blacklist, answered and not-interested rules."""
    t = Inputs(spark, base_dir)
    h = _history(t).filter(suppression.this_month(AS_OF))
    bl = suppression.keyed_blacklist(t.blacklist, t.source_aliases).select(F.lit("blacklist").alias("rule"), *KEY)
    ans = h.filter(F.col("answer_status") == ANSWERED).select(F.lit("answered").alias("rule"), *KEY)
    ni = h.filter(F.col("result") == NOT_INTERESTED).select(F.lit("not_interested").alias("rule"), *KEY)
    return bl.unionByName(ans).unionByName(ni).distinct()


DISTINCT_KEYS_SQL = f"""
WITH {_KEYED_SQL}
SELECT DISTINCT 'blacklist' AS rule, {sql_phone_key('phone')} AS phone_key, username, {sql_canonical('source_key')} AS source_key FROM blacklist
UNION SELECT DISTINCT 'answered', phone_key, username, source_key FROM month_hist WHERE answer_status = '{ANSWERED}'
UNION SELECT DISTINCT 'not_interested', phone_key, username, source_key FROM month_hist WHERE result = '{NOT_INTERESTED}'
"""


def audit_pool(t: Inputs) -> DataFrame:
    """The deduplicated banded pool the audit reports on."""
    return pools.dedupe_by_phone(pools.table_banded_pool(t.accounts, t.source_aliases, t.bands, AS_OF))


def _flagged_pool(t: Inputs) -> DataFrame:
    red = suppression.redeemed_today(t.redemptions, AS_OF)
    return suppression.rule_columns(audit_pool(t), _flags(t), red)


def suppression_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool rows removed by suppression with every rule that removes each, written as a
    CSV file with a header and read back."""
    t = Inputs(spark, base_dir)
    rows = suppression.audit_rows(_flagged_pool(t))
    folder = run_folder(spark, "suppression-audit")
    rows.write.mode("overwrite").option("header", True).csv(folder)
    back = spark.read.option("header", True).csv(folder)
    return back.select(F.col("row_id").cast("long"), "rule")


_AUDIT_POOL_SQL = f"""
banded AS (
  SELECT a.*, b.band_rank, {sql_phone_key('a.phone')} AS phone_key, {sql_canonical('a.source_key')} AS src
  FROM (SELECT *, {sql_inactive()} AS d FROM accounts) a
  JOIN bands b ON a.d >= b.min_days AND (b.max_days IS NULL OR a.d <= b.max_days)),
pool AS (
  SELECT row_id, username, phone_key, src AS source_key FROM (
    SELECT *, row_number() OVER (PARTITION BY phone_key ORDER BY band_rank, {sql_source_rank('src')}, row_id) AS rn FROM banded)
  WHERE rn = 1)
"""

# Tables ``pool``, one row per phone, and ``f``, which rules match each of its rows.
AUDITED_POOL_SQL = f"""{_KEYED_SQL}, {_RULES_SQL}, {_AUDIT_POOL_SQL}, f AS ({_sql_rule_flags('pool')})"""

SUPPRESSION_AUDIT_SQL = f"""
WITH {AUDITED_POOL_SQL}
SELECT row_id, rule FROM f UNPIVOT (hit FOR rule IN (blacklist, unreachable, answered, not_interested, redeemed,
                                                      invalid_number, not_owner)) WHERE hit
"""


def suppression_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool rows each rule would remove today (rules overlap), the pool size and rows kept."""
    return suppression.rule_counts(_flagged_pool(Inputs(spark, base_dir)))


SUPPRESSION_RULE_COUNTS_SQL = f"""
WITH {_KEYED_SQL}, {_RULES_SQL}, {_AUDIT_POOL_SQL}, f AS ({_sql_rule_flags('pool')})
SELECT rule, removed::BIGINT AS removed FROM (
  SELECT count(*) AS pool, count_if(blacklist) AS blacklist, count_if(unreachable) AS unreachable,
         count_if(answered) AS answered, count_if(not_interested) AS not_interested, count_if(redeemed) AS redeemed,
         count_if(invalid_number) AS invalid_number, count_if(not_owner) AS not_owner,
         count_if(NOT (blacklist OR unreachable OR answered OR not_interested OR redeemed OR invalid_number OR not_owner)) AS kept
  FROM f) UNPIVOT (removed FOR rule IN (pool, blacklist, unreachable, answered, not_interested, redeemed, invalid_number,
                                        not_owner, kept))
"""
