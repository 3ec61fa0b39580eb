"""Named queries of the list layouts and account enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.operators import enrichment, layouts
from ringlist.operators.candidates import is_tier_a, with_inactive_days
from ringlist.operators.keys import with_contact_key
from ringlist.operators.ranking import rank_rows
from ringlist.operators.suppression import keyed_history
from ringlist.plans.common import AS_OF, sql_digits, sql_inactive, sql_phone_key, sql_strip
from ringlist.sources.tables import Inputs


def tier_a_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot Tier A accounts in the 10-column Tier A layout, lifetime top-up as amount."""
    t = Inputs(spark, base_dir)
    a = with_inactive_days(t.accounts, AS_OF)
    rows = a.filter(F.col("inactive_days").between(3, 7) & is_tier_a("tier"))
    rows = enrichment.join_lifetime_topup(rows, t.lifetime_topup)
    ranked = rank_rows(rows, [], "row_id", "serial_no")
    return layouts.tier_a_layout(ranked, AS_OF, amount_col="total_topup")


TIER_A_LAYOUT_SQL = f"""
SELECT row_number() OVER (ORDER BY a.row_id) AS serial_no, a.username, {sql_digits('a.phone')} AS phone_number,
       {sql_strip('a.source_key')} AS source, a.tier, ({sql_inactive('a.')})::INT AS inactive_days,
       (SELECT sum(total_topup) FROM lifetime_topup l WHERE l.username = a.username)::DECIMAL(18,2) AS amount,
       a.ark_gem_balance AS ark_gem, a.reward_tier AS reward, '27-02-2026' AS assign_date
FROM accounts a
WHERE {sql_inactive('a.')} BETWEEN 3 AND 7 AND coalesce(starts_with(upper({sql_strip('a.tier')}), 'A-'), false)
"""


def non_a_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts inactive 8 days or more in the 14-column Non-A layout, no caller yet."""
    a = with_inactive_days(Inputs(spark, base_dir).accounts, AS_OF)
    ranked = rank_rows(a.filter(F.col("inactive_days") >= 8), [], "row_id", "serial_no")
    return layouts.non_a_layout(ranked, AS_OF, caller_col=None)


NON_A_LAYOUT_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) AS serial_no, username, '+66' AS calling_code,
       {sql_phone_key('phone')} AS phone_number, {sql_strip('source_key')} AS source, tier,
       ({sql_inactive()})::INT AS inactive_days, reward_tier AS reward_rank, '' AS telesale, '27-02-2026' AS assign_date,
       NULL::VARCHAR AS recall_time, NULL::VARCHAR AS call_status, NULL::VARCHAR AS answer_status, NULL::VARCHAR AS result
FROM accounts WHERE {sql_inactive()} >= 8
"""


def join_lifetime_topup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account with its summed lifetime top-up, never repeating an account row."""
    t = Inputs(spark, base_dir)
    return enrichment.join_lifetime_topup(t.accounts, t.lifetime_topup).select("row_id", "username", "total_topup")


JOIN_LIFETIME_TOPUP_SQL = """
SELECT a.row_id, a.username, (SELECT sum(total_topup) FROM lifetime_topup l WHERE l.username = a.username)::DECIMAL(18,2)
       AS total_topup FROM accounts a
"""


def enrich_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: times listed this month, answered rows, and its latest history row's
    date, result and caller."""
    t = Inputs(spark, base_dir)
    accounts = with_contact_key(t.accounts, t.source_aliases, "source_key")
    out = enrichment.enrich_from_history(accounts, keyed_history(t.call_log, t.source_aliases), AS_OF)
    return out.select("row_id", "times_listed", "answered_rows", "last_assign_date", "last_result", "last_caller")
