"""Checks of today's lists: that nobody with a final outcome is called again, why each account is on
a list or not, who on them isn't lapsed, and who would be called twice."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE, as_date, local_date
from ringlist.functions.phones import phone_key, phone_text
from ringlist.functions.statuses import ANSWERED, INVALID_NUMBER, NOT_INTERESTED, NOT_OWNER
from ringlist.functions.text import is_blank
from ringlist.operators import pools, suppression
from ringlist.operators.candidates import is_tier_a, with_inactive_days
from ringlist.operators.graphs import components
from ringlist.operators.keys import KEY, join_on_key, with_contact_key
from ringlist.plans.common import AS_OF, AS_OF_SQL, MONTH_START_SQL, sql_canonical, sql_inactive, sql_phone_key, sql_source_rank, sql_strip
from ringlist.plans.daily import FIXED_BANDS, NON_A, TIER_A, DailyLists
from ringlist.plans.pool_jobs import CALLERS_SQL
from ringlist.plans.suppression_jobs import AUDITED_POOL_SQL
from ringlist.sources import history
from ringlist.sources.tables import Inputs
from ringlist.sources.workspace import run_folder, stage

FINAL_RESULTS = (NOT_INTERESTED, INVALID_NUMBER, NOT_OWNER)
# Days without activity that make a player lapsed.
LAPSED_DAYS = 3
# A phone number of more players than this is a placeholder and says nothing about who they are.
MOST_PLAYERS = 10
# Last day of the Hot band, beyond which high-value accounts are on no list.
HOT_DAYS = 7


def listed_sql(calls: str = "SELECT * FROM call_log") -> str:
    """SQL for the accounts on today's lists, given SQL for the calls that count as history."""
    return f"""
WITH past AS ({calls}), {AUDITED_POOL_SQL.replace("FROM call_log", "FROM past")}, {CALLERS_SQL},
kept AS (SELECT p.*, {sql_inactive('a.')} AS d, coalesce(starts_with(upper({sql_strip('a.tier')}), 'A-'), false) AS high
         FROM pool p JOIN f USING (row_id) JOIN accounts a USING (row_id)
         WHERE NOT (blacklist OR unreachable OR answered OR not_interested OR redeemed OR invalid_number OR not_owner) AND p.phone_key <> ''),
rest AS (SELECT *, row_number() OVER (ORDER BY CASE WHEN d <= 7 THEN 0 WHEN d <= 14 THEN 1 ELSE 2 END, {sql_source_rank('source_key')}, row_id) AS place
         FROM kept WHERE NOT high)
SELECT '{TIER_A}' AS list_name, row_id, phone_key, username, source_key FROM kept WHERE high AND d <= 7
UNION ALL SELECT '{NON_A}', row_id, phone_key, username, source_key FROM rest
WHERE place <= (SELECT CASE WHEN count(*) > 0 THEN count(*) * 80 ELSE 100000 END FROM callers)
"""


def outcomes_as_history(written: DataFrame) -> DataFrame:
    """Handed-out list rows with their outcomes, phones as history has them. A phone with a calling code has
    lost its trunk zero; it gets one back, since matching takes one off."""
    phone = F.when(is_blank("calling_code"), F.col("phone")).otherwise(F.concat(F.lit("0"), F.coalesce("phone", F.lit(""))))
    return written.withColumn("phone", phone).drop("calling_code")


def round_trip(inputs: Inputs, written: DataFrame, root: str, as_of: dt.date | str) -> DataFrame:
    """Put the outcomes of ``written`` lists into the history table at ``root``, replacing those days there, and
    rebuild the lists of ``as_of`` with and without them.

    One row for each written row of this month with a final outcome: whether a list holds its contact
    again, and whether one would without the written rows. A contact that is listed again stops the job."""
    written = outcomes_as_history(written)
    history.write_upsert(written.drop("written_id"), root)
    known = history.read_history(inputs.spark, root)
    days = written.select("list_name", "assign_date").distinct()
    today = DailyLists(inputs, dataclasses.replace(FIXED_BANDS, as_of=as_date(as_of)), known)
    otherwise = DailyLists(inputs, today.o, known.join(days, ["list_name", "assign_date"], "left_anti"))
    otherwise._deduped = today.deduped()
    final = (F.col("answer_status") == ANSWERED) | F.col("result").isin(*FINAL_RESULTS)
    called = suppression.keyed_history(written.filter(suppression.this_month(as_of) & final), inputs.source_aliases).select("written_id", *KEY)
    for name, job in (("listed_today", today), ("listed_otherwise", otherwise)):
        called = join_on_key(called, job.listed().select(*KEY).distinct().withColumn(name, F.lit(True)), "left")
    out = stage(called.select("written_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("listed_today", "listed_otherwise")]),
                f"{today.stage_root}/round-trip")
    again = out.filter("listed_today").count()
    if again:
        raise RuntimeError(f"{again} contacts with a final outcome are listed again")
    return out


def list_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts called yesterday with a final outcome, none of whom may be listed today, and which of them
    would be without yesterday's outcomes."""
    t = Inputs(spark, base_dir)
    root = f"{run_folder(spark, 'round-trip')}/history"
    history.write_history(t.call_log, root)
    return round_trip(t, t.written_lists, root, AS_OF)


_OTHER_DAYS_SQL = """
SELECT list_name, assign_date, username, phone, source, caller, answer_status, result FROM call_log c
WHERE NOT EXISTS (SELECT 1 FROM written_lists w WHERE w.list_name = c.list_name AND w.assign_date = c.assign_date)"""
_WRITTEN_SQL = """
SELECT list_name, assign_date, username, CASE WHEN calling_code IS NULL THEN phone ELSE '0' || phone END AS phone, source, caller,
       answer_status, result FROM written_lists"""

LIST_ROUND_TRIP_SQL = f"""
WITH today AS ({listed_sql(f"{_OTHER_DAYS_SQL} UNION ALL {_WRITTEN_SQL}")}), otherwise AS ({listed_sql(_OTHER_DAYS_SQL)}),
called AS (SELECT written_id, username, {sql_canonical('source')} AS source_key,
                  {sql_phone_key("CASE WHEN calling_code IS NULL THEN phone ELSE '0' || phone END")} AS phone_key FROM written_lists
           WHERE assign_date >= {MONTH_START_SQL} AND assign_date < {AS_OF_SQL}
             AND (answer_status = '{ANSWERED}' OR result IN ('{NOT_INTERESTED}', '{INVALID_NUMBER}', '{NOT_OWNER}')))
SELECT written_id,
       EXISTS (SELECT 1 FROM today l WHERE l.phone_key = c.phone_key AND l.username = c.username AND l.source_key IS NOT DISTINCT FROM c.source_key) AS listed_today,
       EXISTS (SELECT 1 FROM otherwise l WHERE l.phone_key = c.phone_key AND l.username = c.username AND l.source_key IS NOT DISTINCT FROM c.source_key) AS listed_otherwise
FROM called c
"""


def reasons(job: DailyLists) -> DataFrame:
    """For every account the first thing that decides whether it is listed: ``outcome``, the ``kept_row_id`` of
    the account that holds its phone's place, and the suppression ``rules`` that block it."""
    flagged = job.staged(job.flagged(job.deduped(), NON_A), "flagged")
    rules = F.concat_ws(",", *[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in sorted(suppression.RULES)])
    flagged = flagged.withColumn("rules", rules)
    rest = flagged.filter((F.col("rules") == "") & ~is_tier_a("tier"))
    non_a = pools.waterfall_fill(rest, pools.day_target(job.callers(), job.o.per_caller_target)).select(
        F.col("row_id").alias("listed_id"), F.lit("non_a_list").alias("list"))
    kept = flagged.join(non_a, flagged["row_id"] == non_a["listed_id"], "left").select("phone_key", F.col("row_id").alias("kept_row_id"), "rules", "list")
    accounts = with_inactive_days(job.t.accounts, job.o.as_of, job.o.zone)
    rows = accounts.select("row_id", phone_key(phone_text("phone", accounts.schema["phone"].dataType)).alias("phone_key"), "inactive_days",
                           (F.col("last_login").isNull() & F.col("last_seen").isNull()).alias("unknown"), is_tier_a("tier").alias("high"))
    outcome = (F.when(F.col("phone_key") == "", "no_phone").when(F.col("unknown"), "no_activity")
               .when(F.col("inactive_days") < LAPSED_DAYS, "active").when(F.col("kept_row_id") != F.col("row_id"), "shared_phone")
               .when(F.col("high") & (F.col("inactive_days") > HOT_DAYS), "late_tier_a").when(F.col("rules") != "", "suppressed")
               .when(F.col("high"), "tier_a_list").otherwise(F.coalesce("list", F.lit("beyond_cap"))))
    return rows.join(kept, "phone_key", "left").withColumn("outcome", outcome).select(
        "row_id", "outcome", F.when(F.col("outcome") == "shared_phone", F.col("kept_row_id")).alias("kept_row_id"),
        F.when(F.col("outcome") == "suppressed", F.col("rules")).otherwise("").alias("rules"))


def listing_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why each account is on today's lists, or why not."""
    return reasons(DailyLists(Inputs(spark, base_dir), FIXED_BANDS))


LISTING_REASONS_SQL = f"""
WITH {AUDITED_POOL_SQL}, on_lists AS ({listed_sql()}),
rules AS (SELECT row_id, string_agg(rule, ',' ORDER BY rule) AS rules FROM f UNPIVOT (hit FOR rule IN (
            blacklist, unreachable, answered, not_interested, redeemed, invalid_number, not_owner)) WHERE hit GROUP BY row_id),
each AS (SELECT row_id, last_login IS NULL AND last_seen IS NULL AS unknown, {sql_phone_key('phone')} AS phone_key, {sql_inactive()} AS d,
                coalesce(starts_with(upper({sql_strip('tier')}), 'A-'), false) AS high FROM accounts),
found AS (
  SELECT e.row_id, k.row_id AS kept, r.rules, CASE
    WHEN e.phone_key = '' THEN 'no_phone' WHEN unknown THEN 'no_activity' WHEN d < 3 THEN 'active'
    WHEN k.row_id <> e.row_id THEN 'shared_phone' WHEN high AND d > 7 THEN 'late_tier_a' WHEN r.rules IS NOT NULL THEN 'suppressed'
    WHEN l.list_name = '{TIER_A}' THEN 'tier_a_list' WHEN l.list_name = '{NON_A}' THEN 'non_a_list' ELSE 'beyond_cap' END AS outcome
  FROM each e LEFT JOIN pool k ON k.phone_key = e.phone_key LEFT JOIN rules r ON r.row_id = e.row_id LEFT JOIN on_lists l ON l.row_id = e.row_id)
SELECT row_id, outcome, CASE WHEN outcome = 'shared_phone' THEN kept END AS kept_row_id,
       CASE WHEN outcome = 'suppressed' THEN rules ELSE '' END AS rules FROM found
"""


def signs_of_life(listed: DataFrame, accounts: DataFrame, redemptions: DataFrame, as_of: dt.date | str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Listed rows (``row_id``, ``username``) whose player was active within the days that the lists ask to be
    quiet: the latest sign, and whether the row itself, another account or a redemption shows a recent one.

    Each side is one row per player before the join."""
    day = F.lit(as_date(as_of))
    first = F.lit(as_date(as_of) - dt.timedelta(days=LAPSED_DAYS - 1))

    def past(column: str, table: DataFrame):
        date = local_date(column, table.schema[column].dataType, zone)
        return F.when(date <= day, date)

    rows = accounts.select("row_id", "username", F.greatest(past("last_login", accounts), past("last_seen", accounts)).alias("sign"))
    own = listed.select("row_id", "username").join(rows.select("row_id", F.coalesce(F.col("sign") >= first, F.lit(False)).alias("own_row")), "row_id")
    players = rows.groupBy("username").agg(F.max("sign").alias("seen"), F.count_if(F.col("sign") >= first).alias("recent_rows"))
    paid = redemptions.select("username", past("created_at", redemptions).alias("sign")).groupBy("username").agg(F.max("sign").alias("paid"))
    found = own.join(players, "username").join(paid, "username", "left")
    return found.select("row_id", F.greatest("seen", "paid").alias("last_active"), "own_row",
                        (F.col("recent_rows") > F.col("own_row").cast("int")).alias("other_row"),
                        F.coalesce(F.col("paid") >= first, F.lit(False)).alias("redeemed")).filter(F.col("last_active") >= first)


def active_on_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players on today's lists who aren't lapsed."""
    job = DailyLists(Inputs(spark, base_dir), FIXED_BANDS)
    return signs_of_life(job.listed(), job.t.accounts, job.t.redemptions, AS_OF)


ACTIVE_ON_LISTS_SQL = f"""
WITH l AS ({listed_sql()}),
signs AS (SELECT username, row_id, CAST(t AS DATE) AS day FROM (SELECT username, row_id, unnest([last_login, last_seen]) AS t FROM accounts)
          UNION ALL SELECT username, NULL, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) FROM redemptions),
past AS (SELECT *, day >= {AS_OF_SQL} - INTERVAL 2 DAY AS recent FROM signs WHERE day <= {AS_OF_SQL})
SELECT l.row_id, max(day) AS last_active, coalesce(bool_or(recent AND p.row_id = l.row_id), false) AS own_row,
       coalesce(bool_or(recent AND p.row_id <> l.row_id), false) AS other_row, bool_or(recent AND p.row_id IS NULL) AS redeemed
FROM l JOIN past p ON p.username = l.username GROUP BY l.row_id HAVING bool_or(recent)
"""


def repeat_contacts(listed: DataFrame, accounts: DataFrame, declined: DataFrame, folder: str, most_players: int = MOST_PLAYERS) -> DataFrame:
    """Listed rows whose person is on the lists again or has declined, through any account: the group's
    smallest row_id, its listed rows and its declined rows.

    Accounts belong to one person if their usernames are equal or they share a phone number that at most
    ``most_players`` players hold, over any number of steps. A player counts as one node, named by the
    smallest row_id, and each number links its players to the first of them. ``accounts`` carry the contact
    key; ``declined`` are the keys of those who refused."""
    players = stage(accounts.groupBy("username").agg(F.min("row_id").alias("player")), f"{folder}/players")
    held = stage(accounts.filter("phone_key <> ''").select("username", "phone_key").distinct().join(players, "username").select("phone_key", "player"), f"{folder}/held")
    numbers = held.groupBy("phone_key").agg(F.count("*").alias("players"), F.min("player").alias("first")).filter(F.col("players").between(2, most_players))
    links = held.join(numbers, "phone_key").filter("player <> first").select(F.col("player").alias("a"), F.col("first").alias("b"))
    groups = players.join(components(links, f"{folder}/people"), F.col("player") == F.col("node"), "left").select(
        "username", F.coalesce("component", "player").alias("group_id"))
    refused = join_on_key(accounts, declined.select(*KEY).distinct(), "left_semi").groupBy("username").agg(F.count("*").alias("declined_rows"))
    counts = listed.groupBy("username").agg(F.count("*").alias("listed_rows")).join(refused, "username", "full").join(groups, "username")
    people = counts.groupBy("group_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listed_rows", "declined_rows")])
    return (listed.select("row_id", "username").join(groups, "username").join(people.filter("listed_rows > 1 OR declined_rows > 0"), "group_id")
            .select("row_id", "group_id", "listed_rows", "declined_rows"))


def repeat_contact_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whom today's lists would call twice, or again after a refusal."""
    job = DailyLists(Inputs(spark, base_dir), FIXED_BANDS)
    listed = job.staged(job.listed(), "listed")
    calls = suppression.keyed_history(job.t.call_log, job.t.source_aliases)
    declined = calls.filter(suppression.this_month(AS_OF) & (F.col("result") == NOT_INTERESTED))
    accounts = with_contact_key(job.t.accounts, job.t.source_aliases, "source_key").select("row_id", *KEY)
    return repeat_contacts(listed, accounts, declined, job.stage_root)
