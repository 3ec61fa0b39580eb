"""Upkeep of the do-not-call list, call-backs that are due, and what the calls achieved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlist.functions.dates import local_date
from ringlist.functions.statuses import ANSWERED, INVALID_NUMBER, NOT_INTERESTED, NOT_OWNER, UNREACHABLE_STATUSES
from ringlist.functions.text import is_blank, ustrip
from ringlist.operators.keys import KEY, join_on_key, with_contact_key
from ringlist.operators.suppression import before, contact_flags, copies, keyed_blacklist, keyed_history, redeemed_today
from ringlist.plans.common import AS_OF, AS_OF_SQL, MONTH_START_SQL, sql_canonical, sql_phone_key, sql_strip
from ringlist.plans.suppression_jobs import REDEEMED_TODAY_SQL
from ringlist.sources.tables import Inputs, table_path
from ringlist.sources.workspace import run_folder, stage


LISTS = ("Tier A", "Non A")
# How a promised time is written: DD-MM-YYYY HH:MM.
RECALL_FORMAT = "[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}"


def refreshed_blacklist(blacklist: DataFrame, call_log: DataFrame, aliases: DataFrame | None, as_of) -> DataFrame:
    """One row per contact on the blacklist or with a call before ``as_of`` that ended in an
    invalid number or reached someone other than the owner, keyed as suppression keys them.
    ``source`` is the source as one of the contact's rows spells it."""
    calls = call_log.filter(before(as_of) & F.col("result").isin(INVALID_NUMBER, NOT_OWNER))
    banned = with_contact_key(calls, aliases, "source").select(
        *KEY, "source", F.lit(False).alias("listed"), (F.col("result") == INVALID_NUMBER).alias("invalid_number"),
        (F.col("result") == NOT_OWNER).alias("not_owner"), F.col("assign_date").alias("since"))
    listed = with_contact_key(blacklist.withColumn("source", F.col("source_key")), aliases, "source_key").select(
        *KEY, "source", F.lit(True).alias("listed"), F.lit(False).alias("invalid_number"), F.lit(False).alias("not_owner"),
        F.col("added_at").cast("date").alias("since"))
    return listed.unionByName(banned).groupBy(*KEY).agg(
        (~F.bool_or("listed")).alias("is_new"), F.bool_or("invalid_number").alias("invalid_number"),
        F.bool_or("not_owner").alias("not_owner"), F.min("since").alias("since"), F.min("source").alias("source"))


def as_blacklist(refreshed: DataFrame) -> DataFrame:
    """Refreshed entries in the blacklist's own columns. Phones get a zero in front, which keying takes
    off again, and sources keep a spelling that was mapped before, so every entry keeps its key."""
    reason = F.when(F.col("invalid_number"), "invalid number").when(F.col("not_owner"), "not the owner")
    phone = F.when(F.col("phone_key") != "", F.concat(F.lit("0"), "phone_key")).otherwise("")
    return refreshed.select(F.monotonically_increasing_id().alias("entry_id"), phone.alias("phone"), "username",
                            F.col("source").alias("source_key"), reason.alias("reason"), F.col("since").cast("timestamp_ntz").alias("added_at"))


def blacklist_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blacklist with everyone added whom past calls ruled out, also written as the table that the
    next daily run reads."""
    t = Inputs(spark, base_dir)
    rows = refreshed_blacklist(t.blacklist, t.call_log, t.source_aliases, AS_OF)
    folder = run_folder(spark, "blacklist")
    rows = stage(rows, f"{folder}/refreshed")
    as_blacklist(rows).write.parquet(table_path(folder, "blacklist"))
    return rows.drop("source")


BLACKLIST_REFRESH_SQL = f"""
WITH entries AS (
  SELECT {sql_phone_key('phone')} AS phone_key, username, {sql_canonical('source_key')} AS source_key, true AS listed,
         false AS invalid, false AS other, CAST(added_at AS DATE) AS day FROM blacklist
  UNION ALL
  SELECT {sql_phone_key('phone')}, username, {sql_canonical('source')}, false, result = '{INVALID_NUMBER}',
         result = '{NOT_OWNER}', assign_date FROM call_log
  WHERE assign_date < {AS_OF_SQL} AND result IN ('{INVALID_NUMBER}', '{NOT_OWNER}'))
SELECT phone_key, username, source_key, NOT bool_or(listed) AS is_new, bool_or(invalid) AS invalid_number,
       bool_or(other) AS not_owner, min(day) AS since
FROM entries GROUP BY ALL
"""


def returning_players(call_log: DataFrame, accounts: DataFrame, redemptions: DataFrame, as_of) -> DataFrame:
    """Per list, month and caller: players called, and how many of them logged in or redeemed a
    reward on a later day up to ``as_of``.

    A player came back after the first call exactly if the latest such day up to ``as_of`` is
    later, so each side is one row per player before the join."""
    def latest(rows: DataFrame, day, name: str) -> DataFrame:
        return (rows.select(F.col("username").alias("_user"), day.alias("_day")).filter(F.col("_user").isNotNull() & (F.col("_day") <= F.lit(as_of)))
                .groupBy("_user").agg(F.max("_day").alias(name)))

    group = ["list_name", "month", "caller"]
    contacts = (call_log.filter(before(as_of) & F.col("username").isNotNull())
                .select("list_name", F.trunc("assign_date", "month").alias("month"),
                        F.coalesce(ustrip("caller"), F.lit("")).alias("caller"), "username", "assign_date")
                .groupBy(*group, "username").agg(F.min("assign_date").alias("first")))
    for rows, column, name in ((accounts, "last_login", "login"), (redemptions, "created_at", "redemption")):
        days = latest(rows, local_date(column, rows.schema[column].dataType), name)
        contacts = contacts.join(days, contacts["username"] == days["_user"], "left").drop("_user")
    return contacts.groupBy(*group).agg(
        F.count("*").alias("contacts"), F.count_if(F.col("login") > F.col("first")).alias("returned"),
        F.count_if(F.col("redemption") > F.col("first")).alias("redeemed"),
    ).withColumn("returned_share", F.col("returned") / F.col("contacts"))


def win_back_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the calls brought players back, per list, month and caller."""
    t = Inputs(spark, base_dir)
    return returning_players(t.call_log, t.accounts, t.redemptions, AS_OF)


WIN_BACK_REPORT_SQL = f"""
WITH contacts AS (
  SELECT list_name, CAST(date_trunc('month', assign_date) AS DATE) AS month, coalesce({sql_strip('caller')}, '') AS caller,
         username, min(assign_date) AS first_day
  FROM call_log WHERE assign_date < {AS_OF_SQL} AND username IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM accounts a WHERE a.username = c.username AND CAST(a.last_login AS DATE) > c.first_day
                    AND CAST(a.last_login AS DATE) <= {AS_OF_SQL}) AS back,
         EXISTS (SELECT 1 FROM redemptions r WHERE r.username = c.username
                 AND CAST((r.created_at AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) > c.first_day
                 AND CAST((r.created_at AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE) <= {AS_OF_SQL}) AS paid
  FROM contacts c)
SELECT list_name, month, caller, count(*) AS contacts, count_if(back)::BIGINT AS returned, count_if(paid)::BIGINT AS redeemed,
       count_if(back) / count(*) AS returned_share
FROM marked GROUP BY ALL
"""


def retries(history: DataFrame, as_of) -> DataFrame:
    """Per list and number of unreachable calls that a contact had earlier in the month, on either list:
    calls, those answered, and their share. ``history`` carries the contact key.

    Calls are first added up by contact and day, so the running count reads one row for each day on
    which a contact was called, however many rows a placeholder number has."""
    unreachable = F.col("answer_status").isin(*UNREACHABLE_STATUSES)
    answered = F.col("answer_status") == ANSWERED
    calls = history.filter(before(as_of) & (unreachable | answered)).withColumn("_copies", copies(history))
    days = calls.groupBy(*KEY, "assign_date").pivot("list_name", LISTS).agg(
        F.sum("_copies").alias("calls"), F.sum(F.when(answered, F.col("_copies"))).alias("answered"))
    missed = F.lit(0).cast("long")
    for name in LISTS:
        missed = missed + F.coalesce(f"{name}_calls", F.lit(0)) - F.coalesce(f"{name}_answered", F.lit(0))
    earlier = Window.partitionBy(*KEY, F.trunc("assign_date", "month")).orderBy("assign_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("unreachable_before", F.coalesce(F.sum(missed).over(earlier), F.lit(0)))
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(f"{name}_calls").alias("calls"),
                                       F.coalesce(f"{name}_answered", F.lit(0)).alias("answered")) for name in LISTS]))
    return days.select("unreachable_before", each).filter("calls > 0").groupBy("list_name", "unreachable_before").agg(
        F.sum("calls").alias("calls"), F.sum("answered").alias("answered")).withColumn("answered_share", F.col("answered") / F.col("calls"))


def retry_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often contacts answer after none, one, two or more unreachable calls that month."""
    t = Inputs(spark, base_dir)
    return retries(keyed_history(t.call_log, t.source_aliases), AS_OF)


_KEYED_CALLS_SQL = f"""
calls AS (SELECT list_name, assign_date, {sql_phone_key('phone')} AS phone_key, username, {sql_canonical('source')} AS source_key,
                 answer_status, result, recall_at, {sql_strip('caller')} AS caller FROM call_log WHERE assign_date < {AS_OF_SQL})"""

RETRY_YIELD_SQL = f"""
WITH {_KEYED_CALLS_SQL},
tried AS (SELECT *, answer_status = '{ANSWERED}' AS ok FROM calls
          WHERE answer_status = '{ANSWERED}' OR answer_status IN ({', '.join(f"'{s}'" for s in UNREACHABLE_STATUSES)})),
counted AS (
  SELECT list_name, ok, coalesce(count_if(NOT ok) OVER (
    PARTITION BY phone_key, username, source_key, date_trunc('month', assign_date) ORDER BY assign_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS unreachable_before FROM tried)
SELECT list_name, unreachable_before::BIGINT AS unreachable_before, count(*) AS calls, count_if(ok)::BIGINT AS answered,
       count_if(ok) / count(*) AS answered_share
FROM counted GROUP BY ALL
"""


def due_recalls(history: DataFrame, as_of, flags: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Contacts whose newest promised call-back is due on ``as_of`` or earlier and was not kept: the
    contact key, ``due_at`` and the ``caller`` who promised.

    ``flags`` are the contacts' suppression flags and ``redeemed`` the day's redeemers. People who
    answered or couldn't be reached stay, since that is when call-backs are promised; the other rules
    hold. A contact's promises and later calls are combined before the shuffle."""
    calls = history.filter(before(as_of) & (F.col("phone_key") != ""))
    written = ustrip("recall_at")
    time = F.when(written.rlike(f"^{RECALL_FORMAT}$"), F.try_to_timestamp(written, F.lit("dd-MM-yyyy HH:mm"))).cast("timestamp_ntz")
    promises = calls.withColumn("due_at", time).filter(F.to_date("due_at") >= F.col("assign_date"))
    name = F.when(~is_blank("caller"), ustrip("caller"))
    promises = promises.groupBy(*KEY, "assign_date", "due_at").agg(F.min(name).alias("caller")).groupBy(*KEY).agg(
        F.max(F.struct("assign_date", "due_at", "caller")).alias("promise"))
    due = promises.select(*KEY, "promise.*").filter(F.to_date("due_at") <= F.lit(as_of))
    reached = calls.filter(~is_blank("answer_status")).groupBy(*KEY).agg(F.max("assign_date").alias("last_call"))
    due = join_on_key(due, reached, "left").filter(
        F.col("last_call").isNull() | (F.col("last_call") <= F.col("assign_date")) | (F.col("last_call") < F.to_date("due_at")))
    blocked = flags.filter("blacklist OR not_interested OR invalid_number OR not_owner")
    due = join_on_key(due, blocked.select(*KEY), "left_anti")
    return due.join(redeemed.select("username"), "username", "left_anti").select(*KEY, "due_at", F.coalesce("caller", F.lit("")).alias("caller"))


def recall_due(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promised call-backs that are due today or overdue."""
    t = Inputs(spark, base_dir)
    calls = keyed_history(t.call_log, t.source_aliases)
    flags = contact_flags(calls, AS_OF, keyed_blacklist(t.blacklist, t.source_aliases))
    return due_recalls(calls, AS_OF, flags, redeemed_today(t.redemptions, AS_OF))


RECALL_DUE_SQL = f"""
WITH {_KEYED_CALLS_SQL},
promises AS (
  SELECT *, try_strptime({sql_strip('recall_at')}, '%d-%m-%Y %H:%M') AS due_at FROM calls
  WHERE phone_key <> '' AND regexp_full_match({sql_strip('recall_at')}, '{RECALL_FORMAT}')),
newest AS (
  SELECT *, dense_rank() OVER (PARTITION BY phone_key, username, source_key ORDER BY assign_date DESC, due_at DESC) AS r
  FROM promises WHERE CAST(due_at AS DATE) >= assign_date),
due AS (SELECT phone_key, username, source_key, due_at, assign_date, coalesce(min(nullif(caller, '')), '') AS caller FROM newest
        WHERE r = 1 AND CAST(due_at AS DATE) <= {AS_OF_SQL} GROUP BY ALL)
SELECT phone_key, username, source_key, due_at, caller FROM due d
WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.phone_key = d.phone_key AND c.username IS NOT DISTINCT FROM d.username
                  AND c.source_key IS NOT DISTINCT FROM d.source_key AND (
                    (coalesce({sql_strip('c.answer_status')}, '') <> '' AND c.assign_date > d.assign_date AND c.assign_date >= CAST(d.due_at AS DATE))
                    OR c.result IN ('{INVALID_NUMBER}', '{NOT_OWNER}') OR (c.result = '{NOT_INTERESTED}' AND c.assign_date >= {MONTH_START_SQL})))
  AND NOT EXISTS (SELECT 1 FROM blacklist b WHERE {sql_phone_key('b.phone')} = d.phone_key AND b.username IS NOT DISTINCT FROM d.username
                  AND {sql_canonical('b.source_key')} IS NOT DISTINCT FROM d.source_key)
  AND NOT EXISTS (SELECT 1 FROM ({REDEEMED_TODAY_SQL}) r WHERE r.username = d.username)
"""
