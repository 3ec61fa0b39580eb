"""Input health checks and history reports, each one aggregate over a whole table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringlist.functions.dates import as_date
from ringlist.functions.phones import phone_key
from ringlist.functions.statuses import (
    ANSWERED,
    KNOWN_ANSWER_STATUSES,
    KNOWN_RESULTS,
    NOT_INTERESTED,
    UNREACHABLE_STATUSES,
)
from ringlist.functions.text import (
    MIX_TRUE_TOKENS,
    ROSTER_FALSE_TOKENS,
    ROSTER_TRUE_TOKENS,
    is_blank,
    is_finite_positive,
    to_double,
    ustrip,
)
from ringlist.operators.candidates import canonical_source

ACCOUNT_ISSUES = ("no_phone", "no_activity", "future_activity", "unknown_source", "repeated_content")


def _unpivot(one_row: DataFrame, names, label: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def account_validation(accounts: DataFrame, aliases: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows with each data problem that affects the lists (a row counts under each of its
    issues; every issue is reported, 0 included).

    ``repeated_content`` rows equal an earlier row in every column but ``row_id``; their
    number is the row count minus the number of distinct contents, a grouping that
    combines copies map-side however many copies one content has."""
    d = as_date(as_of)
    content = [c for c in accounts.columns if c != "row_id"]
    canon = aliases.select(F.col("canonical").alias("_known")).distinct()
    mapped = canonical_source(accounts, aliases, out="_src")
    known = mapped.join(canon, mapped["_src"] == canon["_known"], "left")
    activity = F.coalesce(F.to_date("last_login"), F.to_date("last_seen"))
    flagged = known.select(
        (phone_key("phone") == F.lit("")).alias("no_phone"),
        (F.col("last_login").isNull() & F.col("last_seen").isNull()).alias("no_activity"),
        F.coalesce(activity > F.lit(d), F.lit(False)).alias("future_activity"),
        F.col("_known").isNull().alias("unknown_source"),
    )
    names = [i for i in ACCOUNT_ISSUES if i != "repeated_content"]
    counts = flagged.agg(*[F.count_if(F.col(i)).alias(i) for i in names])
    groups = accounts.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_content"))
    rows = _unpivot(counts, names, "issue", "rows").unionByName(_unpivot(repeats, ["repeated_content"], "issue", "rows"))
    return rows.select("issue", F.col("rows").cast("long"))


def roster_validation(roster: DataFrame) -> DataFrame:
    """Roster rows the caller reader ignores or may misread: ``blank_name``,
    ``repeated_name`` (every row of a name held by several rows) and ``unknown_flag``."""
    name = ustrip("name")
    flag = F.lower(ustrip("available"))
    num = to_double("available")
    known = flag.isin(*ROSTER_TRUE_TOKENS) | flag.isin(*ROSTER_FALSE_TOKENS) | (num.isNotNull() & ~F.isnan(num))
    base = roster.select("row_id", name.alias("_name"), flag.alias("_flag"), known.alias("_known"))
    counts = base.filter(~is_blank("_name")).groupBy("_name").agg(F.count(F.lit(1)).alias("_n"))
    j = base.join(counts, "_name", "left")
    issues = F.array(
        F.when(is_blank("_name"), F.lit("blank_name")),
        F.when(F.col("_n") > 1, F.lit("repeated_name")),
        F.when((F.coalesce(F.col("_flag"), F.lit("")) != "") & ~F.coalesce(F.col("_known"), F.lit(False)), F.lit("unknown_flag")),
    )
    return j.select(F.col("row_id").cast("long"), F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def mix_validation(source_mix: DataFrame) -> DataFrame:
    """Source-mix rows that contribute no weight, with each reason: ``disabled``,
    ``blank_source``, ``bad_weight``, and ``superseded`` for an enabled, usable row whose
    source has a later usable row that replaces its weight."""
    key = ustrip("source_key")
    enabled = F.coalesce(F.lower(ustrip("enabled")).isin(*MIX_TRUE_TOKENS), F.lit(False))
    w = to_double("mix_weight")
    good = F.coalesce(is_finite_positive(w), F.lit(False))
    base = source_mix.select("row_id", key.alias("_key"), enabled.alias("_on"), good.alias("_good"))
    usable = base["_on"] & base["_good"] & ~is_blank(base["_key"])
    last = F.max(F.when(usable, F.col("row_id"))).over(Window.partitionBy("_key"))
    j = base.withColumn("_usable", usable).withColumn("_last", last)
    reasons = F.array(
        F.when(~F.col("_on"), F.lit("disabled")),
        F.when(is_blank("_key"), F.lit("blank_source")),
        F.when(~F.col("_good"), F.lit("bad_weight")),
        F.when(F.col("_usable") & (F.col("row_id") < F.col("_last")), F.lit("superseded")),
    )
    return j.select(F.col("row_id").cast("long"), F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))


def shared_phone_report(accounts: DataFrame, k: int = 3) -> DataFrame:
    """Non-empty phone keys held by at least ``k`` distinct usernames, with the number of
    usernames and of account rows. Counting distinct users per key is a two-level
    aggregate (key and user first), so a placeholder number held by a third of all
    players is combined map-side."""
    keyed = accounts.select(phone_key("phone").alias("phone_key"), "username").filter(F.col("phone_key") != "")
    per_user = keyed.groupBy("phone_key", "username").agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_user.groupBy("phone_key").agg(
        F.count("username").alias("usernames"), F.sum("_rows").cast("long").alias("accounts_rows")
    )
    return per_key.filter(F.col("usernames") >= F.lit(int(k))).select("phone_key", F.col("usernames").cast("long"), "accounts_rows")


def status_word_audit(call_log: DataFrame) -> DataFrame:
    """Answer statuses and results that are not exactly a known word, with their row counts."""
    a = call_log.select(F.lit("answer_status").alias("column_name"), F.col("answer_status").alias("value")).filter(
        F.col("value").isNotNull() & ~F.col("value").isin(*KNOWN_ANSWER_STATUSES))
    r = call_log.select(F.lit("result").alias("column_name"), F.col("result").alias("value")).filter(
        F.col("value").isNotNull() & ~F.col("value").isin(*KNOWN_RESULTS))
    return a.unionByName(r).groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def list_overlap_check(call_log: DataFrame) -> DataFrame:
    """(day, phone key) pairs listed on both lists, with the rows on each."""
    keyed = call_log.select("assign_date", phone_key("phone").alias("phone_key"), "list_name").filter(F.col("phone_key") != "")
    per = keyed.groupBy("assign_date", "phone_key").agg(
        F.count_if(F.col("list_name") == "Tier A").alias("tier_a_rows"),
        F.count_if(F.col("list_name") == "Non A").alias("non_a_rows"),
    )
    return per.filter((F.col("tier_a_rows") > 0) & (F.col("non_a_rows") > 0)).select(
        "assign_date", "phone_key", F.col("tier_a_rows").cast("long"), F.col("non_a_rows").cast("long"))


def late_outcomes(call_log: DataFrame, days: int = 1) -> DataFrame:
    """Rows whose outcome was entered more than ``days`` days after the list date."""
    lag = F.datediff(F.to_date("updated_at"), F.col("assign_date"))
    return call_log.filter(F.col("updated_at").isNotNull() & (lag > F.lit(int(days)))).select(
        "list_name", "assign_date", "username", "phone", "updated_at", lag.cast("int").alias("lag_days"))


def history_identity_check(call_log: DataFrame) -> DataFrame:
    """(list, day, phone key) identities held by more than one history row."""
    keyed = call_log.select("list_name", "assign_date", phone_key("phone").alias("phone_key"))
    per = keyed.groupBy("list_name", "assign_date", "phone_key").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return per.filter(F.col("rows") > 1)


def caller_outcome_summary(call_log: DataFrame) -> DataFrame:
    """Per caller and month: rows listed and how many were answered, unreachable, not
    interested, or still blank. Other spellings count only as listed."""
    rows = call_log.filter(~is_blank("caller")).withColumn("caller", ustrip("caller")).withColumn(
        "month", F.trunc("assign_date", "month"))
    return rows.groupBy("caller", "month").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("answer_status") == F.lit(ANSWERED)).alias("answered"),
        F.count_if(F.col("answer_status").isin(*UNREACHABLE_STATUSES)).alias("unreachable"),
        F.count_if(F.col("result") == F.lit(NOT_INTERESTED)).alias("not_interested"),
        F.count_if(F.col("answer_status").isNull() & F.col("result").isNull()).alias("blank"),
    ).select("caller", "month", *[F.col(c).cast("long") for c in ("listed", "answered", "unreachable", "not_interested", "blank")])
