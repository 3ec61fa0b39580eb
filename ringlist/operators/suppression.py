"""Suppression: who must not be called today.

Rules, each over the contact key unless stated:

``blacklist``       a blacklist entry matches all three key parts (always active)
``unreachable``     N or more calls this month ended in an unreachable status
``answered``        a call this month was answered
``not_interested``  a call this month ended "not interested"
``invalid_number``  any call before today ended "invalid number" (a lifetime ban)
``not_owner``       any call before today reached someone who does not own the account
``redeemed``        the username redeemed a reward today, on any source

"This month" is the calendar month of ``as_of``, before ``as_of``; both lists' history
counts. All history rules come from one aggregate over history and blacklist rows keyed
by contact, joined once to the pool, so the history is shuffled once, pre-aggregated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE, as_date, local_day_bounds, month_start
from ringlist.functions.statuses import (
    ANSWERED,
    INVALID_NUMBER,
    NOT_INTERESTED,
    NOT_OWNER,
    UNREACHABLE_STATUSES,
)
from ringlist.operators.keys import KEY, join_on_key, with_contact_key

# Rule names in report order.
RULES = ("blacklist", "unreachable", "answered", "not_interested", "redeemed", "invalid_number", "not_owner")
DEFAULT_UNREACHABLE_MIN = 2


def clamp_unreachable_min(n: int) -> int:
    """The unreachable threshold is allowed from 1 to 10."""
    return max(1, min(10, int(n)))


@dataclass(frozen=True)
class Toggles:
    """Switches of the optional rules; the blacklist is always active."""

    drop_unreachable_repeat: bool = True
    drop_answered_this_month: bool = True
    drop_invalid_number: bool = True
    drop_not_interested_this_month: bool = True
    drop_not_owner_as_blacklist: bool = True
    drop_redeemed_today: bool = True
    unreachable_min_count: int = DEFAULT_UNREACHABLE_MIN

    def active(self) -> dict[str, bool]:
        return {
            "blacklist": True,
            "unreachable": self.drop_unreachable_repeat,
            "answered": self.drop_answered_this_month,
            "not_interested": self.drop_not_interested_this_month,
            "redeemed": self.drop_redeemed_today,
            "invalid_number": self.drop_invalid_number,
            "not_owner": self.drop_not_owner_as_blacklist,
        }


def keyed_history(call_log: DataFrame, aliases: DataFrame | None, source_col: str = "source") -> DataFrame:
    """History rows with the contact key."""
    return with_contact_key(call_log, aliases, source_col)


def keyed_blacklist(blacklist: DataFrame, aliases: DataFrame | None) -> DataFrame:
    src = "source_key" if "source_key" in blacklist.columns else "platform"
    return with_contact_key(blacklist, aliases, src).select(*KEY)


def this_month(as_of: dt.date | str, col: str = "assign_date") -> Column:
    """``assign_date`` in the calendar month of ``as_of`` and before it (pushable literals)."""
    d = as_date(as_of)
    return (F.col(col) >= F.lit(month_start(d))) & (F.col(col) < F.lit(d))


def before(as_of: dt.date | str, col: str = "assign_date") -> Column:
    return F.col(col) < F.lit(as_date(as_of))


def copies(history: DataFrame) -> Column:
    """How many equal rows a history row stands for: more than one only in a compacted month."""
    return F.coalesce(F.col("copies"), F.lit(1)).cast("long") if "copies" in history.columns else F.lit(1).cast("long")


def contact_flags(history: DataFrame, as_of: dt.date | str, blacklist: DataFrame | None = None) -> DataFrame:
    """One row per contact key with a relevant outcome before ``as_of`` or in the blacklist, with
    ``unreachable`` (count this month) and boolean ``answered``, ``not_interested``,
    ``invalid_number``, ``not_owner`` and ``blacklist`` columns.

    ``history`` must already carry the key (see :func:`keyed_history`); rows from today or
    later are ignored, so a rerun reads the same history. Only rows whose status or result a rule
    names are read. A compacted row counts as its number of ``copies``."""
    month = this_month(as_of)
    relevant = F.col("result").isin(INVALID_NUMBER, NOT_OWNER) | (
        month & (F.col("answer_status").isin(ANSWERED, *UNREACHABLE_STATUSES) | (F.col("result") == F.lit(NOT_INTERESTED))))
    h = history.filter(before(as_of) & relevant).select(
        *KEY,
        F.when(month & F.col("answer_status").isin(*UNREACHABLE_STATUSES), copies(history)).otherwise(0).alias("_unreach"),
        (month & (F.col("answer_status") == F.lit(ANSWERED))).alias("_answered"),
        (month & (F.col("result") == F.lit(NOT_INTERESTED))).alias("_not_interested"),
        (F.col("result") == F.lit(INVALID_NUMBER)).alias("_invalid"),
        (F.col("result") == F.lit(NOT_OWNER)).alias("_not_owner"),
        F.lit(False).alias("_blacklist"),
    )
    if blacklist is not None:
        b = blacklist.select(
            *KEY,
            F.lit(0).alias("_unreach"),
            F.lit(False).alias("_answered"),
            F.lit(False).alias("_not_interested"),
            F.lit(False).alias("_invalid"),
            F.lit(False).alias("_not_owner"),
            F.lit(True).alias("_blacklist"),
        )
        h = h.unionByName(b)
    def flag(c: str) -> Column:
        return F.coalesce(F.bool_or(F.col(c)), F.lit(False))

    return h.groupBy(*KEY).agg(
        F.sum("_unreach").cast("long").alias("unreachable"),
        flag("_answered").alias("answered"),
        flag("_not_interested").alias("not_interested"),
        flag("_invalid").alias("invalid_number"),
        flag("_not_owner").alias("not_owner"),
        flag("_blacklist").alias("blacklist"),
    )


def redeemed_today(redemptions: DataFrame, as_of: dt.date | str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct non-null usernames with a redemption on the local ``as_of`` day.

    ``created_at`` is an instant; the local day is the half-open range of instants between
    two local midnights, given as literals so the scan filters row groups."""
    start, end = local_day_bounds(as_of, zone)
    rows = redemptions.filter((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    return rows.filter(F.col("username").isNotNull()).select("username").distinct()


def rule_columns(pool: DataFrame, flags: DataFrame, redeemed: DataFrame | None,
                 unreachable_min: int = DEFAULT_UNREACHABLE_MIN) -> DataFrame:
    """The pool with one boolean ``rule_<name>`` column per rule (true when it matches)."""
    n = clamp_unreachable_min(unreachable_min)
    joined = join_on_key(pool, flags, "left")
    out = joined
    for r in ("answered", "not_interested", "invalid_number", "not_owner", "blacklist"):
        out = out.withColumn(f"rule_{r}", F.coalesce(F.col(r), F.lit(False)))
    out = out.withColumn("rule_unreachable", F.coalesce(F.col("unreachable"), F.lit(0)) >= F.lit(n))
    out = out.drop("answered", "not_interested", "invalid_number", "not_owner", "blacklist", "unreachable")
    if redeemed is None:
        return out.withColumn("rule_redeemed", F.lit(False))
    r = redeemed.select(F.col("username").alias("_redeemed_user")).withColumn("_redeemed", F.lit(True))
    out = out.join(r, out["username"] == r["_redeemed_user"], "left")
    return out.withColumn("rule_redeemed", F.coalesce(F.col("_redeemed"), F.lit(False))).drop("_redeemed_user", "_redeemed")


def suppress(pool: DataFrame, flags: DataFrame, redeemed: DataFrame | None = None,
             toggles: Toggles = Toggles()) -> DataFrame:
    """Rows of ``pool`` that pass every active rule, with the pool's own columns.

    Disabled rules drop nothing; absent inputs drop nothing. Order columns pass through."""
    active = toggles.active()
    if not active["redeemed"]:
        redeemed = None
    flagged = rule_columns(pool, flags, redeemed, toggles.unreachable_min_count)
    hit = F.lit(False)
    for r, on in active.items():
        if on:
            hit = hit | F.col(f"rule_{r}")
    return flagged.filter(~hit).select(*pool.columns)


def audit_rows(flagged: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per (pool row, matching rule) from a :func:`rule_columns` result."""
    names = F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in RULES])
    return flagged.select(id_col, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule"))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows each rule matches (overlapping), plus ``pool`` size and ``kept`` rows, in one
    aggregate over the flagged pool."""
    any_hit = F.lit(False)
    for r in RULES:
        any_hit = any_hit | F.col(f"rule_{r}")
    aggs = [F.count(F.lit(1)).alias("pool")]
    aggs += [F.count_if(F.col(f"rule_{r}")).alias(r) for r in RULES]
    aggs.append(F.count_if(~any_hit).alias("kept"))
    one = flagged.agg(*aggs)
    names = ["pool", *RULES, "kept"]
    stack = "stack({n}, {pairs}) as (rule, removed)".format(
        n=len(names), pairs=", ".join(f"'{c}', `{c}`" for c in names)
    )
    return one.selectExpr(stack).select("rule", F.col("removed").cast("long"))
