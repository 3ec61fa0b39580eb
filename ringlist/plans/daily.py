"""The daily job: both call lists from one pool, written as day partitions, with history.

One function builds the lists; presets give the three wirings in use:

``SPLIT``     the stand-alone jobs: no tier split, no suppression, raw-phone deduplication,
              the Non-A cap before anything else;
``COMBINED``  the combined run: shared pools, tier split after the cap, monthly history
              rules (matched on the canonical phone, each list by its own history), no
              blacklist or redemptions;
``DAILY``     the full daily job and the default: canonical phones and sources, one
              deduplication across all bands, tier split and every rule before the cap,
              lifetime top-up as the Tier A amount.

Deduplication comes before the tier split, so the two lists never share a phone.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE, as_date, day_key, month_start, month_title
from ringlist.functions.text import ustrip
from ringlist.operators import assignment, enrichment, layouts, pools, suppression
from ringlist.operators.candidates import is_tier_a
from ringlist.operators.keys import KEY
from ringlist.operators.ranking import rank_rows
from ringlist.plans.common import AS_OF, sql_inactive, sql_source_rank, sql_strip
from ringlist.plans.suppression_jobs import AUDITED_POOL_SQL
from ringlist.sources import bans, history
from ringlist.sources.tables import Inputs
from ringlist.sources.workspace import run_folder, stage

TIER_A = "Tier A"
NON_A = "Non A"
TITLE_PREFIX = "OUT"
HISTORY_COLUMNS = ("list_name", "assign_date", "username", "phone", "source", "caller", "recall_at",
                   "call_status", "answer_status", "result", "updated_at", "note")


@dataclasses.dataclass(frozen=True)
class DailyOptions:
    as_of: dt.date = AS_OF
    zone: str = DEFAULT_ZONE
    per_caller_target: int = assignment.DEFAULT_PER_CALLER_TARGET
    raw_phone_dedupe: bool = False      # deduplicate on the phone text as typed
    tier_a_from_hot_only: bool = False  # deduplicate the Tier A pool within the Hot band only
    split_tiers: bool = True            # Tier A accounts stay off the Non-A list
    cap_first: bool = False             # cap the Non-A pool before the tier split and suppression
    history_rules: bool = True
    own_history: bool = False           # a list's history rules count calls from that list alone
    blacklist: bool = True
    redemptions: bool = True
    lifetime_bans: bool = True          # any-month bans for invalid numbers and wrong owners
    aliases: bool = True                # map sources through the alias table
    band_table: bool = True             # bands from the band table rather than fixed ranges
    topup_amount: bool = True
    raw_source_column: bool = False     # show the source as typed on the lists
    calling_code: str = layouts.DEFAULT_CALLING_CODE
    unreachable_min_count: int = suppression.DEFAULT_UNREACHABLE_MIN
    rules_off: tuple[str, ...] = ()     # single rules of suppression.RULES that drop nobody
    audit: bool = False                 # also write suppressed rows and their rules as CSV

    def __post_init__(self):
        if unknown := set(self.rules_off) - set(suppression.RULES[1:]):
            raise ValueError(f"no optional rules: {sorted(unknown)}")


DAILY = DailyOptions()
SPLIT = DailyOptions(raw_phone_dedupe=True, tier_a_from_hot_only=True, split_tiers=False, cap_first=True,
                     history_rules=False, blacklist=False, redemptions=False, lifetime_bans=False, aliases=False,
                     band_table=False, topup_amount=False, raw_source_column=True, calling_code="=+66")
COMBINED = dataclasses.replace(SPLIT, split_tiers=True, history_rules=True, own_history=True)
FIXED_BANDS = dataclasses.replace(DAILY, band_table=False)


class DailyLists:
    """Both lists of one day, built lazily from the input tables (``Inputs``), an optional
    history table (defaults to the input call log) and, if a stream keeps them, the usernames that
    redeemed that day (by default they are looked up in the input redemptions)."""

    def __init__(self, inputs: Inputs, options: DailyOptions = DAILY, history_table: DataFrame | None = None,
                 stage_root: str | None = None, redeemed: DataFrame | None = None):
        self.t = inputs
        self.o = options
        self.history = inputs.call_log if history_table is None else history_table
        self.redeemed = redeemed
        self.stage_root = stage_root or run_folder(inputs.spark, "daily-stage")
        self._stages = 0
        self._deduped: DataFrame | None = None

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result under this job's stage folder and read it back.
        Each stage gets its own folder, so no staged table is overwritten while read."""
        self._stages += 1
        return stage(df, f"{self.stage_root}/{self._stages:02d}-{name}")

    @property
    def key(self) -> str:
        return "phone" if self.o.raw_phone_dedupe else "phone_key"

    def banded(self) -> DataFrame:
        """Candidates in a band, with the columns that the lists need: the raw source only if they show it."""
        o = self.o
        aliases = self.t.source_aliases if o.aliases else None
        accounts = self.t.accounts.withColumn("raw_source", F.col("source_key"))
        if o.band_table:
            pool = pools.table_banded_pool(accounts, aliases, self.t.bands, o.as_of, zone=o.zone)
        else:
            pool = pools.banded_pool(accounts, o.as_of, aliases, zone=o.zone)
        pool = pool.drop("phone_digits", "window_label", *[] if o.raw_source_column else ["raw_source"])
        return pool if o.raw_phone_dedupe else pool.filter(F.col("phone_key") != "")  # nobody to call

    def deduped(self) -> DataFrame:
        """The banded pool, one row per phone; computed and staged once per job."""
        if self._deduped is None:
            self._deduped = self.staged(pools.dedupe_by_phone(self.banded(), self.key), "deduped")
        return self._deduped

    def callers(self) -> DataFrame:
        return assignment.available_callers(self.t.roster)

    def mix(self) -> DataFrame:
        """The enabled weights, or an even split when none is usable."""
        return assignment.normalize_mix(self.t.source_mix, enabled_only=True).withColumnRenamed("weight", "mix_weight")

    def _toggles(self) -> suppression.Toggles:
        o = self.o
        return suppression.Toggles(
            drop_unreachable_repeat=o.history_rules, drop_answered_this_month=o.history_rules,
            drop_not_interested_this_month=o.history_rules, drop_invalid_number=o.history_rules and o.lifetime_bans,
            drop_not_owner_as_blacklist=o.history_rules and o.lifetime_bans, drop_redeemed_today=o.redemptions,
            unreachable_min_count=o.unreachable_min_count)

    def flagged(self, pool: DataFrame, list_name: str) -> DataFrame:
        """The pool with one ``rule_*`` column per suppression rule, as they hold for a list."""
        o = self.o
        aliases = self.t.source_aliases if o.aliases else None
        hist = suppression.keyed_history(self.history, aliases)
        if o.own_history:
            hist = hist.filter(F.col("list_name") == list_name)
        if not o.history_rules:
            hist = hist.filter(F.lit(False))
        bl = suppression.keyed_blacklist(self.t.blacklist, aliases) if o.blacklist else None
        flags = suppression.contact_flags(hist, o.as_of, bl)
        red = None
        if o.redemptions:
            red = suppression.redeemed_today(self.t.redemptions, o.as_of, o.zone) if self.redeemed is None else self.redeemed.select("username")
        return suppression.rule_columns(pool, flags, red, o.unreachable_min_count)

    def suppressed(self, flagged: DataFrame, columns) -> DataFrame:
        active = self._toggles().active()
        hit = F.lit(False)
        for r, on in active.items():
            if on and r not in self.o.rules_off:
                hit = hit | F.col(f"rule_{r}")
        return flagged.filter(~hit).select(*columns)

    def suppress(self, pool: DataFrame, list_name: str) -> DataFrame:
        if not (self.o.history_rules or self.o.blacklist or self.o.redemptions):
            return pool
        return self.suppressed(self.flagged(pool, list_name), pool.columns)

    def _source(self):
        return F.col("raw_source") if self.o.raw_source_column else F.col("source_key")

    def tier_a_pool(self, deduped: DataFrame | None = None) -> DataFrame:
        o = self.o
        if o.tier_a_from_hot_only:
            hot = self.banded().filter(F.col("band_rank") == 0)
            pool = pools.first_per_key(hot, [self.key], ["source_rank", "row_id"])
        elif deduped is None and self._deduped is None:
            # The earliest band wins a phone, so later bands need not be read for this one.
            pool = pools.dedupe_by_phone(self.banded().filter(F.col("band_rank") == 0), self.key)
        else:
            pool = (self.deduped() if deduped is None else deduped).filter(F.col("band_rank") == 0)
        if o.split_tiers:
            pool = pool.filter(is_tier_a("tier"))
        return pool

    def tier_a_rows(self, pool: DataFrame | None = None) -> DataFrame:
        """Accounts of the Tier A list: hot (high tier when tiers are split), suppressed,
        numbered by source priority and load order. A given ``pool`` is suppressed already."""
        rows = self.suppress(self.tier_a_pool(), TIER_A) if pool is None else pool
        if self.o.topup_amount:
            rows = enrichment.join_lifetime_topup(rows, self.t.lifetime_topup)
        return rank_rows(rows, ["source_rank"], "row_id", "serial_no")

    def tier_a_layout(self, rows: DataFrame) -> DataFrame:
        amount = "total_topup" if self.o.topup_amount else None
        return layouts.tier_a_layout(rows, self.o.as_of, source_expr=self._source(), amount_col=amount)

    def tier_a_list(self, pool: DataFrame | None = None) -> DataFrame:
        """The Tier A list in its layout."""
        return self.tier_a_layout(self.tier_a_rows(pool))

    def non_a_pool(self, deduped: DataFrame | None = None) -> DataFrame:
        """The capped Non-A pool; the cap comes first or last as the options say. If last, the
        rows' ``position`` is their place on the list."""
        o = self.o
        base = self.deduped() if deduped is None else deduped
        target = pools.day_target(self.callers(), o.per_caller_target)
        if o.cap_first:
            capped = pools.waterfall_fill(base, target).drop("position")
            if o.split_tiers:
                capped = capped.filter(~is_tier_a("tier"))
            return self.suppress(capped, NON_A)
        eligible = base.filter(~is_tier_a("tier")) if o.split_tiers else base
        return pools.waterfall_fill(self.staged(self.suppress(eligible, NON_A), "eligible"), target)

    def listed(self) -> DataFrame:
        """Accounts on either list, without the deal to callers: ``list_name``, ``row_id`` and contact key."""
        self.deduped()
        both = [(TIER_A, self.suppress(self.tier_a_pool(), TIER_A)), (NON_A, self.non_a_pool())]
        tier_a, non_a = (rows.select(F.lit(name).alias("list_name"), "row_id", *KEY) for name, rows in both)
        return tier_a.unionByName(non_a)

    def non_a_rows(self, pool: DataFrame | None = None) -> DataFrame:
        """Accounts of the Non-A list: the capped pool dealt to callers, numbered in pool order."""
        capped = self.non_a_pool() if pool is None else pool
        # Callers and runs are written first: their size tells Spark to leave the queues where they are.
        callers = self.staged(self.callers(), "callers")
        mix = self.mix()
        queues = self.staged(assignment.source_queues(capped, mix), "queues")
        runs = self.staged(assignment.draw_runs(queues, callers, mix, self.o.per_caller_target), "runs")
        dealt = self.staged(assignment.attach_callers(queues, runs, callers), "dealt")
        return dealt.withColumnRenamed("position", "serial_no") if "position" in dealt.columns else pools.rank_pool(dealt, "serial_no")

    def non_a_layout(self, rows: DataFrame) -> DataFrame:
        return layouts.non_a_layout(rows, self.o.as_of, calling_code=self.o.calling_code, caller_col="caller",
                                    source_expr=self._source())

    def non_a_list(self, pool: DataFrame | None = None) -> DataFrame:
        """The Non-A list in its layout."""
        return self.non_a_layout(self.non_a_rows(pool))


def write_sheet(rows: DataFrame, root: str, name: str, as_of: dt.date | str) -> str:
    """Write a list as CSV under its sheet headers, in sheet order; the folder written."""
    headers = layouts.TIER_A_HEADERS if name == TIER_A else layouts.NON_A_HEADERS
    folder = history.day_folder(f"{root}/sheets", name, as_of)
    # A list read back from its day folder has lost the day, which the folder's name holds.
    rows = rows.withColumn("assign_date", day_key(F.lit(as_date(as_of))))
    layouts.with_sheet_headers(rows, headers).write.mode("overwrite").option("header", True).csv(folder)
    return folder


def history_rows(tier_a: DataFrame, non_a: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Today's rows of both lists in the history layout, outcomes blank. The Non-A list shows
    numbers without their trunk zero; history gets it back, so that matching, which removes one
    zero, finds them again."""
    d = as_date(as_of)
    blank = F.lit(None).cast("string")

    def rows(df: DataFrame, name: str, caller, phone) -> DataFrame:
        return df.select(F.lit(name).alias("list_name"), F.lit(d).alias("assign_date"), "username",
                         phone.alias("phone"), F.col("source"), caller.alias("caller"),
                         blank.alias("recall_at"), blank.alias("call_status"), blank.alias("answer_status"),
                         blank.alias("result"), F.lit(None).cast("timestamp_ntz").alias("updated_at"), blank.alias("note"))

    number = F.col("phone_number")
    full = F.when(number != "", F.concat(F.lit("0"), number)).otherwise(number)
    return rows(tier_a, TIER_A, F.lit(None).cast("string"), number).unionByName(rows(non_a, NON_A, F.col("telesale"), full))


def calls_before(spark: SparkSession, inputs: Inputs, root: str, as_of: dt.date | str) -> DataFrame:
    """The calls that a run for ``as_of`` has to know: this month's before that day, and the banning ones of
    all earlier months from the table of bans at ``{root}/bans``, which is first brought up to date."""
    past, day = f"{root}/history", as_date(as_of)
    bans.refresh(spark, past, f"{root}/bans")
    banned = bans.banning_calls(spark, f"{root}/bans").filter(F.col("assign_date") < F.lit(month_start(day)))
    days = history.current_days(spark, past, f"list_name=*/month={month_start(day).isoformat()}/assign_date=*")
    # Before the month's first run there is no history of it; the call log lends its columns.
    month = history.read_history(spark, past, merge_schema=True, days=list(days.values())) if days else inputs.call_log.filter(F.lit(False))
    return month.filter(F.col("assign_date") < F.lit(day)).unionByName(banned, allowMissingColumns=True)


def run_daily(spark: SparkSession, inputs: Inputs, root: str, options: DailyOptions = DAILY,
              stop_after: str | None = None, redeemed: DataFrame | None = None) -> DataFrame:
    """Build both lists, replace today's list folders under ``{root}/lists``, replace
    today's rows of both lists in the history table at ``{root}/history`` and return one
    summary row per list.

    The deduplicated, flagged pool is written once to ``{root}/stage`` so both lists read a
    short lineage, and a lost executor recomputes from that table. Every write replaces a
    day, so a rerun for the same day, after a crash or not, leaves the same state. Of history,
    only this month and days changed since the last run are read; today's old rows are ignored.
    ``redeemed`` are the day's redeemers, if a stream keeps them."""
    o = options
    job = DailyLists(inputs, o, calls_before(spark, inputs, root, o.as_of), f"{root}/stage/{o.as_of.isoformat()}", redeemed)
    staged = job.staged(job.flagged(pools.dedupe_by_phone(job.banded(), job.key), NON_A), "flagged")
    cols = [c for c in staged.columns if not c.startswith("rule_") and c != "phone_key"]  # the lists show the phone itself
    rows = job.suppressed(staged, cols)
    if o.audit:
        found = suppression.audit_rows(staged).filter(~F.col("rule").isin(*o.rules_off))
        found.write.mode("overwrite").option("header", True).csv(f"{root}/audit/{o.as_of.isoformat()}")

    tier_a = job.tier_a_list(job.tier_a_pool(rows)) if not o.tier_a_from_hot_only else job.tier_a_list()
    lists = f"{root}/lists"
    written_a = spark.read.parquet(history.replace_day(tier_a, lists, TIER_A, o.as_of))
    if stop_after == "tier_a":
        raise RuntimeError("run stopped after the Tier A list")
    target = pools.day_target(job.callers(), o.per_caller_target)
    # Suppression flags are known, so either order of cap and suppression is a filter.
    pool = pools.waterfall_fill(staged, target).drop("position") if o.cap_first else rows
    if o.split_tiers:
        pool = pool.filter(~is_tier_a("tier"))
    capped = job.suppressed(pool, cols) if o.cap_first else pools.waterfall_fill(pool, target)
    written_n = spark.read.parquet(history.replace_day(job.non_a_list(capped), lists, NON_A, o.as_of))
    write_sheet(written_a, root, TIER_A, o.as_of)
    write_sheet(written_n, root, NON_A, o.as_of)
    today = history_rows(written_a, written_n, o.as_of)
    for name in (TIER_A, NON_A):
        history.replace_day(today.filter(F.col("list_name") == name), f"{root}/history", name, o.as_of)
    return run_summary(written_a, written_n, lists, o.as_of)


def run_summary(tier_a: DataFrame, non_a: DataFrame, lists_root: str, as_of: dt.date | str) -> DataFrame:
    """Per list: month title, day key, row count (0 for an empty list), the list's folder
    under ``lists_root`` and the notice text."""
    d = as_date(as_of)

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("list_name"), F.lit(d).alias("assign_date"), "row_count",
            F.lit(history.day_folder(lists_root, name, d)[len(lists_root.rstrip("/")) + 1:]).alias("location"))

    out = one(tier_a, TIER_A).unionByName(one(non_a, NON_A))
    out = out.withColumn("month_title", month_title(TITLE_PREFIX, "list_name", "assign_date")).withColumn(
        "day_key", day_key("assign_date"))
    msg = F.format_string("%s: tab %s written with %d rows", F.col("month_title"), F.col("day_key"), F.col("row_count"))
    return out.select("list_name", "assign_date", "month_title", "day_key", "row_count", "location", msg.alias("message"))


def start_history(spark: SparkSession, inputs: Inputs, root: str, as_of: dt.date | str) -> None:
    """Seed ``{root}/history`` with the input call log before ``as_of``."""
    h = inputs.call_log.select(*HISTORY_COLUMNS).filter(F.col("assign_date") < F.lit(as_date(as_of)))
    history.write_history(h, f"{root}/history")


# Named queries.

def split_tier_a_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-alone Tier A job: hot accounts of all sources, one per raw phone."""
    return DailyLists(Inputs(spark, base_dir), SPLIT).tier_a_list()


SPLIT_TIER_A_LIST_SQL = """
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY sr, row_id) AS rn FROM (
    SELECT *, CASE regexp_replace(source_key, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') WHEN 'pc_th' THEN 0
                   WHEN 'mobile_th' THEN 1 ELSE 2 END AS sr,
           coalesce(date_diff('day', coalesce(CAST(last_login AS DATE), CAST(last_seen AS DATE)), DATE '2026-02-27'), -1) AS d
    FROM accounts) WHERE d BETWEEN 3 AND 7)
SELECT row_number() OVER (ORDER BY sr, row_id) AS serial_no, username,
       regexp_replace(coalesce(phone, ''), '[^\\p{Nd}]', '', 'g') AS phone_number, source_key AS source, tier,
       d::INT AS inactive_days, NULL::DECIMAL(18,2) AS amount, ark_gem_balance AS ark_gem, reward_tier AS reward,
       '27-02-2026' AS assign_date
FROM h WHERE rn = 1
"""


def split_non_a_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-alone Non-A job: capped pool by raw phone, dealt by source mix."""
    return DailyLists(Inputs(spark, base_dir), SPLIT).non_a_list()


def combined_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """The combined run: both lists from shared pools, tier split after the cap, monthly
    history rules, then assignment; one row per list row with its list name."""
    job = DailyLists(Inputs(spark, base_dir), COMBINED)
    a = job.tier_a_list().select(F.lit(TIER_A).alias("list_name"), "serial_no", "username", "phone_number", "source",
                                 "tier", "inactive_days", F.lit("").alias("telesale"))
    n = job.non_a_list().select(F.lit(NON_A).alias("list_name"), "serial_no", "username", "phone_number", "source",
                                "tier", "inactive_days", "telesale")
    return a.unionByName(n)


def daily_tier_a_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's Tier A list: hot, high tier, one per canonical phone, every rule, top-up as amount."""
    return DailyLists(Inputs(spark, base_dir), DAILY).tier_a_list()


def daily_non_a_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's Non-A list: suppressed before the cap, filled band by band, dealt by source mix."""
    return DailyLists(Inputs(spark, base_dir), DAILY).non_a_list()


def daily_tier_a_list_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is on today's Tier A list, in which order and with which top-up, after writing the
    list under its sheet headers."""
    job = DailyLists(Inputs(spark, base_dir), FIXED_BANDS)
    rows = job.staged(job.tier_a_rows(), "tier-a")
    write_sheet(job.tier_a_layout(rows), job.stage_root, TIER_A, AS_OF)
    return rows.select("serial_no", "row_id", F.col("total_topup").alias("amount"))


DAILY_TIER_A_LIST_ROWS_SQL = f"""
WITH {AUDITED_POOL_SQL}
SELECT row_number() OVER (ORDER BY {sql_source_rank('p.source_key')}, p.row_id) AS serial_no, p.row_id,
       (SELECT sum(total_topup) FROM lifetime_topup l WHERE l.username = p.username)::DECIMAL(18,2) AS amount
FROM pool p JOIN f USING (row_id) JOIN accounts a USING (row_id)
WHERE NOT (blacklist OR unreachable OR answered OR not_interested OR redeemed OR invalid_number OR not_owner)
  AND p.phone_key <> '' AND {sql_inactive('a.')} BETWEEN 3 AND 7
  AND starts_with(upper({sql_strip('a.tier')}), 'A-')
"""


def daily_non_a_list_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is on today's Non-A list, in which order and dealt to which caller, after writing the
    list under its sheet headers."""
    job = DailyLists(Inputs(spark, base_dir), FIXED_BANDS)
    rows = job.staged(job.non_a_rows(), "non-a")
    write_sheet(job.non_a_layout(rows), job.stage_root, NON_A, AS_OF)
    return rows.select("serial_no", "row_id", F.coalesce(ustrip("caller"), F.lit("")).alias("caller"))


def daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole daily job into a fresh folder, history seeded from the call log."""
    t = Inputs(spark, base_dir)
    root = run_folder(spark, "daily-run")
    start_history(spark, t, root, AS_OF)
    return run_daily(spark, t, root)


def daily_run_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run stopped after its Tier A list, restarted, then run once more for the same day;
    the summary of the last run, which equals that of one clean run."""
    t = Inputs(spark, base_dir)
    root = run_folder(spark, "daily-run-restart")
    start_history(spark, t, root, AS_OF)
    try:
        run_daily(spark, t, root, stop_after="tier_a")
    except RuntimeError:
        pass
    run_daily(spark, t, root).collect()
    return run_daily(spark, t, root)


def daily_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each stage of the daily job, from candidates to both lists."""
    t = Inputs(spark, base_dir)
    job = DailyLists(t, DAILY)
    staged = job.staged(job.flagged(pools.dedupe_by_phone(job.banded(), job.key), NON_A), "flagged")
    cols = [c for c in staged.columns if not c.startswith("rule_")]
    kept = job.suppressed(staged, cols)
    callers = job.callers()
    capped = pools.waterfall_fill(kept.filter(~is_tier_a("tier")), pools.day_target(callers, DAILY.per_caller_target))
    tier_a = job.tier_a_list(job.tier_a_pool(kept))
    non_a = job.non_a_list(capped)
    stages = [
        ("candidates", t.accounts), ("banded", job.banded()), ("one_per_phone", staged), ("kept_after_suppression", kept),
        ("tier_a_list", tier_a), ("non_a_eligible", kept.filter(~is_tier_a("tier"))), ("non_a_capped", capped),
        ("non_a_assigned", non_a.filter(F.col("telesale") != "")), ("non_a_list", non_a), ("available_callers", callers),
    ]
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(i).alias("step"), F.lit(n).alias("stage"), "rows")
             for i, (n, df) in enumerate(stages, 1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
