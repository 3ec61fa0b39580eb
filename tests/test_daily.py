"""The daily job end to end: invariants of both lists, a two-day round trip, reruns after a
stop, and the shape of the physical plan."""

from __future__ import annotations

import dataclasses
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ringlist.functions.phones import phone_key
from ringlist.plans import daily
from ringlist.plans.common import sql_band_rank, sql_inactive, sql_source_rank, sql_strip
from ringlist.plans.suppression_jobs import AUDITED_POOL_SQL
from ringlist.sources import history
from ringlist.sources.tables import Inputs
from tests.compare import duck

DAY1 = dt.date(2026, 2, 26)
DAY2 = dt.date(2026, 2, 27)


@pytest.fixture(scope="module")
def lists(spark, mid_dir):
    job = daily.DailyLists(Inputs(spark, mid_dir), daily.DAILY)
    return job.tier_a_list().cache(), job.non_a_list().cache()


def test_serials_are_gap_free(lists):
    for df in lists:
        serials = sorted(r.serial_no for r in df.select("serial_no").collect())
        assert serials == list(range(1, len(serials) + 1))


def test_lists_share_no_phone(lists):
    tier_a, non_a = lists
    a = tier_a.select(phone_key("phone_number").alias("k"))
    n = non_a.select(F.col("phone_number").alias("k"))
    assert a.join(n, "k").count() == 0
    assert n.groupBy("k").count().filter("count > 1").count() == 0


def test_every_caller_gets_the_same_share(lists):
    _, non_a = lists
    counts = [r["count"] for r in non_a.filter("telesale <> ''").groupBy("telesale").count().collect()]
    assert counts and len(set(counts)) == 1


def test_tier_a_rows_are_hot_and_high_tier(lists):
    tier_a, _ = lists
    bad = tier_a.filter(~F.col("inactive_days").between(3, 7) | ~F.upper(F.trim("tier")).startswith("A-"))
    assert bad.count() == 0


def outcome_day(spark, root, day):
    """Mark every listed contact of ``day``: Tier A answered, Non-A not interested (made-up outcomes)."""
    back = history.read_history(spark, f"{root}/history").filter(F.col("assign_date") == F.lit(day))
    marked = back.withColumn("answer_status", F.when(F.col("list_name") == "Tier A", F.lit("รับสาย"))).withColumn(
        "result", F.when(F.col("list_name") == "Non A", F.lit("ไม่สนใจ")))
    marked = marked.drop("month").checkpoint()
    for name in ("Tier A", "Non A"):
        history.replace_day(marked.filter(F.col("list_name") == name), f"{root}/history", name, day)
    return marked


def keys(df):
    return df.select(phone_key("phone").alias("k"), "username", "source")


def test_two_day_round_trip(spark, small_dir):
    t = Inputs(spark, small_dir)
    root = tempfile.mkdtemp(prefix="round-trip-")
    daily.start_history(spark, t, root, DAY1)
    opts1 = dataclasses.replace(daily.DAILY, as_of=DAY1)
    daily.run_daily(spark, t, root, opts1).collect()
    called = outcome_day(spark, root, DAY1)
    assert called.count() > 0
    opts2 = dataclasses.replace(daily.DAILY, as_of=DAY2)
    daily.run_daily(spark, t, root, opts2).collect()
    day2 = history.read_history(spark, f"{root}/history").filter(F.col("assign_date") == F.lit(DAY2))
    assert day2.count() > 0
    assert keys(day2).join(keys(called), ["k", "username", "source"]).count() == 0


def snapshot(spark, root):
    lists = history.read_history(spark, f"{root}/lists")
    hist = history.read_history(spark, f"{root}/history")
    return sorted(map(tuple, lists.collect()), key=repr), sorted(map(tuple, hist.collect()), key=repr)


def test_restart_equals_clean_run(spark, small_dir):
    t = Inputs(spark, small_dir)
    clean, rerun = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="rerun-")
    for root in (clean, rerun):
        daily.start_history(spark, t, root, DAY2)
    daily.run_daily(spark, t, clean).collect()
    with pytest.raises(RuntimeError):
        daily.run_daily(spark, t, rerun, stop_after="tier_a")
    daily.run_daily(spark, t, rerun).collect()
    daily.run_daily(spark, t, rerun).collect()
    assert snapshot(spark, clean) == snapshot(spark, rerun)


def test_plan_has_no_row_at_a_time_python(spark, small_dir):
    plan = daily.daily_non_a_list(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FlatMapGroupsInPandas") <= 1


def test_split_presets_ignore_tier(spark, small_dir):
    tier_a = daily.split_tier_a_list(spark, small_dir)
    assert tier_a.filter(~F.upper(F.trim("tier")).startswith("A-") | F.col("tier").isNull()).count() > 0


def _rows(spark, accounts):
    """Made-up accounts, last seen four days before the run, in the standard columns."""
    seen = dt.datetime(2026, 2, 23, 12)
    return spark.createDataFrame(
        [(i, user, phone, source, source, seen, seen, "GOLD", "B-1", 0) for i, (user, phone, source) in enumerate(accounts, 1)],
        "row_id long, username string, phone string, source_key string, platform string, last_login timestamp_ntz, "
        "last_seen timestamp_ntz, reward_tier string, tier string, ark_gem_balance long")


class _Tables:
    """Given tables, and those of a folder for the rest."""

    def __init__(self, inputs, **tables):
        self.__dict__.update(tables, inputs=inputs, spark=inputs.spark)

    def __getattr__(self, name):
        return getattr(self.inputs, name)


def test_first_day_without_history_and_no_repeat_call(spark, small_dir, tmp_path):
    base = Inputs(spark, small_dir)
    accounts = _rows(spark, [("ann", "0066812345678", "pc_th"), ("bob", "0812345678", "pc_th"), ("cid", None, "pc_th")])
    tables = _Tables(base, accounts=accounts, blacklist=base.blacklist.limit(0), redemptions=base.redemptions.limit(0))
    summary = {r.list_name: r.row_count for r in daily.run_daily(spark, tables, str(tmp_path / "run")).collect()}
    assert summary == {"Tier A": 0, "Non A": 2}
    called = spark.read.parquet(str(tmp_path / "run/history")).withColumn("result", F.lit("เบอร์เสีย"))
    later = dataclasses.replace(daily.DAILY, as_of=dt.date(2026, 2, 28))
    assert daily.DailyLists(tables, later, called.withColumn("assign_date", F.col("assign_date").cast("date"))).non_a_list().count() == 0


def test_without_usable_weight_callers_get_both_sources_evenly(spark, small_dir):
    base = Inputs(spark, small_dir)
    accounts = _rows(spark, [(f"u{i}", f"08{i:08d}", "pc_th" if i < 6 else "mobile_th") for i in range(12)])
    roster = spark.createDataFrame([(i, n, "yes") for i, n in enumerate("abc", 1)], "row_id long, name string, available string")
    tables = _Tables(base, accounts=accounts, roster=roster, source_mix=base.source_mix.withColumn("mix_weight", F.lit("0")),
                     blacklist=base.blacklist.limit(0), redemptions=base.redemptions.limit(0), call_log=base.call_log.limit(0))
    found = daily.DailyLists(tables).non_a_list().groupBy("telesale", "source").count().collect()
    assert {(r.telesale, r.source): r["count"] for r in found} == {(n, s): 2 for n in "abc" for s in ("pc_th", "mobile_th")}


@pytest.mark.parametrize("preset", [daily.DAILY, daily.SPLIT, daily.COMBINED])
def test_a_run_writes_what_the_lists_hold(spark, small_dir, tmp_path, preset):
    inputs = Inputs(spark, small_dir)
    daily.start_history(spark, inputs, str(tmp_path / "run"), preset.as_of)
    written = {r.list_name: r.row_count for r in daily.run_daily(spark, inputs, str(tmp_path / "run"), preset).collect()}
    lists = daily.DailyLists(inputs, preset)
    assert written == {"Tier A": lists.tier_a_list().count(), "Non A": lists.non_a_list().count()}


def test_one_rule_off_and_the_files_of_a_run(spark, small_dir, tmp_path):
    base = Inputs(spark, small_dir)
    accounts = _rows(spark, [("ann", "0811111111", "pc_th"), ("bob", "0822222222", "pc_th"), ("cid", "0833333333", "pc_th")])
    redeemed = spark.createDataFrame([(1, "ann", dt.datetime(2026, 2, 27, 5, tzinfo=dt.timezone.utc), "R")],
                                     "redemption_id long, username string, created_at timestamp, reward_code string")
    blocked = spark.createDataFrame([(1, "0822222222", "bob", "pc_th", None, None)],
                                    "entry_id long, phone string, username string, source_key string, reason string, added_at timestamp_ntz")
    tables = _Tables(base, accounts=accounts, redemptions=redeemed, blacklist=blocked, call_log=base.call_log.limit(0))
    for off, listed, audited in (((), {"cid"}, {("1", "redeemed"), ("2", "blacklist")}),
                                 (("redeemed",), {"ann", "cid"}, {("2", "blacklist")})):
        root = str(tmp_path / f"run{len(off)}")
        daily.run_daily(spark, tables, root, dataclasses.replace(daily.DAILY, rules_off=off, audit=True))
        sheet = spark.read.option("header", True).csv(history.day_folder(f"{root}/sheets", "Non A", DAY2))
        assert sheet.columns == [h for _, h in daily.layouts.NON_A_HEADERS]
        assert {r["Username"] for r in sheet.collect()} == listed
        audit = spark.read.option("header", True).csv(f"{root}/audit/2026-02-27")
        assert {tuple(r) for r in audit.collect()} == audited
    with pytest.raises(ValueError):
        dataclasses.replace(daily.DAILY, rules_off=("blacklist",))


def test_non_a_rows_follow_the_pool_order(spark, small_dir):
    rows = daily.daily_non_a_list_rows(spark, small_dir).orderBy("serial_no").collect()
    order = duck(small_dir).sql(f"""
        WITH {AUDITED_POOL_SQL}
        SELECT p.row_id FROM pool p JOIN f USING (row_id) JOIN accounts a USING (row_id)
        WHERE NOT (blacklist OR unreachable OR answered OR not_interested OR redeemed OR invalid_number OR not_owner)
          AND p.phone_key <> '' AND NOT coalesce(starts_with(upper({sql_strip('a.tier')}), 'A-'), false)
        ORDER BY {sql_band_rank(sql_inactive('a.'))}, {sql_source_rank('p.source_key')}, p.row_id""").fetchall()
    assert rows and [r.serial_no for r in rows] == list(range(1, len(rows) + 1))
    assert [r.row_id for r in rows] == [x for x, in order][: len(rows)]
    shares = {}
    for r in rows:
        shares[r.caller] = shares.get(r.caller, 0) + 1
    callers = daily.DailyLists(Inputs(spark, small_dir)).callers().count()
    assert len(rows) == min(len(order), callers * 80)
    assert all(n % min(80, len(rows) // callers) == 0 for name, n in shares.items() if name)


def test_pool_carries_each_column_that_the_lists_need_once(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    needed = {"row_id", "username", "phone", "phone_key", "source_key", "tier", "reward_tier", "ark_gem_balance", "inactive_days", "source_rank", "band_rank"}
    assert set(daily.DailyLists(inputs, daily.DAILY).banded().columns) == needed
    assert set(daily.DailyLists(inputs, daily.SPLIT).banded().columns) == needed | {"raw_source"}
