"""Checks around the lists: outcomes that come back, the refreshed blacklist, each list's own history
and the passes of the deal."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ringlist.functions.statuses import ANSWERED, NOT_INTERESTED
from ringlist.operators import drawplan, suppression
from ringlist.operators.keys import KEY
from ringlist.plans import assignment_jobs, daily, listing_jobs, report_jobs
from ringlist.sources import history
from ringlist.sources.tables import Inputs
from tests.deals import simulate

DAY = dt.date(2026, 2, 27)


def test_some_contacts_would_be_called_again(spark, mid_dir):
    rows = listing_jobs.list_round_trip(spark, mid_dir).collect()
    assert not any(r.listed_today for r in rows) and any(r.listed_otherwise for r in rows)


def test_a_repeated_contact_stops_the_round_trip(spark, small_dir, tmp_path, monkeypatch):
    t = Inputs(spark, small_dir)
    history.write_history(t.call_log, str(tmp_path / "h"))
    # Without rules for outcomes of this month, people who answered are listed again.
    off = dataclasses.replace(listing_jobs.FIXED_BANDS, rules_off=("answered", "not_interested"))
    monkeypatch.setattr(listing_jobs, "FIXED_BANDS", off)
    with pytest.raises(RuntimeError, match="listed again"):
        listing_jobs.round_trip(t, t.written_lists, str(tmp_path / "h"), DAY)


def test_refreshed_blacklist_serves_the_next_run(spark, mid_dir):
    t = Inputs(spark, mid_dir)
    refreshed = report_jobs.refreshed_blacklist(t.blacklist, t.call_log, t.source_aliases, DAY).cache()
    table = report_jobs.as_blacklist(refreshed)
    assert set(table.columns) == set(t.blacklist.columns)
    again = report_jobs.refreshed_blacklist(table, t.call_log, t.source_aliases, DAY)
    assert refreshed.filter("is_new").count() > 0 and again.filter("is_new").count() == 0
    assert again.select(*KEY).exceptAll(refreshed.select(*KEY)).count() == 0
    # It blocks exactly those whom the old blacklist or a lifetime ban blocks.
    accounts = suppression.keyed_history(t.accounts.withColumn("source", F.col("source_key")), t.source_aliases)

    def blocked(blacklist, calls):
        flags = suppression.contact_flags(suppression.keyed_history(calls, t.source_aliases), DAY, suppression.keyed_blacklist(blacklist, t.source_aliases))
        return {r.row_id for r in suppression.rule_columns(accounts, flags, None).filter("rule_blacklist OR rule_invalid_number OR rule_not_owner").collect()}

    assert blocked(table, t.call_log.limit(0)) == blocked(t.blacklist, t.call_log) != set()


def test_combined_run_filters_each_list_by_its_own_history(spark, small_dir):
    t = Inputs(spark, small_dir)
    job = daily.DailyLists(t, daily.COMBINED)
    hot, pool = job.tier_a_pool(), job.deduped()
    everyone = hot.select("username", "phone", F.col("source_key").alias("source")).distinct()
    # Made-up history: everyone of the Tier A pool answered a call from the other list.
    calls = everyone.select(F.lit("Non A").alias("list_name"), F.lit(dt.date(2026, 2, 3)).alias("assign_date"), "*",
                            F.lit("x").alias("caller"), F.lit(ANSWERED).alias("answer_status"), F.lit(NOT_INTERESTED).alias("result"))
    job = daily.DailyLists(t, daily.COMBINED, calls)
    assert job.suppress(hot, daily.TIER_A).count() == hot.count() > 0
    assert job.suppress(hot, daily.NON_A).count() == 0 and pool.count() > 0


def test_three_source_passes_equal_a_deal_step_by_step(spark, mid_dir):
    rows = assignment_jobs.caller_pass_counts(spark, mid_dir).collect()
    names = [s for s, _ in assignment_jobs.THREE_SOURCES]
    mix = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(assignment_jobs.THREE_SOURCES, 1)], "mix_rank int, source_key string, mix_weight double")
    deal = assignment_jobs._Deal(spark, mid_dir, mix)
    sizes = {r["bucket"]: r["count"] for r in deal.queues.groupBy("bucket").count().collect()}
    callers = deal.callers.count()
    share = min(80, sum(sizes.values()) // callers)
    draws = simulate([sizes.get(n, 0) for n in names], drawplan.hamilton(share, [w for _, w in assignment_jobs.THREE_SOURCES]),
                     sizes.get("shared", 0), share, callers)
    want = set()
    for rank, d in enumerate(draws, 1):
        want |= {(rank, "quota", n, k) for n, k in zip(names, d.base)} | {(rank, "top_up", n, k) for n, k in zip(names, d.topup)}
        want.add((rank, "shared", "shared", d.shared))
    assert {(r.caller_rank, r.draw_pass, r.bucket, r.rows) for r in rows} == {w for w in want if w[3]}
    assert {r.draw_pass for r in rows} >= {"quota", "top_up"}


def test_people_are_found_through_any_of_their_accounts(spark, mid_dir):
    t = Inputs(spark, mid_dir)
    accounts = suppression.keyed_history(t.accounts.withColumn("source", F.col("source_key")), t.source_aliases).select("row_id", *KEY).collect()
    listed = {r.row_id for r in daily.DailyLists(t, daily.FIXED_BANDS).listed().collect()}
    calls = suppression.keyed_history(t.call_log, t.source_aliases)
    refused = {tuple(r) for r in calls.filter(suppression.this_month(DAY) & (F.col("result") == NOT_INTERESTED)).select(*KEY).collect()}
    # By hand: follow usernames and numbers until nothing is added.
    by_name, by_phone = {}, {}
    for a in accounts:
        by_name.setdefault(a.username, []).append(a)
        if a.phone_key:
            by_phone.setdefault(a.phone_key, []).append(a)
    by_phone = {k: v for k, v in by_phone.items() if len({a.username for a in v}) <= listing_jobs.MOST_PLAYERS}
    seen, want = set(), set()
    for a in sorted(accounts, key=lambda a: a.row_id):
        if a.row_id in seen:
            continue
        group, open_ = {a.row_id: a}, [a]
        while open_:
            x = open_.pop()
            for y in by_name[x.username] + by_phone.get(x.phone_key, []):
                if y.row_id not in group:
                    group[y.row_id] = y
                    open_.append(y)
        seen |= set(group)
        on, no = listed & set(group), sum(tuple(x[k] for k in KEY) in refused for x in group.values())
        if len(on) > 1 or no:
            want |= {(r, a.row_id, len(on), no) for r in on}
    got = {tuple(r) for r in listing_jobs.repeat_contact_check(spark, mid_dir).collect()}
    assert got == want and want
