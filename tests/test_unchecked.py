"""Queries whose result no single SQL statement states, checked against brute force or
invariants over the same tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringlist.operators import drawplan
from ringlist.plans import assignment_jobs, daily, layout_jobs, pool_jobs
from tests.compare import duck
from tests.deals import simulate


def test_approx_phone_counts_within_five_percent(spark, mid_dir):
    approx = {(r.window_label, r.source_key): r.phones for r in pool_jobs.approx_band_phone_counts(spark, mid_dir).collect()}
    exact = (pool_jobs._banded(spark, mid_dir).groupBy("window_label", "source_key")
             .agg(F.countDistinct("phone_key").alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[(r.window_label, r.source_key)] - r.n) <= 0.05 * r.n


@pytest.fixture(scope="module")
def passes(spark, mid_dir):
    def table(fn):
        return {(r.caller_rank, r.bucket): r.rows for r in fn(spark, mid_dir).collect()}
    return (table(assignment_jobs.quota_draw), table(assignment_jobs.shortfall_top_up),
            table(assignment_jobs.unweighted_top_up), table(assignment_jobs.caller_draw_counts))


def test_passes_add_up_to_the_draws(passes):
    quota, topup, shared, total = passes
    summed = {}
    for part in (quota, topup, shared):
        for k, v in part.items():
            summed[k] = summed.get(k, 0) + v
    assert summed == total


def test_passes_match_the_step_by_step_deal(spark, mid_dir, passes):
    quota, topup, shared, _ = passes
    share = assignment_jobs.equal_share_target(spark, mid_dir).first().share
    mix = assignment_jobs.mix_weights(spark, mid_dir).orderBy("mix_rank").collect()
    sizes = {r.bucket: r.rows for r in assignment_jobs.equal_share_target(spark, mid_dir).collect()}
    callers = assignment_jobs.available_callers(spark, mid_dir).count()
    names = [r.source_key for r in mix]
    quotas = drawplan.hamilton(share, [r.mix_weight for r in mix])
    draws = simulate([sizes.get(n, 0) for n in names], quotas, sizes.get("shared", 0), share, callers)
    for i, d in enumerate(draws, 1):
        for j, n in enumerate(names):
            assert quota.get((i, n), 0) == d.base[j]
            assert topup.get((i, n), 0) == d.topup[j]
        assert shared.get((i, "shared"), 0) == d.shared


def norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_enrich_from_history_brute_force(spark, small_dir):
    got = layout_jobs.enrich_from_history(spark, small_dir).toPandas().set_index("row_id")
    con = duck(small_dir)
    key = "regexp_replace(regexp_replace(coalesce({c}, ''), '[^\\p{{Nd}}]', '', 'g'), '^0', '')"
    src = "coalesce((SELECT canonical FROM source_aliases WHERE alias = trim({c})), trim({c}))"
    acc = con.sql(f"SELECT row_id, username, {key.format(c='phone')} AS k, {src.format(c='source_key')} AS s FROM accounts").df()
    hist = con.sql(f"""SELECT username, {key.format(c='phone')} AS k, {src.format(c='source')} AS s, assign_date, answer_status,
                       result, caller FROM call_log WHERE assign_date >= DATE '2026-02-01' AND assign_date < DATE '2026-02-27'""").df()
    groups = {}
    for h in hist.itertuples():
        groups.setdefault((h.k, h.username, h.s), []).append(h)
    for a in acc.itertuples():
        rows = groups.get((a.k, a.username, a.s), [])
        g = got.loc[a.row_id]
        assert g.times_listed == len(rows)
        assert g.answered_rows == sum(1 for h in rows if isinstance(h.answer_status, str) and h.answer_status.strip())
        if rows:
            last = max(h.assign_date for h in rows)
            assert pd.Timestamp(g.last_assign_date) == pd.Timestamp(last)
            latest = [(h.result, h.caller) for h in rows if h.assign_date == last]
            assert (norm(g.last_result), norm(g.last_caller)) in [(norm(r), norm(c)) for r, c in latest]
        else:
            assert pd.isna(g.last_assign_date) and g.last_result is None and g.last_caller is None


def test_funnel_counts_agree_with_the_lists(spark, small_dir):
    funnel = {r.stage: r.rows for r in daily.daily_funnel_counts(spark, small_dir).collect()}
    assert funnel["candidates"] >= funnel["banded"] >= funnel["one_per_phone"] >= funnel["kept_after_suppression"]
    assert funnel["non_a_list"] == funnel["non_a_capped"]
    assert funnel["tier_a_list"] == daily.daily_tier_a_list(spark, small_dir).count()
    assert funnel["non_a_list"] == daily.daily_non_a_list(spark, small_dir).count()


def test_combined_lists_split_tiers_after_the_cap(spark, mid_dir):
    both = daily.combined_lists(spark, mid_dir)
    non_a = both.filter(F.col("list_name") == "Non A")
    assert non_a.filter(F.upper(F.trim("tier")).startswith("A-")).count() == 0
    shares = [r["count"] for r in non_a.filter("telesale <> ''").groupBy("telesale").count().collect()]
    assert len(set(shares)) <= 1


def test_split_non_a_list_deals_equal_shares(spark, mid_dir):
    lst = daily.split_non_a_list(spark, mid_dir)
    shares = [r["count"] for r in lst.filter("telesale <> ''").groupBy("telesale").count().collect()]
    assert shares and len(set(shares)) == 1
    assert lst.filter(F.col("calling_code") != "=+66").count() == 0
