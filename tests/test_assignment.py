"""Caller assignment: hand-worked deals through Spark, and the draw planner against a
caller-by-caller simulation."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlist.operators import assignment, drawplan
from tests.deals import expand, simulate


def deal(spark, queues, callers, weights, target, monkeypatch=None):
    """queues: {source: size}; weights: {source: weight} in mix order. Rows are named
    source + position ('p1'), loaded in that order."""
    rows, rid = [], 0
    for src, n in queues.items():
        for i in range(1, n + 1):
            rid += 1
            rows.append((rid, f"{src}{i}", src, 0, 0))
    pool = spark.createDataFrame(rows, "row_id long, label string, source_key string, band_rank int, source_rank int")
    total = sum(weights.values())
    mix = spark.createDataFrame([(i + 1, s, w / total) for i, (s, w) in enumerate(weights.items())],
                                "mix_rank int, source_key string, mix_weight double")
    roster = spark.createDataFrame([(i + 1, c) for i, c in enumerate(callers)], "caller_rank long, caller string")
    out = assignment.assign_callers(pool, roster, mix, target)
    got = {}
    for r in out.collect():
        got.setdefault(r.caller, []).append(r.label)
    return {k: sorted(v, key=lambda x: (x[0], int(x[1:]))) for k, v in got.items()}


def test_balanced(spark):
    got = deal(spark, {"p": 4, "m": 4}, ["X", "Y"], {"p": 1, "m": 1}, 4)
    assert got == {"X": ["m1", "m2", "p1", "p2"], "Y": ["m3", "m4", "p3", "p4"]}


def test_one_source_short(spark):
    got = deal(spark, {"p": 7, "m": 1}, ["X", "Y"], {"p": 1, "m": 1}, 4)
    assert got == {"X": ["m1", "p1", "p2", "p3"], "Y": ["p4", "p5", "p6", "p7"]}


def test_leftover_stays_unassigned(spark):
    got = deal(spark, {"p": 4, "m": 3}, ["X", "Y"], {"p": 1, "m": 1}, 80)
    assert got == {"X": ["m1", "p1", "p2"], "Y": ["m2", "p3", "p4"], "": ["m3"]}


def test_unweighted_top_up(spark):
    got = deal(spark, {"p": 2, "m": 1, "w": 3}, ["X", "Y"], {"p": 1, "m": 1}, 3)
    assert got == {"X": ["m1", "p1", "p2"], "Y": ["w1", "w2", "w3"]}


def test_fewer_rows_than_callers(spark):
    assert deal(spark, {"p": 1}, ["X", "Y"], {"p": 1, "m": 1}, 80) == {"": ["p1"]}


def test_tie_goes_to_earlier_source(spark):
    got = deal(spark, {"a": 0, "b": 5, "c": 7}, ["X", "Y", "Z"], {"a": 2, "b": 1, "c": 1}, 4)
    assert got == {"X": ["b1", "c1", "c2", "c3"], "Y": ["b2", "b3", "b4", "c4"], "Z": ["b5", "c5", "c6", "c7"]}


def test_repeated_caller_names_hold_two_shares(spark):
    got = deal(spark, {"p": 4, "m": 4}, ["X", "X"], {"p": 1, "m": 1}, 4)
    assert sorted(got["X"]) == sorted(["p1", "p2", "p3", "p4", "m1", "m2", "m3", "m4"])


def test_range_joins_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(assignment, "RANGE_BUCKET", 3)
    sizes = {"a": 23, "b": 9, "c": 14, "w": 11}
    weights = {"a": 3, "b": 2, "c": 2}
    callers = [f"k{i}" for i in range(7)]
    got = deal(spark, sizes, callers, weights, 8)
    share = min(8, sum(sizes.values()) // len(callers))
    total = sum(weights.values())
    quotas = drawplan.hamilton(share, [w / total for w in weights.values()])
    draws = simulate([23, 9, 14], quotas, 11, share, len(callers))
    for name, d in zip(callers, draws):
        counts = {s: sum(1 for x in got[name] if x[0] == s) for s in "abcw"}
        assert counts == {"a": d.base[0] + d.topup[0], "b": d.base[1] + d.topup[1],
                          "c": d.base[2] + d.topup[2], "w": d.shared}
        assert len(got[name]) == share


def expected_deal(sizes, weights, shared, callers, target):
    """Brute force: callers draw one by one, each taking the next rows of every queue."""
    total = sum(weights)
    share = min(target, (sum(sizes) + shared) // callers)
    quotas = drawplan.hamilton(share, [w / total for w in weights])
    draws = simulate(sizes, quotas, shared, share, callers)
    names = "abcd"[: len(sizes)]
    taken = dict.fromkeys(names + "w", 0)
    out = {}
    for k, d in enumerate(draws):
        rows = []
        for i, src in enumerate(names):
            n = d.base[i] + d.topup[i]
            rows += [f"{src}{taken[src] + j + 1}" for j in range(n)]
            taken[src] += n
        rows += [f"w{taken['w'] + j + 1}" for j in range(d.shared)]
        taken["w"] += d.shared
        if rows:
            out[f"k{k:02d}"] = rows
    return out, quotas, share


@pytest.mark.parametrize("sizes,weights,shared,callers,target", [
    ([31, 49, 49, 5], [4, 4, 2, 6], 30, 39, 15),
    ([59, 44, 33, 3], [1, 1, 4, 2], 24, 38, 14),
    ([73, 46, 54, 8], [2, 2, 1, 3], 6, 36, 14),
])
def test_repeated_cycles_deal_like_step_by_step(spark, monkeypatch, sizes, weights, shared, callers, target):
    # Four weighted sources whose top-ups alternate between queues: the plan holds runs
    # repeated over cycles of callers, and Spark must hand out exactly the brute-force rows.
    monkeypatch.setattr(assignment, "RANGE_BUCKET", 4)
    want, quotas, share = expected_deal(sizes, weights, shared, callers, target)
    assert any(r.repeats > 1 for r in drawplan.plan_runs(sizes, quotas, shared, share, callers))
    queues = dict(zip("abcd", sizes)) | {"w": shared}
    names = [f"k{k:02d}" for k in range(callers)]
    got = deal(spark, queues, names, dict(zip("abcd", weights)), target)
    unassigned = got.pop("", [])
    assert got == {k: sorted(v, key=lambda x: (x[0], int(x[1:]))) for k, v in want.items()}
    assert len(unassigned) == sum(sizes) + shared - share * callers


def test_plan_is_compact_for_alternating_top_ups():
    sizes, weights, shared, callers = [10**8, 9 * 10**7, 8 * 10**7, 100], [0.4, 0.3, 0.2, 0.1], 10**5, 5 * 10**6
    share = min(80, (sum(sizes) + shared) // callers)
    runs = drawplan.plan_runs(sizes, drawplan.hamilton(share, weights), shared, share, callers)
    assert sum(r.callers() for r in runs) == callers
    assert len(runs) < 500


@pytest.mark.parametrize("total,weights,quotas", [
    (16, [0.5, 0.5], [8, 8]), (5, [0.5, 0.5], [3, 2]), (10, [1 / 3] * 3, [4, 3, 3]),
    (7, [0.5, 0.25, 0.25], [3, 2, 2]), (0, [0.5, 0.5], [0, 0]), (100, [0.29, 0.71], [29, 71]),
])
def test_hamilton(total, weights, quotas):
    assert drawplan.hamilton(total, weights) == quotas


def test_spark_apportion_matches_planner(spark):
    mix = spark.createDataFrame([(1, "a", 0.29), (2, "b", 0.71), (3, "c", 0.0)], "mix_rank int, source_key string, mix_weight double")
    for total in (0, 1, 7, 100):
        rows = assignment.apportion(mix.selectExpr("*", f"{total} as total")).orderBy("mix_rank").collect()
        assert [r.quota for r in rows] == drawplan.hamilton(total, [0.29, 0.71, 0.0])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=4), st.lists(st.integers(1, 5), min_size=4, max_size=4),
       st.integers(0, 25), st.integers(1, 9), st.integers(0, 30))
def test_plan_equals_step_by_step(sizes, raw_weights, shared, callers, target):
    weights = raw_weights[: len(sizes)]
    total = sum(weights)
    share = min(target, (sum(sizes) + shared) // callers)
    quotas = drawplan.hamilton(share, [w / total for w in weights])
    expanded = expand(drawplan.plan_runs(sizes, quotas, shared, share, callers))
    simulated = simulate(sizes, quotas, shared, share, callers)
    assert expanded == simulated[: len(expanded)]
    assert all(sum(d.base) + sum(d.topup) + d.shared == share for d in simulated)
    assert len(expanded) == (callers if share > 0 else 0)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3000), min_size=3, max_size=5), st.lists(st.integers(1, 9), min_size=5, max_size=5),
       st.integers(0, 500), st.integers(1, 400), st.integers(1, 90))
def test_plan_with_cycles_equals_step_by_step(sizes, raw_weights, shared, callers, target):
    weights = raw_weights[: len(sizes)]
    total = sum(weights)
    share = min(target, (sum(sizes) + shared) // callers)
    quotas = drawplan.hamilton(share, [w / total for w in weights])
    runs = drawplan.plan_runs(sizes, quotas, shared, share, callers)
    assert expand(runs) == (simulate(sizes, quotas, shared, share, callers) if share > 0 else [])
    ranks = sorted(r.first + k * r.period + i for r in runs for k in range(r.repeats) for i in range(r.count))
    assert ranks == list(range(1, len(ranks) + 1))


def test_cycles_of_any_length_keep_the_plan_small():
    # Top-ups of large shares over seven queues repeat only after thousands of runs.
    weights = [0.19, 0.17, 0.16, 0.14, 0.13, 0.11, 0.1]
    sizes, callers, share = [4 * 10**8 + 7 * i for i in range(6)] + [5], 10**5, 7919
    quotas = drawplan.hamilton(share, weights)
    runs = drawplan.plan_runs(sizes, quotas, 0, share, callers)
    assert sum(r.callers() for r in runs) == callers
    assert max(r.repeats for r in runs) > 1
    assert expand(runs) == simulate(sizes, quotas, 0, share, callers)


def test_plan_is_compact_for_two_sources():
    runs = drawplan.plan_runs([10**9, 3 * 10**8], drawplan.hamilton(80, [0.75, 0.25]), 5 * 10**7, 80, 10**7)
    assert sum(r.callers() for r in runs) == 10**7
    assert len(runs) <= 5
