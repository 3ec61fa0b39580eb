"""History upsert, list-day replacement, month compaction and headed text tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ringlist.functions.statuses import INVALID_NUMBER, NOT_OWNER
from ringlist.operators import enrichment, suppression
from ringlist.sources import bans, history
from ringlist.sources.tables import Inputs
from ringlist.sources.tabular import read_tabular, write_tabular
from ringlist.streaming import jobs

SCHEMA = "list_name string, assign_date date, username string"


def d(day):
    return dt.date(2024, 1, day)


def rows_of(df):
    return sorted((r.assign_date.day, r.username) for r in df.collect())


@pytest.fixture
def start(spark):
    return spark.createDataFrame([("Non A", d(29), "a"), ("Non A", d(30), "b"), ("Non A", d(30), "c")], SCHEMA)


def test_upsert_replaces_batch_dates(spark, start):
    once = spark.createDataFrame([("Non A", d(30), "d")], SCHEMA)
    assert rows_of(history.upsert(start, once)) == [(29, "a"), (30, "d")]
    twice = history.upsert(history.upsert(start, once), once)
    assert rows_of(twice) == [(29, "a"), (30, "d")]
    other = spark.createDataFrame([("Non A", d(29), "e"), ("Non A", d(31), "f")], SCHEMA)
    assert rows_of(history.upsert(start, other)) == [(29, "e"), (30, "b"), (30, "c"), (31, "f")]


def test_upsert_rejects_batch_without_date(spark, start):
    with pytest.raises(ValueError):
        history.upsert(start, spark.createDataFrame([("Non A", "x")], "list_name string, username string"))
    with pytest.raises(ValueError):
        history.write_upsert(spark.createDataFrame([("Non A", "x")], "list_name string, username string"), "/nonexistent")


def test_write_upsert_on_disk_is_idempotent(spark, start):
    root = tempfile.mkdtemp(prefix="hist-")
    history.write_history(start, root)
    other = spark.createDataFrame([("Non A", d(29), "e"), ("Non A", d(31), "f")], SCHEMA)
    history.write_upsert(other, root)
    history.write_upsert(other, root)
    assert rows_of(history.read_history(spark, root)) == [(29, "e"), (30, "b"), (30, "c"), (31, "f")]


def test_empty_daily_run_clears_the_day(spark, start):
    root = tempfile.mkdtemp(prefix="lists-")
    history.write_history(start, root)
    history.replace_day(start.filter("false"), root, "Non A", d(30))
    assert rows_of(history.read_history(spark, root)) == [(29, "a")]


def test_replace_day_keeps_other_days_and_lists(spark, start):
    root = tempfile.mkdtemp(prefix="lists-")
    history.write_history(start.unionByName(start.withColumn("list_name", F.lit("Tier A"))), root)
    history.replace_day(spark.createDataFrame([("Non A", d(30), "z")], SCHEMA), root, "Non A", d(30))
    back = history.read_history(spark, root)
    assert rows_of(back.filter("list_name = 'Non A'")) == [(29, "a"), (30, "z")]
    assert rows_of(back.filter("list_name = 'Tier A'")) == [(29, "a"), (30, "b"), (30, "c")]


def test_hot_day_is_written_by_several_tasks(spark):
    # One day holds nearly all rows; with a small advisory partition size the history writer
    # must split that day over many files (up to one per map task) instead of a few tasks,
    # and lose or add no row.
    hot = spark.range(0, 60_000, 1, 16).select(F.lit("Non A").alias("list_name"), F.lit(d(15)).alias("assign_date"),
                                     F.concat(F.lit("u"), F.col("id").cast("string")).alias("username"))
    cold = spark.range(300).select(F.lit("Tier A").alias("list_name"), F.date_add(F.lit(d(1)), (F.col("id") % 10).cast("int")).alias("assign_date"),
                                   F.concat(F.lit("v"), F.col("id").cast("string")).alias("username"))
    table = hot.unionByName(cold)
    folder = tempfile.mkdtemp(prefix="hot-day-")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        history.write_history(table, folder)
    finally:
        spark.conf.set(key, before)
    hot_files = [f for f in os.listdir(history.day_folder(folder, "Non A", d(15))) if f.endswith(".parquet")]
    assert len(hot_files) > 4
    back = history.read_history(spark, folder)
    assert back.count() == 60_300
    assert back.select("list_name", "assign_date", "username").exceptAll(table).count() == 0
    assert back.filter(F.col("month") != F.trunc("assign_date", "month")).count() == 0


def test_compaction_keeps_results(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    rows = [("Non A", d(5), "a")] * 3 + [("Non A", d(6), "b"), ("Non A", dt.date(2024, 2, 1), "c")] * 2
    history.write_history(spark.createDataFrame(rows, SCHEMA), root)
    out = history.compact_month(spark, root, d(1))
    assert sorted((r.username, r.copies) for r in out.collect()) == [("a", 3), ("b", 2)]
    back = history.read_history(spark, root)
    expanded = back.select("username", F.coalesce("copies", F.lit(1)).alias("n")).groupBy("username").agg(F.sum("n").alias("n"))
    assert sorted(tuple(r) for r in expanded.collect()) == [("a", 3), ("b", 2), ("c", 2)]
    assert back.filter("month = '2024-01-01'").count() == 2


def test_tabular_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tab-"), "roster")
    df = spark.createDataFrame([(1, " Ann ", "y"), (2, None, None), (3, "  ", ""), (None, None, None), (None, "", "")],
                               "row_id long, name string, available string")
    write_tabular(df, folder)
    back = read_tabular(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == [("1", " Ann ", "y"), ("2", None, None), ("3", "  ", None)]


def test_tabular_missing_or_headerless_is_empty(spark):
    base = tempfile.mkdtemp(prefix="tab-")
    assert read_tabular(spark, os.path.join(base, "absent")).columns == []
    blank = os.path.join(base, "blank")
    os.makedirs(blank)
    with open(os.path.join(blank, "part-0.csv"), "w") as fh:
        fh.write("\n")
    got = read_tabular(spark, blank)
    assert got.columns == [] and got.count() == 0


def test_stopped_write_leaves_the_old_day(spark, start, tmp_path):
    root = str(tmp_path / "lists")
    history.replace_day(start.filter("username = 'b'"), root, "Non A", d(30))
    # A write that was stopped: some of its files are there, its success marker is not.
    half = history.replace_day(start.filter("username = 'c'"), root, "Non A", d(30))
    os.remove(f"{half}/_SUCCESS")
    assert rows_of(history.read_history(spark, root)) == [(30, "b")]
    history.replace_day(start.filter("username = 'a'"), root, "Non A", d(30))
    assert rows_of(history.read_history(spark, root)) == [(30, "a")]
    # Over a day that was written as loose files, too.
    history.write_history(start, str(tmp_path / "history"))
    half = history.replace_day(start.filter("username = 'c'"), str(tmp_path / "history"), "Non A", d(30))
    os.remove(f"{half}/_SUCCESS")
    assert rows_of(history.read_history(spark, str(tmp_path / "history"))) == [(29, "a"), (30, "b"), (30, "c")]


def test_bans_read_only_changed_days(spark, tmp_path):
    root, path = str(tmp_path / "history"), str(tmp_path / "bans")
    schema = "list_name string, assign_date date, username string, phone string, source string, result string"
    # Made-up calls: a and b are banned, c only answered.
    rows = [("Non A", d(1), "a", "081", "pc_th", INVALID_NUMBER), ("Non A", d(2), "c", "083", "pc_th", None), ("Tier A", d(2), "b", "082", "pc_th", NOT_OWNER)]

    def banned():
        return sorted(r.username for r in bans.banning_calls(spark, path).collect())

    assert bans.refresh(spark, root, path) == 0 and banned() == []
    history.write_history(spark.createDataFrame(rows, schema), root)
    assert bans.refresh(spark, root, path) == 3 and banned() == ["a", "b"]
    assert bans.refresh(spark, root, path) == 0
    # An outcome entered late bans c; a corrected one frees a.
    history.write_upsert(spark.createDataFrame([("Non A", d(2), "c", "083", "pc_th", NOT_OWNER)], schema), root)
    assert bans.refresh(spark, root, path) == 1 and banned() == ["a", "b", "c"]
    history.replace_day(spark.createDataFrame([("Non A", d(1), "a", "081", "pc_th", None)], schema), root, "Non A", d(1))
    assert bans.refresh(spark, root, path) == 1 and banned() == ["b", "c"]


def test_compacted_month_gives_the_same_summaries(spark, small_dir, tmp_path):
    t = Inputs(spark, small_dir)
    repeated = t.call_log.unionByName(t.call_log.filter("assign_date >= '2026-02-20'"))
    history.write_history(repeated, str(tmp_path / "h"))
    history.compact_month(spark, str(tmp_path / "h"), dt.date(2026, 2, 1))
    compacted = history.read_history(spark, str(tmp_path / "h"), merge_schema=True)
    columns = ["phone_key", "username", "source_key", "times_listed", "answered_rows", "last_assign_date"]
    summaries = [enrichment.history_summary(suppression.keyed_history(h, t.source_aliases), dt.date(2026, 2, 27)).select(*columns)
                 for h in (repeated, compacted)]
    assert summaries[0].exceptAll(summaries[1]).count() == summaries[1].exceptAll(summaries[0]).count() == 0
    partials = [jobs.outcome_partials(h, t.source_aliases) for h in (repeated, compacted)]
    assert partials[0].exceptAll(partials[1]).count() == partials[1].exceptAll(partials[0]).count() == 0
