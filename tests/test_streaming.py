"""Folding streamed outcome partials: reads after a fold equal the sum of every batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ringlist.operators.suppression import redeemed_today
from ringlist.plans import daily
from ringlist.sources.tables import Inputs
from ringlist.streaming import jobs

SCHEMA = ("phone_key string, username string, source_key string, month date, "
          "unreachable long, answered long, not_interested long, banned long")
JAN = dt.date(2026, 1, 1)
FEB = dt.date(2026, 2, 1)


def write_batch(spark, partials, batch_id, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")


def counts(df):
    return sorted(tuple(r) for r in df.orderBy("phone_key", "month").collect())


def test_fold_keeps_the_sum_of_all_batches(spark):
    root = tempfile.mkdtemp(prefix="outcome-folds-")
    partials, folds = f"{root}/partials", f"{root}/folds"
    write_batch(spark, partials, 0, [("81", "u", "pc_th", JAN, 1, 0, 0, 0), ("82", None, "pc_th", FEB, 2, 1, 0, 0)])
    write_batch(spark, partials, 1, [("81", "u", "pc_th", JAN, 1, 0, 1, 0), ("", "v", None, FEB, 0, 0, 0, 1)])
    everything = counts(jobs.read_outcome_counts(spark, partials))
    assert everything == [("", "v", None, FEB, 0, 0, 0, 1), ("81", "u", "pc_th", JAN, 2, 0, 1, 0),
                          ("82", None, "pc_th", FEB, 2, 1, 0, 0)]

    assert jobs.fold_outcome_counts(spark, partials, folds) == 1
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == everything
    # Folding again without new batches changes nothing.
    assert jobs.fold_outcome_counts(spark, partials, folds) == 1
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == everything

    # A late outcome arrives in a new batch after the fold; it adds to its month.
    write_batch(spark, partials, 2, [("81", "u", "pc_th", JAN, 0, 1, 0, 0)])
    after = [("", "v", None, FEB, 0, 0, 0, 1), ("81", "u", "pc_th", JAN, 2, 1, 1, 0), ("82", None, "pc_th", FEB, 2, 1, 0, 0)]
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == after
    assert jobs.fold_outcome_counts(spark, partials, folds) == 2
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == after


def test_unfinished_fold_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="outcome-folds-")
    partials, folds = f"{root}/partials", f"{root}/folds"
    write_batch(spark, partials, 0, [("81", "u", "pc_th", JAN, 1, 0, 0, 0)])
    write_batch(spark, partials, 1, [("81", "u", "pc_th", JAN, 3, 0, 0, 0)])
    # A fold folder without its success marker, as a fold stopped during its write leaves.
    spark.createDataFrame([("81", "u", "pc_th", JAN, 99, 0, 0, 0)], SCHEMA).write.parquet(f"{folds}/upto=1")
    os.remove(f"{folds}/upto=1/_SUCCESS")
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == [("81", "u", "pc_th", JAN, 4, 0, 0, 0)]
    assert jobs.fold_outcome_counts(spark, partials, folds) == 1
    assert counts(jobs.read_outcome_counts(spark, partials, folds)) == [("81", "u", "pc_th", JAN, 4, 0, 0, 0)]


def test_restarted_stream_takes_new_files_once(spark, small_dir, tmp_path):
    table, state = str(tmp_path / "tables/redemptions.parquet"), str(tmp_path / "state")
    given = spark.read.parquet(f"{small_dir}/redemptions.parquet")
    day = dt.date(2026, 2, 27)
    assert jobs.read_redeemed(spark, state, day).count() == 0
    for part in (given.filter("redemption_id % 3 = 0"), given.filter("redemption_id % 3 > 0")):
        part.write.mode("append").parquet(table)
        for _ in range(2):
            jobs.run_redeemed_days(jobs.stream_table(spark, str(tmp_path / "tables"), "redemptions"), state, str(tmp_path / "checkpoint"))
    got = jobs.read_redeemed(spark, state, day)
    assert got.agg(F.sum("redemptions")).first()[0] == given.filter(
        "username IS NOT NULL AND created_at >= '2026-02-26T17:00:00Z' AND created_at < '2026-02-27T17:00:00Z'").count()
    assert {r.username for r in got.collect()} == {r.username for r in redeemed_today(given, day).collect()}
    # The daily lists are the same, whether the stream keeps the redeemers or they are looked up.
    inputs = Inputs(spark, small_dir)
    kept, looked_up = (daily.DailyLists(inputs, redeemed=r).listed() for r in (got, None))
    assert kept.exceptAll(looked_up).count() == looked_up.exceptAll(kept).count() == 0
