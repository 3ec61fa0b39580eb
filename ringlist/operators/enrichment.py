"""Attaching lifetime top-ups and this month's call history to accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlist.functions.text import is_blank
from ringlist.operators.keys import KEY, join_on_key
from ringlist.operators.suppression import copies, this_month


def lifetime_topup_totals(topups: DataFrame) -> DataFrame:
    """One row per username with the sum of its ``total_topup`` (nulls ignored; null when all
    are null), as ``decimal(18,2)``, so a later join cannot multiply rows."""
    return topups.groupBy("username").agg(F.sum("total_topup").cast("decimal(18,2)").alias("total_topup"))


def join_lifetime_topup(accounts: DataFrame, topups: DataFrame) -> DataFrame:
    """Accounts with ``total_topup`` matched on the exact username (case-sensitive)."""
    totals = lifetime_topup_totals(topups).withColumnRenamed("username", "_topup_user")
    joined = accounts.join(totals, accounts["username"] == totals["_topup_user"], "left")
    return joined.drop("_topup_user")


def history_summary(history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per contact key over this month's history: ``times_listed``, ``answered_rows`` (non-blank
    answer status), ``last_assign_date`` and the result and caller of one row of that date. A
    compacted row counts as its number of ``copies``."""
    h = history.filter(this_month(as_of)).withColumn("_copies", copies(history))
    latest = F.struct(F.col("assign_date"), F.col("result"), F.col("caller"))
    return h.groupBy(*KEY).agg(
        F.sum("_copies").alias("times_listed"),
        F.sum(F.when(~is_blank("answer_status"), F.col("_copies")).otherwise(0)).alias("answered_rows"),
        F.max("assign_date").alias("last_assign_date"),
        F.max_by(latest, F.col("assign_date")).alias("_latest"),
    )


def enrich_from_history(accounts: DataFrame, history: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Accounts (with the contact key) plus this month's history summary; 0 or null where
    the key has no history."""
    joined = join_on_key(accounts, history_summary(history, as_of), "left")
    return (
        joined.withColumn("times_listed", F.coalesce(F.col("times_listed"), F.lit(0)).cast("long"))
        .withColumn("answered_rows", F.coalesce(F.col("answered_rows"), F.lit(0)).cast("long"))
        .withColumn("last_result", F.col("_latest.result"))
        .withColumn("last_caller", F.col("_latest.caller"))
        .drop("_latest")
    )
