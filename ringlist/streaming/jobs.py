"""Streaming upkeep of the two inputs suppression reads at list time.

Both jobs read their table as a file stream and survive restarts: the file source logs
which files were read and every sink write is keyed by the micro-batch id, so a replayed
batch overwrites its own output instead of adding to it.

* ``redemptions``: per micro-batch, each username's redemptions of each local day, written under
  the batch id and the day. A day's set is the sum of its partials, so the job runs on from day
  to day, keeps no state of its own, and past days are never read again.
* ``outcome_counts``: per micro-batch, partial outcome counts per contact key and month,
  written under the batch id; the current state is their sum. No state store grows with
  the number of contacts, and late outcomes simply add to their month. Folding sums the
  partials into one table now and then, so reads do not grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE, as_date, local_date
from ringlist.functions.statuses import (
    ANSWERED,
    LIFETIME_BAN_RESULTS,
    NOT_INTERESTED,
    UNREACHABLE_STATUSES,
)
from ringlist.operators.keys import KEY
from ringlist.operators.suppression import copies, keyed_history
from ringlist.sources.tables import table_path
from ringlist.sources.workspace import finished_subfolders, is_dir

OUTCOME_COLUMNS = ("unreachable", "answered", "not_interested", "banned")


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """``{base_dir}/{name}.parquet`` as a file stream. A folder is streamed as it is; a
    single file is streamed from its parent folder through a name filter."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, _, leaf = path.rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(parent)


REDEEMED_SCHEMA = "username string, first_at timestamp, redemptions long, day date, batch_id long"


def run_redeemed_days(stream: DataFrame, output: str, checkpoint: str, zone: str = DEFAULT_ZONE) -> None:
    """Process every available redemption, writing each micro-batch's redemptions per local day and
    username to ``{output}/day=D/batch_id=N`` (replaced if the batch is replayed). Rows arriving
    out of time order count like any other."""
    day = local_date("created_at", stream.schema["created_at"].dataType, zone)

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.filter(F.col("username").isNotNull() & F.col("created_at").isNotNull()).groupBy("username", day.alias("day")).agg(
            F.min("created_at").alias("first_at"), F.count(F.lit(1)).alias("redemptions"))
        (sums.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(output))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_redeemed(spark: SparkSession, output: str, as_of: dt.date | str) -> DataFrame:
    """The usernames that redeemed on the local day ``as_of``: ``username``, ``first_at`` (their first
    redemption that day) and ``redemptions``. Only that day's partials are read."""
    if not is_dir(spark, output):
        return spark.createDataFrame([], REDEEMED_SCHEMA).drop("day", "batch_id")
    parts = spark.read.schema(REDEEMED_SCHEMA).parquet(output).filter(F.col("day") == F.lit(as_date(as_of)))
    return parts.groupBy("username").agg(F.min("first_at").alias("first_at"), F.sum("redemptions").alias("redemptions"))


def outcome_partials(rows: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Outcome counts per contact key and month over a batch of history rows; a compacted row counts
    as its number of copies."""
    keyed = keyed_history(rows, aliases).withColumn("month", F.trunc("assign_date", "month"))

    def counted(outcome: Column) -> Column:
        return F.sum(F.when(outcome, copies(rows)).otherwise(0))

    return keyed.groupBy(*KEY, "month").agg(
        counted(F.col("answer_status").isin(*UNREACHABLE_STATUSES)).alias("unreachable"),
        counted(F.col("answer_status") == F.lit(ANSWERED)).alias("answered"),
        counted(F.col("result") == F.lit(NOT_INTERESTED)).alias("not_interested"),
        counted(F.col("result").isin(*LIFETIME_BAN_RESULTS)).alias("banned"),
    )


def run_outcome_counts(stream: DataFrame, aliases: DataFrame | None, output: str, checkpoint: str) -> None:
    """Process every available call outcome, writing each micro-batch's partial counts to
    ``{output}/batch_id=N`` (replaced if the batch is replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        outcome_partials(batch, aliases).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _summed(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY, "month").agg(*[F.sum(c).cast("long").alias(c) for c in OUTCOME_COLUMNS])


def _latest_fold(spark: SparkSession, folds: str | None) -> int | None:
    """The highest batch id of a finished fold under ``folds``, or ``None``. A fold whose
    write did not finish has no ``_SUCCESS`` marker and is ignored."""
    if not folds:
        return None
    ids = [int(n.split("=", 1)[1]) for n in finished_subfolders(spark, folds) if n.startswith("upto=")]
    return max(ids) if ids else None


def _partials(spark: SparkSession, output: str, folds: str | None, upto: int | None,
              newest: int | None = None) -> DataFrame:
    """The fold ``upto`` (if any) as one partial, plus the batch partials after ``upto`` and
    up to ``newest``; the batch-id predicates prune the other batch folders."""
    parts = spark.read.parquet(output)
    keep = F.lit(True)
    if upto is not None:
        keep = keep & (F.col("batch_id") > F.lit(upto))
    if newest is not None:
        keep = keep & (F.col("batch_id") <= F.lit(newest))
    rows = parts.filter(keep).drop("batch_id")
    if upto is None:
        return rows
    folded = spark.read.parquet(f"{folds}/upto={upto}")
    return folded.unionByName(rows)


def read_outcome_counts(spark: SparkSession, output: str, folds: str | None = None) -> DataFrame:
    """Current outcome counts: the latest fold (if ``folds`` holds one) plus the partial
    counts of every later batch, summed per key and month."""
    return _summed(_partials(spark, output, folds, _latest_fold(spark, folds)))


def fold_outcome_counts(spark: SparkSession, output: str, folds: str) -> int | None:
    """Sum the latest fold and the batch partials after it into ``{folds}/upto=N``, N being
    the highest batch id written so far, so later reads touch one folded table and the few
    batches after it instead of every batch ever written. Batch folders are left in place.
    Folding again without new batches changes nothing; a fold that stopped half way has no
    ``_SUCCESS`` marker, is ignored by reads and is written again whole by the next fold.
    Returns N, or ``None`` when there is nothing to fold."""
    upto = _latest_fold(spark, folds)
    if not is_dir(spark, output):
        return upto
    newest = spark.read.parquet(output).agg(F.max("batch_id")).first()[0]
    if newest is None or (upto is not None and newest <= upto):
        return upto
    newest = int(newest)
    _summed(_partials(spark, output, folds, upto, newest)).write.mode("overwrite").parquet(f"{folds}/upto={newest}")
    return newest
