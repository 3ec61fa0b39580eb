"""The call history table and the daily list folders.

History is Parquet partitioned by ``list_name``, ``month`` (first day of the month) and
``assign_date``, so "this month, before today, of one list" is a partition-pruned scan.
Daily lists live in ``{root}/list_name=.../month=.../assign_date=...``.

A day is replaced whole, which makes reruns idempotent, and never in place: each write goes to a
new version folder inside the day's folder, and counts once Spark has put its success marker
there, as the last step. Readers take the newest finished version, so they find the old rows until
the new ones are complete, and a write that stops half way changes nothing. Versions that are no
longer current stay for the retention of the storage to clear.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import as_date, month_start
from ringlist.sources.workspace import cut_lineage

HISTORY_PARTITIONS = ("list_name", "month", "assign_date")
# Rows per output file when rewriting history, so one hot day does not become one huge file.
MAX_ROWS_PER_FILE = 2_000_000
# History and lists are kept for long, so they are packed tighter than Spark's default does.
COMPRESSION = "zstd"


def with_month(df: DataFrame, date_col: str = "assign_date") -> DataFrame:
    return df.withColumn("month", F.trunc(F.col(date_col), "month"))


def month_history_scan(history: DataFrame, list_name: str, as_of: dt.date | str) -> DataFrame:
    """Rows of one list dated in the calendar month of ``as_of`` and before it. On a table
    partitioned by list and date, these predicates prune partitions."""
    d = as_date(as_of)
    return history.filter(
        (F.col("list_name") == F.lit(list_name))
        & (F.col("assign_date") >= F.lit(month_start(d)))
        & (F.col("assign_date") < F.lit(d))
    )


def _partition_writer(df: DataFrame, mode: str):
    """Rows are clustered by partition before writing with Spark's ``rebalance`` hint: each
    write task holds few (list, day) partitions, so each day gets few files, and adaptive
    execution splits a day that is much larger than the others (a backfill, a hot day) over
    several tasks instead of sending it to one."""
    return (df.hint("rebalance", *HISTORY_PARTITIONS).write.mode(mode)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).option("compression", COMPRESSION).partitionBy(*HISTORY_PARTITIONS))


def write_history(df: DataFrame, path: str) -> None:
    """Write a whole history table (replacing ``path``), partitioned by list, month and date."""
    _partition_writer(with_month(df), "overwrite").parquet(path)


class Day(NamedTuple):
    """Where the current rows of a list's day are, and a stamp that changes whenever they do."""

    path: str
    stamp: str


def _entries(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, time of change and length of what matches a file pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [(s.getPath().toString(), s.getModificationTime(), s.getLen()) for s in found or ()]


def current_days(spark: SparkSession, root: str, day: str = "list_name=*/month=*/assign_date=*") -> dict[str, Day]:
    """The current folder or files of every day under ``root``, by the day's folder name from
    ``list_name=`` on. ``day`` narrows the search, for instance to a month."""
    loose: dict[str, list] = {}
    versions: dict[str, int] = {}
    unfinished = set()
    for path, changed, length in _entries(spark, f"{root}/{day}/*"):
        folder, _, name = path.rpartition("/")
        if name.endswith(".parquet"):
            loose.setdefault(folder, []).append((name, changed, length))
        elif name.startswith("v"):
            unfinished.add(folder)
    for path, changed, _ in _entries(spark, f"{root}/{day}/v*/_SUCCESS"):
        folder, version, _ = path.rsplit("/", 2)
        if folder not in versions or version > versions[folder][0]:
            versions[folder] = (version, changed)
    days = {}
    for folder in {*loose, *versions}:
        name = "/".join(folder.rsplit("/", 3)[1:])
        if folder in versions:
            version, changed = versions[folder]
            days[name] = Day(f"{folder}/{version}", f"{version} {changed}")
        else:
            files = sorted(loose[folder])
            days[name] = Day(f"{folder}/*.parquet" if folder in unfinished else folder, f"{files[-1][0]} {max(f[1] for f in files)} {sum(f[2] for f in files)}")
    return days


def holds_rows(spark: SparkSession, path: str) -> bool:
    """True when the history table at ``path`` has any day; not so before the first run."""
    return bool(current_days(spark, path))


def read_history(spark: SparkSession, path: str, merge_schema: bool = False, month: dt.date | str | None = None,
                 days: Sequence[Day] | None = None) -> DataFrame:
    """The current rows of a history table or of lists, with typed partition columns, of all
    days, one ``month``, or given ``days``. ``merge_schema`` reads every file footer; it is needed
    only after a month was compacted (compacted files carry a ``copies`` column)."""
    if days is None:
        days = list(current_days(spark, path, f"list_name=*/month={month_start(month).isoformat() if month else '*'}/assign_date=*").values())
    df = spark.read.option("basePath", path).option("mergeSchema", merge_schema).parquet(*sorted(d.path for d in days))
    return (df.withColumn("list_name", F.col("list_name").cast("string"))
            .withColumn("month", F.col("month").cast("date"))
            .withColumn("assign_date", F.col("assign_date").cast("date")))


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History rows whose ``(list_name, assign_date)`` is absent from the batch, plus every
    batch row (duplicates kept). Applying the same batch twice equals applying it once. A
    batch without ``assign_date`` is rejected rather than appended."""
    if "assign_date" not in batch.columns:
        raise ValueError("a history batch needs an assign_date column")
    pairs = batch.select("list_name", "assign_date").distinct()
    kept = history.join(pairs, ["list_name", "assign_date"], "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def write_upsert(batch: DataFrame, path: str) -> None:
    """Merge ``batch`` into the history table at ``path``: only the partitions of the batch's
    ``(list_name, assign_date)`` pairs are replaced (dynamic partition overwrite); other
    dates stay. A batch without ``assign_date`` is rejected."""
    if "assign_date" not in batch.columns:
        raise ValueError("a history batch needs an assign_date column")
    _partition_writer(with_month(batch), "overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def day_folder(root: str, list_name: str, day: dt.date | str) -> str:
    d = as_date(day)
    return f"{root.rstrip('/')}/list_name={list_name}/month={month_start(d).isoformat()}/assign_date={d.isoformat()}"


def replace_day(rows: DataFrame, root: str, list_name: str, day: dt.date | str,
                drop: Sequence[str] = HISTORY_PARTITIONS) -> str:
    """Replace the rows of one list's day with ``rows`` (partition columns dropped) in a new
    version. An empty batch leaves the day empty rather than keeping older rows. Returns the
    version's folder."""
    folder = day_folder(root, list_name, day)
    last = max((int(path.rpartition("/v")[2]) for path, _, _ in _entries(rows.sparkSession, f"{folder}/v*")), default=0)
    version = f"{folder}/v{last + 1:06d}"
    rows.drop(*[c for c in drop if c in rows.columns]).write.option("compression", COMPRESSION).parquet(version)
    return version


def compact_month(spark: SparkSession, path: str, month: dt.date | str) -> DataFrame:
    """Rewrite one month of the history table as distinct rows with ``copies`` (how many
    identical rows each stands for), in fewer files. Other months are untouched.

    The compacted rows are checkpointed first, so the rewrite does not read the files it
    replaces; the month's partitions are then overwritten dynamically."""
    m = month_start(month)
    table = read_history(spark, path, merge_schema=True).filter(F.col("month") == F.lit(m))
    cols = [c for c in table.columns if c != "copies"]
    weight = F.col("copies") if "copies" in table.columns else F.lit(1)
    compacted = table.groupBy(*cols).agg(F.sum(F.coalesce(weight, F.lit(1))).cast("long").alias("copies"))
    compacted = cut_lineage(compacted)
    _partition_writer(compacted, "overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return compacted
