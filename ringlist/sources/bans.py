"""The table of lifetime bans: calls that ended in an invalid number or reached someone other than
the account's owner, kept by day, so that a daily run doesn't search all of history for them.

Each refresh compares the history's days with those it has seen, reads only the days that are new or
have changed (outcomes entered late change old days), and writes their banning calls as one more
part. A part holds a marker row for each day that it covers; a day's bans are those of the newest part
with its marker. Contacts are stored as the lists had them and keyed when read, so a changed
alias table holds for old bans too."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.statuses import LIFETIME_BAN_RESULTS
from ringlist.sources.history import current_days, read_history
from ringlist.sources.workspace import finished_subfolders

CALL = ("username", "phone", "source", "result")
SCHEMA = ("list_name string, assign_date date, stamp string, username string, phone string, source string, result string, "
          "part int")


def _parts(spark: SparkSession, path: str) -> list[int]:
    return [int(name.partition("=")[2]) for name in finished_subfolders(spark, path) if name.startswith("part=")]


def _read(spark: SparkSession, path: str, parts: list[int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", path).parquet(*[f"{path}/part={n}" for n in parts])


def _day(folder: str) -> tuple[str, dt.date]:
    """List and date from the name of a day's folder."""
    name, _, day = (unquote(part.partition("=")[2]) for part in folder.split("/"))
    return name, dt.date.fromisoformat(day)


def refresh(spark: SparkSession, history: str, path: str) -> int:
    """Bring the bans at ``path`` up to date with the history table at ``history``; how many days were
    read. A refresh that stops half way leaves the table as it was."""
    parts = _parts(spark, path)
    markers = _read(spark, path, parts).filter("stamp IS NOT NULL").groupBy("list_name", "assign_date").agg(F.max_by("stamp", "part"))
    seen = {(name, day): stamp for name, day, stamp in markers.collect()}  # a row for each day of history
    now = {_day(folder): day for folder, day in current_days(spark, history).items()}
    changed = {key: day for key, day in now.items() if seen.get(key) != day.stamp}
    gone = [(*key, "") for key, stamp in seen.items() if stamp and key not in now]
    if not changed and not gone:
        return 0
    marks = spark.createDataFrame([(*key, day.stamp) for key, day in changed.items()] + gone, "list_name string, assign_date date, stamp string")
    rows = spark.createDataFrame([], SCHEMA).drop("part").unionByName(marks, allowMissingColumns=True)
    if changed:
        calls = read_history(spark, history, days=list(changed.values())).filter(F.col("result").isin(*LIFETIME_BAN_RESULTS))
        rows = rows.unionByName(calls.select("list_name", "assign_date", *CALL).distinct(), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{path}/part={max(parts, default=0) + 1}")
    return len(changed)


def banning_calls(spark: SparkSession, path: str) -> DataFrame:
    """Distinct banning calls of all days: list_name, assign_date, username, phone, source and result."""
    rows = _read(spark, path, _parts(spark, path))
    newest = rows.filter("stamp IS NOT NULL").groupBy("list_name", "assign_date").agg(F.max("part").alias("part"))
    return rows.filter("stamp IS NULL").join(newest, ["list_name", "assign_date", "part"], "left_semi").select("list_name", "assign_date", *CALL)
