"""Named queries of the history table, the list sinks and the history reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.functions.dates import day_key, month_title
from ringlist.operators import checks
from ringlist.operators.keys import with_contact_key
from ringlist.plans.common import AS_OF, AS_OF_SQL, MONTH_START_SQL, sql_canonical, sql_phone_key, sql_strip
from ringlist.sources import history
from ringlist.sources.tables import Inputs
from ringlist.sources.tabular import read_tabular, write_tabular
from ringlist.sources.workspace import run_folder

LIST_NAMES = ("Tier A", "Non A")
TITLE_PREFIX = "OUT"
COMPACTION_MONTH = dt.date(2026, 1, 1)
SINK_COLUMNS = ("list_name", "assign_date", "username", "phone", "source", "caller", "answer_status", "result")


def month_history_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-A history of the month of as_of, before as_of."""
    return history.month_history_scan(Inputs(spark, base_dir).call_log, "Non A", AS_OF)


MONTH_HISTORY_SCAN_SQL = f"""
SELECT * FROM call_log WHERE list_name = 'Non A' AND assign_date >= {MONTH_START_SQL} AND assign_date < {AS_OF_SQL}
"""


def append_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's rows (with callers) appended by name to earlier history (with answers)."""
    h = Inputs(spark, base_dir).call_log
    old = h.filter(F.col("assign_date") < F.lit(AS_OF)).select("list_name", "assign_date", "username", "phone", "answer_status")
    batch = h.filter(F.col("assign_date") == F.lit(AS_OF)).select("list_name", "assign_date", "username", "phone", "caller")
    return old.unionByName(batch, allowMissingColumns=True)


APPEND_HISTORY_SQL = f"""
SELECT list_name, assign_date, username, phone, answer_status, NULL::VARCHAR AS caller FROM call_log WHERE assign_date < {AS_OF_SQL}
UNION ALL SELECT list_name, assign_date, username, phone, NULL, caller FROM call_log WHERE assign_date = {AS_OF_SQL}
"""


def history_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """History before as_of written as a table, then the rows of as_of and the day before
    upserted into it twice (replacing only those dates); the table as read back."""
    h = Inputs(spark, base_dir).call_log.select(*SINK_COLUMNS)
    folder = run_folder(spark, "history-upsert")
    history.write_history(h.filter(F.col("assign_date") < F.lit(AS_OF)), folder)
    batch = h.filter(F.col("assign_date") >= F.lit(AS_OF - dt.timedelta(days=1))).filter(F.col("assign_date") <= F.lit(AS_OF))
    history.write_upsert(batch, folder)
    history.write_upsert(batch, folder)
    return history.read_history(spark, folder).select(*SINK_COLUMNS)


HISTORY_UPSERT_SQL = f"""
WITH batch AS (SELECT * FROM call_log WHERE assign_date BETWEEN {AS_OF_SQL} - INTERVAL 1 DAY AND {AS_OF_SQL})
SELECT list_name, assign_date, username, phone, source, caller, answer_status, result FROM call_log h
WHERE assign_date < {AS_OF_SQL} AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.list_name = h.list_name AND b.assign_date = h.assign_date)
UNION ALL SELECT list_name, assign_date, username, phone, source, caller, answer_status, result FROM batch
"""


def daily_list_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's Non-A rows written over a day folder that held other rows; what reads back."""
    h = Inputs(spark, base_dir).call_log.select(*SINK_COLUMNS)
    root = run_folder(spark, "daily-lists")
    stale = h.filter((F.col("list_name") == "Non A") & (F.col("assign_date") == F.lit(AS_OF - dt.timedelta(days=1))))
    history.replace_day(stale, root, "Non A", AS_OF)
    batch = h.filter((F.col("list_name") == "Non A") & (F.col("assign_date") == F.lit(AS_OF)))
    folder = history.replace_day(batch, root, "Non A", AS_OF)
    back = spark.read.schema(batch.drop("list_name", "assign_date").schema).parquet(folder)
    return back.select(F.lit("Non A").alias("list_name"), F.lit(AS_OF).alias("assign_date"), *SINK_COLUMNS[2:])


DAILY_LIST_SINK_SQL = f"""
SELECT list_name, assign_date, username, phone, source, caller, answer_status, result FROM call_log
WHERE list_name = 'Non A' AND assign_date = {AS_OF_SQL}
"""


def ingest_history(call_log: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Distinct history rows (double-pasted copies collapse) with month, phone key and
    canonical source; status words kept as written."""
    distinct = call_log.dropDuplicates()
    keyed = with_contact_key(distinct, aliases, "source")
    return keyed.withColumn("month", F.trunc("assign_date", "month")).select(
        "list_name", "assign_date", "month", "username", "phone_key", "source_key", "caller",
        "answer_status", "result", "updated_at")


def history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, deduplicated history written partitioned by list, month and date, with the
    number of collapsed copies written beside it; returns the table as read back."""
    t = Inputs(spark, base_dir)
    typed = ingest_history(t.call_log, t.source_aliases)
    folder = run_folder(spark, "history-ingest")
    history.write_history(typed.drop("month"), f"{folder}/history")
    back = history.read_history(spark, f"{folder}/history")
    rows_in = t.call_log.count()
    rows_out = back.count()
    spark.createDataFrame([(rows_in, rows_out, rows_in - rows_out)], "rows long, distinct_rows long, collapsed_rows long") \
        .write.mode("overwrite").parquet(f"{folder}/report")
    return back.select("list_name", "assign_date", "month", "username", "phone_key", "source_key", "caller",
                       "answer_status", "result", "updated_at")


HISTORY_INGEST_SQL = f"""
SELECT list_name, assign_date, date_trunc('month', assign_date)::DATE AS month, username, {sql_phone_key('phone')} AS phone_key,
       {sql_canonical('source')} AS source_key, caller, answer_status, result, updated_at
FROM (SELECT DISTINCT * FROM call_log)
"""


def history_month_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """History written as a table, then January 2026 rewritten as distinct rows with copies."""
    h = Inputs(spark, base_dir).call_log
    folder = run_folder(spark, "history-compaction")
    history.write_history(h, folder)
    compacted = history.compact_month(spark, folder, COMPACTION_MONTH)
    return compacted.select(*h.columns, "copies")


HISTORY_MONTH_COMPACTION_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM call_log WHERE assign_date >= DATE '2026-01-01' AND assign_date < DATE '2026-02-01'
GROUP BY ALL
"""


def tabular_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster written as a headed CSV table and read back as strings, blank rows dropped."""
    folder = run_folder(spark, "tabular")
    write_tabular(Inputs(spark, base_dir).roster, folder)
    return read_tabular(spark, folder).select("row_id", "name", "available")


TABULAR_SCAN_SQL = """
SELECT CAST(row_id AS VARCHAR) AS row_id, nullif(name, '') AS name, nullif(available, '') AS available FROM roster
"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per list and history day: month title, day key, row count and the notice text."""
    h = Inputs(spark, base_dir).call_log
    days = h.select("assign_date").distinct().withColumn("list_name", F.explode(F.array(*[F.lit(n) for n in LIST_NAMES])))
    counts = h.groupBy("list_name", "assign_date").agg(F.count(F.lit(1)).alias("row_count"))
    out = days.join(counts, ["list_name", "assign_date"], "left").withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(0)).cast("long"))
    out = out.withColumn("month_title", month_title(TITLE_PREFIX, "list_name", "assign_date")).withColumn(
        "day_key", day_key("assign_date"))
    message = F.format_string("%s: tab %s written with %d rows", F.col("month_title"), F.col("day_key"), F.col("row_count"))
    return out.select("list_name", "assign_date", "month_title", "day_key", "row_count", message.alias("message"))


RUN_SUMMARY_SQL = """
WITH days AS (SELECT DISTINCT assign_date FROM call_log), lists AS (SELECT * FROM (VALUES ('Tier A'), ('Non A')) l(list_name)),
pairs AS (SELECT l.list_name, d.assign_date FROM lists l, days d),
c AS (SELECT list_name, assign_date, count(*) AS n FROM call_log GROUP BY ALL),
r AS (SELECT p.list_name, p.assign_date, 'OUT-' || p.list_name || ' - ' || strftime(p.assign_date, '%m-%Y') AS month_title,
             strftime(p.assign_date, '%d-%m-%Y') AS day_key, coalesce(c.n, 0)::BIGINT AS row_count
      FROM pairs p LEFT JOIN c USING (list_name, assign_date))
SELECT *, month_title || ': tab ' || day_key || ' written with ' || row_count || ' rows' AS message FROM r
"""


def history_identity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """(list, day, phone key) identities held by more than one history row."""
    return checks.history_identity_check(Inputs(spark, base_dir).call_log)


HISTORY_IDENTITY_CHECK_SQL = f"""
SELECT list_name, assign_date, {sql_phone_key('phone')} AS phone_key, count(*)::BIGINT AS rows FROM call_log
GROUP BY ALL HAVING count(*) > 1
"""


def late_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows whose outcome was entered more than a day after the list date."""
    return checks.late_outcomes(Inputs(spark, base_dir).call_log, 1)


LATE_OUTCOMES_SQL = """
SELECT list_name, assign_date, username, phone, updated_at, date_diff('day', assign_date, CAST(updated_at AS DATE))::INT AS lag_days
FROM call_log WHERE updated_at IS NOT NULL AND date_diff('day', assign_date, CAST(updated_at AS DATE)) > 1
"""


def list_overlap_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones listed on both lists on the same day."""
    return checks.list_overlap_check(Inputs(spark, base_dir).call_log)


LIST_OVERLAP_CHECK_SQL = f"""
SELECT assign_date, phone_key, count_if(list_name = 'Tier A')::BIGINT AS tier_a_rows, count_if(list_name = 'Non A')::BIGINT AS non_a_rows
FROM (SELECT assign_date, list_name, {sql_phone_key('phone')} AS phone_key FROM call_log) WHERE phone_key <> ''
GROUP BY ALL HAVING count_if(list_name = 'Tier A') > 0 AND count_if(list_name = 'Non A') > 0
"""


def status_word_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer statuses and results that are not exactly a known word, with counts."""
    return checks.status_word_audit(Inputs(spark, base_dir).call_log)


STATUS_WORD_AUDIT_SQL = """
SELECT 'answer_status' AS column_name, answer_status AS value, count(*)::BIGINT AS rows FROM call_log
WHERE answer_status IS NOT NULL AND answer_status NOT IN ('ไม่รับสาย', 'ติดต่อไม่ได้', 'กดตัดสาย', 'รับสายไม่สะดวกคุย', 'รับสาย')
GROUP BY ALL
UNION ALL SELECT 'result', result, count(*)::BIGINT FROM call_log
WHERE result IS NOT NULL AND result NOT IN ('เบอร์เสีย', 'ไม่สนใจ', 'ไม่ใช่เจ้าของไอดี', 'สนใจ', 'โทรกลับ') GROUP BY ALL
"""


def caller_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per caller and month: listed, answered, unreachable, not interested and blank rows."""
    return checks.caller_outcome_summary(Inputs(spark, base_dir).call_log)


CALLER_OUTCOME_SUMMARY_SQL = f"""
SELECT {sql_strip('caller')} AS caller, date_trunc('month', assign_date)::DATE AS month, count(*)::BIGINT AS listed,
       count_if(coalesce(answer_status = 'รับสาย', false))::BIGINT AS answered,
       count_if(coalesce(answer_status IN ('ไม่รับสาย', 'ติดต่อไม่ได้', 'กดตัดสาย', 'รับสายไม่สะดวกคุย'), false))::BIGINT AS unreachable,
       count_if(coalesce(result = 'ไม่สนใจ', false))::BIGINT AS not_interested,
       count_if(answer_status IS NULL AND result IS NULL)::BIGINT AS blank
FROM call_log WHERE coalesce({sql_strip('caller')}, '') <> '' GROUP BY ALL
"""
