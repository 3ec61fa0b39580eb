"""Named queries of the streaming jobs: each runs to the end of its input, is restarted
from its checkpoint, and returns the state it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringlist.plans.common import AS_OF, sql_canonical, sql_phone_key
from ringlist.sources.tables import Inputs
from ringlist.streaming import jobs
from ringlist.sources.workspace import run_folder


def redeemed_today_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's redeemed usernames from a stream of redemptions, which is stopped and started again."""
    folder = run_folder(spark, "redeemed-stream")
    for _ in range(2):
        stream = jobs.stream_table(spark, base_dir, "redemptions")
        jobs.run_redeemed_days(stream, f"{folder}/days", f"{folder}/checkpoint")
    return jobs.read_redeemed(spark, f"{folder}/days", AS_OF)


REDEEMED_TODAY_STREAM_SQL = """
SELECT username, min(created_at) AS first_at, count(*)::BIGINT AS redemptions FROM redemptions
WHERE created_at >= TIMESTAMPTZ '2026-02-27 00:00:00+07' AND created_at < TIMESTAMPTZ '2026-02-28 00:00:00+07'
  AND username IS NOT NULL GROUP BY username
"""


def call_outcome_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts per contact key and month kept current from a stream of call outcomes;
    the partials are folded between the two runs, and the state is read from the fold."""
    folder = run_folder(spark, "outcome-stream")
    aliases = Inputs(spark, base_dir).source_aliases
    for _ in range(2):
        stream = jobs.stream_table(spark, base_dir, "call_log")
        jobs.run_outcome_counts(stream, aliases, f"{folder}/partials", f"{folder}/checkpoint")
        jobs.fold_outcome_counts(spark, f"{folder}/partials", f"{folder}/folds")
    return jobs.read_outcome_counts(spark, f"{folder}/partials", f"{folder}/folds")


CALL_OUTCOME_STREAM_SQL = f"""
SELECT {sql_phone_key('phone')} AS phone_key, username, {sql_canonical('source')} AS source_key,
       date_trunc('month', assign_date)::DATE AS month,
       count_if(coalesce(answer_status IN ('ไม่รับสาย', 'ติดต่อไม่ได้', 'กดตัดสาย', 'รับสายไม่สะดวกคุย'), false))::BIGINT AS unreachable,
       count_if(coalesce(answer_status = 'รับสาย', false))::BIGINT AS answered,
       count_if(coalesce(result = 'ไม่สนใจ', false))::BIGINT AS not_interested,
       count_if(coalesce(result IN ('เบอร์เสีย', 'ไม่ใช่เจ้าของไอดี'), false))::BIGINT AS banned
FROM call_log GROUP BY ALL
"""
