"""Named queries of the input health checks run before the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringlist.operators import checks
from ringlist.plans.common import AS_OF, AS_OF_SQL, sql_canonical, sql_phone_key, sql_strip
from ringlist.sources.tables import Inputs

# Distinct players from which a shared phone number is reported.
SHARED_PHONE_MIN_USERS = 3


def account_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of account rows with each data problem that affects the daily lists."""
    t = Inputs(spark, base_dir)
    return checks.account_validation(t.accounts, t.source_aliases, AS_OF)


ACCOUNT_VALIDATION_SQL = f"""
WITH a AS (SELECT *, {sql_canonical('source_key')} AS src FROM accounts),
f AS (SELECT count_if({sql_phone_key('phone')} = '')::BIGINT AS no_phone,
             count_if(last_login IS NULL AND last_seen IS NULL)::BIGINT AS no_activity,
             count_if(coalesce(coalesce(CAST(last_login AS DATE), CAST(last_seen AS DATE)) > {AS_OF_SQL}, false))::BIGINT AS future_activity,
             count_if(src IS NULL OR src NOT IN (SELECT canonical FROM source_aliases))::BIGINT AS unknown_source,
             (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM accounts)))::BIGINT AS repeated_content
      FROM a)
SELECT issue, rows FROM f UNPIVOT (rows FOR issue IN (no_phone, no_activity, future_activity, unknown_source, repeated_content))
"""


def roster_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster rows with blank names, repeated names or unrecognised flags."""
    return checks.roster_validation(Inputs(spark, base_dir).roster)


ROSTER_VALIDATION_SQL = f"""
WITH r AS (SELECT row_id, {sql_strip('name')} AS n, lower({sql_strip('available')}) AS f,
                  TRY_CAST({sql_strip('available')} AS DOUBLE) AS num FROM roster)
SELECT row_id, 'blank_name' AS issue FROM r WHERE coalesce(n, '') = ''
UNION ALL SELECT row_id, 'repeated_name' FROM r WHERE coalesce(n, '') <> ''
  AND (SELECT count(*) FROM r r2 WHERE r2.n = r.n) > 1
UNION ALL SELECT row_id, 'unknown_flag' FROM r WHERE coalesce(f, '') <> ''
  AND NOT (f IN ('1','true','yes','y','1.0','t','0','false','no','n','f') OR coalesce(NOT isnan(num), false))
"""


def mix_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source-mix rows that contribute no weight, with the reason each is ignored."""
    return checks.mix_validation(Inputs(spark, base_dir).source_mix)


MIX_VALIDATION_SQL = f"""
WITH m AS (SELECT row_id, {sql_strip('source_key')} AS k, coalesce(lower({sql_strip('enabled')}) IN ('1','true','yes','y'), false) AS en,
                  TRY_CAST({sql_strip('mix_weight')} AS DOUBLE) AS w FROM source_mix),
g AS (SELECT *, coalesce(w IS NOT NULL AND NOT isnan(w) AND w > 0 AND NOT isinf(w), false) AS good FROM m),
u AS (SELECT *, en AND good AND coalesce(k, '') <> '' AS usable FROM g)
SELECT row_id, 'disabled' AS reason FROM u WHERE NOT en
UNION ALL SELECT row_id, 'blank_source' FROM u WHERE coalesce(k, '') = ''
UNION ALL SELECT row_id, 'bad_weight' FROM u WHERE NOT good
UNION ALL SELECT row_id, 'superseded' FROM u WHERE usable AND EXISTS (SELECT 1 FROM u u2 WHERE u2.usable AND u2.k = u.k AND u2.row_id > u.row_id)
"""


def shared_phone_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phone numbers held by three or more different players."""
    return checks.shared_phone_report(Inputs(spark, base_dir).accounts, SHARED_PHONE_MIN_USERS)


SHARED_PHONE_REPORT_SQL = f"""
SELECT phone_key, count(DISTINCT username)::BIGINT AS usernames, count(*)::BIGINT AS accounts_rows
FROM (SELECT {sql_phone_key('phone')} AS phone_key, username FROM accounts) WHERE phone_key <> ''
GROUP BY phone_key HAVING count(DISTINCT username) >= 3
"""
