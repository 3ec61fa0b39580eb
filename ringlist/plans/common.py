"""Defaults of the named queries and SQL fragments shared by their check statements."""

from __future__ import annotations

import datetime as dt

# Day the named queries run for: the last day of activity in the input tables.
AS_OF = dt.date(2026, 2, 27)
AS_OF_SQL = "DATE '2026-02-27'"
MONTH_START_SQL = "DATE '2026-02-01'"


def sql_digits(c: str) -> str:
    """SQL for the Unicode decimal digits of ``c`` (null gives '')."""
    return f"regexp_replace(coalesce({c}, ''), '[^\\p{{Nd}}]', '', 'g')"


def sql_phone_key(c: str) -> str:
    """SQL for the phone matching key: digits, then one leading '0' removed."""
    return f"regexp_replace({sql_digits(c)}, '^0', '')"


def sql_strip(c: str) -> str:
    """SQL that trims Unicode white space from both ends."""
    return f"regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def sql_canonical(c: str) -> str:
    """SQL for the trimmed source mapped through ``source_aliases`` on an exact match."""
    return f"coalesce((SELECT a.canonical FROM source_aliases a WHERE a.alias = {sql_strip(c)}), {sql_strip(c)})"


def sql_inactive(prefix: str = "") -> str:
    """SQL for inactive days as of the default day."""
    return (f"coalesce(date_diff('day', coalesce(CAST({prefix}last_login AS DATE), CAST({prefix}last_seen AS DATE)), "
            f"{AS_OF_SQL}), -1)")


def sql_source_rank(c: str) -> str:
    return f"CASE {sql_strip(c)} WHEN 'pc_th' THEN 0 WHEN 'mobile_th' THEN 1 ELSE 2 END"


def sql_band_rank(days: str) -> str:
    return f"CASE WHEN {days} BETWEEN 3 AND 7 THEN 0 WHEN {days} BETWEEN 8 AND 14 THEN 1 WHEN {days} >= 15 THEN 2 END"


def sql_band_label(days: str) -> str:
    return (f"CASE WHEN {days} BETWEEN 3 AND 7 THEN 'Hot Lead' WHEN {days} BETWEEN 8 AND 14 THEN 'Cold' "
            f"WHEN {days} >= 15 THEN 'Hibernated' END")
