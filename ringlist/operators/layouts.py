"""The two fixed list layouts and schema conformance.

Columns use snake_case names inside Spark; :data:`TIER_A_HEADERS` and
:data:`NON_A_HEADERS` give the sheet header each column is written under, in order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlist.functions.dates import as_date, day_key
from ringlist.functions.phones import drop_trunk_zero, phone_digits
from ringlist.functions.text import ustrip

# Tier A list: column name and sheet header, in sheet order.
TIER_A_HEADERS = (
    ("serial_no", "No."),
    ("username", "username"),
    ("phone_number", "Phone Number"),
    ("source", "Source"),
    ("tier", "Tier"),
    ("inactive_days", "Inactive Duration (Days)"),
    ("amount", "amount"),
    ("ark_gem", "Ark Gem"),
    ("reward", "Reward"),
    ("assign_date", "Assign Date"),
)
# Non-A list: column name and sheet header, in sheet order.
NON_A_HEADERS = (
    ("serial_no", "No."),
    ("username", "Username"),
    ("calling_code", "Calling Code"),
    ("phone_number", "Phone Number"),
    ("source", "Source"),
    ("tier", "Tier"),
    ("inactive_days", "Inactive Duration (Days)"),
    ("reward_rank", "Reward Rank"),
    ("telesale", "Telesale"),
    ("assign_date", "Assign Date"),
    ("recall_time", "Recall Date/Time"),
    ("call_status", "Call Status"),
    ("answer_status", "Answer Status"),
    ("result", "Result"),
)
# Calling code shown on the Non-A list; the spreadsheet formula form is "=+66".
DEFAULT_CALLING_CODE = "+66"


def tier_a_layout(pool: DataFrame, as_of: dt.date | str, serial_col: str = "serial_no",
                  source_expr=None, amount_col: str | None = None) -> DataFrame:
    """The 10-column Tier A list from ranked pool rows: digits-only phone with its trunk
    zero, ``amount`` from ``amount_col`` (null when absent), the day key of ``as_of``."""
    src = ustrip("source_key") if source_expr is None else source_expr
    amount = F.col(amount_col) if amount_col else F.lit(None)
    return pool.select(
        F.col(serial_col).cast("long").alias("serial_no"),
        F.col("username"),
        phone_digits("phone").alias("phone_number"),
        src.alias("source"),
        F.col("tier"),
        F.col("inactive_days").cast("int"),
        amount.cast("decimal(18,2)").alias("amount"),
        F.col("ark_gem_balance").cast("long").alias("ark_gem"),
        F.col("reward_tier").alias("reward"),
        day_key(F.lit(as_date(as_of))).alias("assign_date"),
    )


def non_a_layout(pool: DataFrame, as_of: dt.date | str, serial_col: str = "serial_no",
                 calling_code: str = DEFAULT_CALLING_CODE, caller_col: str | None = "caller",
                 source_expr=None) -> DataFrame:
    """The 14-column Non-A list: calling code, local number without its trunk zero, the
    caller (``''`` when unassigned) and four blank outcome columns."""
    src = ustrip("source_key") if source_expr is None else source_expr
    caller = F.coalesce(F.col(caller_col), F.lit("")) if caller_col and caller_col in pool.columns else F.lit("")
    blank = F.lit(None).cast("string")
    return pool.select(
        F.col(serial_col).cast("long").alias("serial_no"),
        F.col("username"),
        F.lit(calling_code).alias("calling_code"),
        drop_trunk_zero(phone_digits("phone")).alias("phone_number"),
        src.alias("source"),
        F.col("tier"),
        F.col("inactive_days").cast("int"),
        F.col("reward_tier").alias("reward_rank"),
        caller.alias("telesale"),
        day_key(F.lit(as_date(as_of))).alias("assign_date"),
        blank.alias("recall_time"),
        blank.alias("call_status"),
        blank.alias("answer_status"),
        blank.alias("result"),
    )


def with_sheet_headers(df: DataFrame, headers: Sequence[tuple[str, str]]) -> DataFrame:
    """Rename list columns to their sheet headers, in sheet order, for export."""
    return df.select(*[F.col(c).alias(h) for c, h in headers])


def conform_schema(df: DataFrame, columns: Sequence[str], required: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Force exact columns in order: a column present (exact name) keeps its values, a
    missing one is ``''`` on every row, extras are dropped. In strict mode a missing
    required column raises ``ValueError``."""
    present = set(df.columns)
    if strict:
        missing = [c for c in required if c not in present]
        if missing:
            raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(f"`{c}`") if c in present else F.lit("").alias(c) for c in columns])
