"""The contact key ``(phone_key, username, source_key)`` and null-safe joins on it.

Keys are three columns compared null-safely (null equals null), never a joined string, so
a bar or any other character inside a value cannot merge two keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlist.functions.phones import phone_key, phone_text
from ringlist.operators.candidates import canonical_source

KEY = ("phone_key", "username", "source_key")

# Accepted names of history columns, first match wins (names are exact).
HISTORY_ALIASES = {
    "username": ("username", "Username"),
    "phone": ("phone", "Phone Number"),
    "source": ("source", "Source", "source_key", "platform"),
    "answer_status": ("answer_status", "Answer Status"),
    "result": ("result", "Result"),
    "assign_date": ("assign_date", "Assign Date"),
    "caller": ("caller", "Telesale", "telesale"),
}


def standard_history(df: DataFrame) -> DataFrame:
    """Rename history columns from any accepted alias to the standard snake_case name."""
    out = df
    for target, names in HISTORY_ALIASES.items():
        if target in out.columns:
            continue
        for n in names:
            if n in out.columns:
                out = out.withColumnRenamed(n, target)
                break
    return out


def with_contact_key(df: DataFrame, aliases: DataFrame | None, source_col: str) -> DataFrame:
    """Add ``phone_key`` and a canonical ``source_key`` (from ``source_col``) to a table that
    has ``phone`` and ``username`` columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = df.withColumn("phone_key", phone_key(phone_text("phone", types.get("phone"))))
    return canonical_source(out, aliases, col=source_col, out="source_key")


def join_on_key(left: DataFrame, right: DataFrame, how: str, keys: Sequence[str] = KEY) -> DataFrame:
    """Join on ``keys`` with null-safe equality; the right side's key columns are dropped.

    Spark still plans this as a hash join (null-safe keys are rewritten to value and
    is-null pairs)."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"_rk_{k}"])
    joined = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])
