"""Typed candidates: canonical phone and source, inactive days, band and tier."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringlist.functions.dates import DEFAULT_ZONE, as_date, inactive_days, local_date
from ringlist.functions.phones import phone_digits, phone_key, phone_text
from ringlist.functions.text import ustrip

# Source priority: PC before mobile; any other source ranks after both.
DEFAULT_SOURCES = ("pc_th", "mobile_th")

# Fixed inactivity bands (rank, label, first day, last day or None for open-ended).
DEFAULT_BANDS = ((0, "Hot Lead", 3, 7), (1, "Cold", 8, 14), (2, "Hibernated", 15, None))
# Account columns that candidates carry into pools and lists (others are not read).
CANDIDATE_PAYLOAD = ("row_id", "username", "phone", "source_key", "raw_source", "tier", "reward_tier", "ark_gem_balance")
# Rank given to a label that is not a known band, so unknown labels sort last.
UNKNOWN_BAND_RANK = 9999


def canonical_source(df: DataFrame, aliases: DataFrame | None, col: str = "source_key", out: str = "source_key") -> DataFrame:
    """Trim the source and replace it with its canonical spelling when it equals an alias
    exactly (case matters). Unmatched values keep the trimmed text; null stays null.

    The alias table is a small configuration table; Spark broadcasts it by size."""
    trimmed = ustrip(F.col(col))
    if aliases is None:
        return df.withColumn(out, trimmed)
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    tagged = df.withColumn("_trimmed_src", trimmed)
    joined = tagged.join(lookup, tagged["_trimmed_src"] == lookup["_alias"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col("_trimmed_src"))).drop(
        "_trimmed_src", "_alias", "_canonical"
    )


def source_rank(col: Column | str, sources: Sequence[str] = DEFAULT_SOURCES) -> Column:
    """0-based position of the source in ``sources``; unlisted (or null) sources rank last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(sources))
    for i in reversed(range(len(sources))):
        expr = F.when(c == F.lit(sources[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def with_inactive_days(df: DataFrame, as_of: dt.date | str, zone: str = DEFAULT_ZONE,
                       login: str = "last_login", seen: str = "last_seen", out: str = "inactive_days") -> DataFrame:
    """Add local calendar days since ``last_login``, falling back to ``last_seen``, else -1."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    login_day = local_date(login, types.get(login), zone)
    seen_day = local_date(seen, types.get(seen), zone)
    return df.withColumn(out, inactive_days(login_day, seen_day, as_of))


def classify_fixed_band(days: Column | str, bands=DEFAULT_BANDS) -> tuple[Column, Column]:
    """(band_rank, window_label) of an inactive-day count from a fixed band list; nulls when
    the count is in no band (under 3 days, unknown, or negative)."""
    d = F.col(days) if isinstance(days, str) else days
    rank = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for r, name, lo, hi in reversed(bands):
        inside = d >= F.lit(lo) if hi is None else d.between(F.lit(lo), F.lit(hi))
        rank = F.when(inside, F.lit(r)).otherwise(rank)
        label = F.when(inside, F.lit(name)).otherwise(label)
    return rank.cast("int"), label


def with_fixed_band(df: DataFrame, days: str = "inactive_days") -> DataFrame:
    rank, label = classify_fixed_band(days)
    return df.withColumn("band_rank", rank).withColumn("window_label", label)


def _ntz(day: dt.date) -> Column:
    """Local midnight of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def activity_prefilter(min_days: int, max_days: int | None, as_of: dt.date | str,
                       login: str = "last_login", seen: str = "last_seen") -> Column:
    """A predicate on the raw timestamp columns implied by ``min_days <= inactive <= max_days``.

    ``datediff(coalesce(...))`` cannot be pushed to the Parquet reader, but simple range and
    null tests on the raw columns can. Applied next to the exact band test, it lets the scan
    skip row groups without changing the result. For ``timestamp_ntz`` columns only."""
    if min_days < 0:
        return F.lit(True)
    d = as_date(as_of)
    latest = _ntz(d - dt.timedelta(days=min_days - 1))
    earliest = None if max_days is None else _ntz(d - dt.timedelta(days=max_days))

    def in_range(c: str) -> Column:
        cond = F.col(c) < latest
        if earliest is not None:
            cond = cond & (F.col(c) >= earliest)
        return cond

    return in_range(login) | (F.col(login).isNull() & in_range(seen))


def prepare_candidates(
    accounts: DataFrame,
    as_of: dt.date | str,
    aliases: DataFrame | None = None,
    sources: Sequence[str] = DEFAULT_SOURCES,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Accounts with ``source_key`` (trimmed, alias-mapped when ``aliases`` is given),
    ``source_rank``, ``phone_digits``, ``phone_key``, ``inactive_days``, ``band_rank`` and
    ``window_label`` from the fixed bands. Only :data:`CANDIDATE_PAYLOAD` columns are kept
    from the accounts, so the scan reads no more than the lists need."""
    types = dict((f.name, f.dataType) for f in accounts.schema.fields)
    df = with_inactive_days(accounts, as_of, zone)
    df = df.select(*[c for c in CANDIDATE_PAYLOAD if c in df.columns], "inactive_days")
    df = df.withColumn("phone", phone_text("phone", types.get("phone")))
    df = canonical_source(df, aliases)
    df = df.withColumn("source_rank", source_rank("source_key", sources))
    df = df.withColumn("phone_digits", phone_digits("phone")).withColumn("phone_key", phone_key("phone"))
    return with_fixed_band(df)


def is_tier_a(col: Column | str) -> Column:
    """Tier A when the label, trimmed and upper-cased, starts with ``A-``; null is not."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(ustrip(c)).startswith("A-"), F.lit(False))
