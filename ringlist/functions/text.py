"""Text clean-up, flags and numeric parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag words that mean "yes" in the source-mix sheet (after trim and lower-case).
MIX_TRUE_TOKENS = ("1", "true", "yes", "y")
# Flag words that mean "available" in the caller roster (after trim and lower-case).
ROSTER_TRUE_TOKENS = ("1", "true", "yes", "y", "1.0", "t")
# Flag words that clearly mean "no" in the caller roster.
ROSTER_FALSE_TOKENS = ("0", "false", "no", "n", "f")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after :func:`ustrip`."""
    return F.coalesce(ustrip(c) == F.lit(""), F.lit(True))


# A decimal number as people write it; a cast alone would also take type suffixes such as 3d.
NUMBER = r"(?i)^[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|inf|infinity|nan)$"


def to_double(c: Column | str) -> Column:
    """The trimmed text as a double; null when it is no number."""
    text = ustrip(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def is_finite_positive(c: Column) -> Column:
    """True for a non-null, finite number above zero (NaN compares above zero in Spark)."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c > F.lit(0.0))
        & (c < F.lit(float("inf")))
    )


def mix_flag(c: Column | str) -> Column:
    """Enabled flag of a source-mix row: one of ``MIX_TRUE_TOKENS``; null and all else false."""
    return F.coalesce(F.lower(ustrip(c)).isin(*MIX_TRUE_TOKENS), F.lit(False))


def roster_flag(c: Column | str) -> Column:
    """Availability flag of a roster row.

    True for one of ``ROSTER_TRUE_TOKENS`` or any text that parses as a non-zero number;
    null, empty and everything else are false.
    """
    text = F.lower(ustrip(c))
    num = to_double(c)
    numeric_true = num.isNotNull() & ~F.isnan(num) & (num != F.lit(0.0))
    return F.coalesce(text.isin(*ROSTER_TRUE_TOKENS) | numeric_true, F.lit(False))


def usable_weight(c: Column | str) -> Column:
    """Weight text as a double when it is a finite number above zero, else null."""
    w = to_double(c)
    return F.when(is_finite_positive(w), w)
