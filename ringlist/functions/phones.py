"""Phone numbers as matching keys.

Phones arrive typed by hand: dashed, spaced, with a country prefix, without the trunk
zero, with a trailing ``.0`` or in Thai digits. Two forms are used:

* ``phone_digits`` keeps every Unicode decimal digit in order (the Tier A list shows it);
* ``phone_key`` also drops one leading ``0``, so a number written with or without its
  trunk zero matches itself. Lists, history and the blacklist are all matched on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

# Every character that is not a Unicode decimal digit (Java's \D would also drop Thai digits).
NON_DIGITS = r"[^\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_text(c: Column | str, dtype: DataType | None = None) -> Column:
    """Phone as text. Numeric columns go through ``decimal(20,0)`` so ``934322113.0``
    reads as ``934322113`` rather than ``9.34322113E8``."""
    if dtype is not None and isinstance(dtype, NumericType):
        return _col(c).cast("decimal(20,0)").cast("string")
    return _col(c)


def phone_digits(c: Column | str) -> Column:
    """The Unicode decimal digits of the phone in order; null gives ``''``."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), NON_DIGITS, "")


def drop_trunk_zero(c: Column | str) -> Column:
    """Remove exactly one leading ``0`` if present (``0012`` gives ``012``)."""
    return F.regexp_replace(_col(c), r"^0", "")


def phone_key(c: Column | str) -> Column:
    """Canonical matching key: digits only, then one leading ``0`` removed."""
    return drop_trunk_zero(phone_digits(c))
