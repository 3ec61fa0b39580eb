"""Calendar helpers: inactive days, day keys and month titles, all from an explicit ``as_of``."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

# Local zone of the telesales team.
DEFAULT_ZONE = "Asia/Bangkok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def local_date(c: Column | str, dtype: DataType | None = None, zone: str = DEFAULT_ZONE) -> Column:
    """Local calendar date of a timestamp.

    ``timestamp_ntz`` values already are local wall-clock times. Zoned instants are first
    converted to the wall clock of ``zone``; the result does not depend on the session zone.
    """
    if isinstance(dtype, TimestampType):
        return F.to_date(F.convert_timezone(None, F.lit(zone), _col(c)))
    return F.to_date(_col(c))


def inactive_days(login: Column, seen: Column, as_of: dt.date | str) -> Column:
    """Days from the activity date to ``as_of``: ``last_login``'s date, else ``last_seen``'s,
    else ``-1``. Future dates give negative numbers; the time of day does not matter."""
    day = F.coalesce(login, seen)
    return F.coalesce(F.datediff(F.lit(as_date(as_of)), day), F.lit(-1)).cast("int")


def local_day_bounds(as_of: dt.date | str, zone: str = DEFAULT_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """Half-open instant range ``[as_of 00:00, next day 00:00)`` in ``zone``, as aware datetimes.

    Used as literals so the comparison is pushed down to the Parquet scan."""
    d = as_date(as_of)
    tz = ZoneInfo(zone)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=tz)
    nxt = d + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=tz)
    return start, end


def month_start(as_of: dt.date | str) -> dt.date:
    d = as_date(as_of)
    return d.replace(day=1)


def day_key(c: Column | str) -> Column:
    """A date as the ``DD-MM-YYYY`` key of a daily tab."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def parse_day_key(c: Column | str) -> Column:
    """Inverse of :func:`day_key`; null for text that is not a day key."""
    return F.try_to_date(_col(c), "dd-MM-yyyy")


def month_title(prefix: str, list_name: Column | str, d: Column | str) -> Column:
    """Title of a list's monthly container: ``{prefix}-{list} - MM-YYYY``."""
    return F.concat(F.lit(prefix), F.lit("-"), _col(list_name), F.lit(" - "), F.date_format(_col(d), "MM-yyyy"))
