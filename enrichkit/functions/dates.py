"""Strict parsing of dates and time bounds typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_BOUND_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: Column | str) -> Column:
    """'YYYY-MM-DD' naming a real calendar day as a DATE, else NULL."""
    c = _c(col)
    return F.when(c.rlike(_DATE_RE), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def strict_bound(col: Column | str) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a real instant, as TIMESTAMP_NTZ.

    A date-only bound means midnight at the start of that day.  Anything else,
    such as '31/01/2024', '2024-02-30' or empty text, gives NULL.
    """
    c = _c(col)
    day_ok = F.call_function("try_to_date", F.substring(c, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    return F.when(c.rlike(_BOUND_RE) & day_ok, c.try_cast("timestamp_ntz"))


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC of an instant (TIMESTAMP), independent of the session time zone."""
    days = F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def date_in_zone(col: Column | str, zone: str) -> Column:
    """Calendar date of an instant (TIMESTAMP) in time zone ``zone``, independent of the session time zone."""
    return utc_date(F.from_utc_timestamp(_c(col), zone))
