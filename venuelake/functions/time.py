"""UTC calendar units of timestamps, independent of the session time zone.

Reports group by UTC days, hours and months.  Spark's ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``; these helpers work on
epoch seconds instead, so a session in another zone gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / (_DAY * 1_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """The start of the UTC hour containing a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR * 1_000_000)))


def utc_month(ts) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
