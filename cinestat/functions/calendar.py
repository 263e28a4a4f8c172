"""Calendar parts of epoch seconds in UTC, independent of the session zone.

The parts are computed from whole days since the epoch and the seconds into
the day, so the result never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ts) -> Column:
    """Whole days since 1970-01-01 (floor, so negative times work)."""
    return F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_weekday(ts) -> Column:
    """Sunday = 1 ... Saturday = 7; day 0 (1970-01-01) was a Thursday."""
    return (F.pmod(epoch_day(ts) + 4, F.lit(7)) + 1).cast("int")


def calendar_parts(ts) -> dict[str, Column]:
    """rate_year, rate_month, rate_day, rate_wday and rate_hour of ``ts``."""
    d = utc_date(ts)
    return {
        "rate_year": F.year(d),
        "rate_month": F.month(d),
        "rate_day": F.dayofmonth(d),
        "rate_wday": utc_weekday(ts),
        "rate_hour": utc_hour(ts),
    }
