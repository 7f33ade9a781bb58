"""UTC calendar expressions that do not depend on the session time zone.

The logs keep instants (``timestamp``).  Days and hours in the reports are
UTC ones, so they are computed from epoch microseconds rather than through
``to_date``/``hour``, which would follow ``spark.sql.session.timeZone``.
All of these stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_hour_start(ts: Column) -> Column:
    """Instant at the start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def utc_hour_of_day(ts: Column) -> Column:
    """Hour 0..23 of ``ts`` in UTC."""
    return F.pmod(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)
    ).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and the microseconds without
    trailing zeros when the fraction is not zero."""
    us = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")).cast("string")
    secs = F.pmod(F.floor(us / F.lit(MICROS_PER_SECOND)), F.lit(86_400))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod((secs / 60).cast("int"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    frac = F.pmod(us, F.lit(MICROS_PER_SECOND))
    frac_text = F.when(
        frac != 0, F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    ).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(), F.concat(day, F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss, frac_text)
    )


def utc_micros(text: str) -> int:
    """Epoch microseconds of a ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text read as UTC."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp()) * 1_000_000 + moment.microsecond
