"""Zone-independent time arithmetic on TIMESTAMP_NTZ values.

Readings carry zone-less epoch numbers: microseconds inside the row, and
milliseconds in the change envelope. Converting them with ``timestamp_micros``
and a cast to NTZ would shift every value by the session time zone, so all
conversions here add or subtract against the NTZ epoch literal instead. The
results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    """The NTZ epoch, 1970-01-01 00:00:00 without a zone."""
    return F.lit(EPOCH_TEXT).cast("timestamp_ntz")



def ntz_from_epoch_micros(micros: Column) -> Column:
    """Zone-less timestamp from epoch microseconds; NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def ntz_from_epoch_millis(millis: Column) -> Column:
    """Zone-less timestamp from epoch milliseconds; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", millis, epoch_ntz())


def epoch_seconds_exact(ts_ntz: Column) -> Column:
    """Epoch seconds of a zone-less timestamp as DECIMAL(20, 6), exactly.

    NTZ minus NTZ is a day-time interval computed without any zone; cast to
    ``INTERVAL SECOND`` and then to a decimal it gives whole and fractional
    seconds. (``timestamp_diff`` on NTZ values goes through the session zone
    and is off by an hour for wall times inside a daylight-saving gap.)
    """
    return (ts_ntz - epoch_ntz()).cast("interval second").cast("decimal(20,6)")


def epoch_micros(ts_ntz: Column) -> Column:
    """Epoch microseconds of a zone-less timestamp (exact, as BIGINT)."""
    return (epoch_seconds_exact(ts_ntz) * F.lit(1_000_000)).cast("long")


def ntz_from_instant_utc(ts: Column) -> Column:
    """Wall-clock UTC reading of an instant (TIMESTAMP), as TIMESTAMP_NTZ.

    Independent of the session zone: goes through the instant's epoch micros.
    """
    return ntz_from_epoch_micros(F.unix_micros(ts))


def epoch_seconds_floor(ts_ntz: Column) -> Column:
    """floor(epoch seconds) of a zone-less timestamp, as BIGINT (also before 1970)."""
    return F.floor(epoch_seconds_exact(ts_ntz)).cast("long")


def lag_seconds(start_ntz: Column, end_ntz: Column) -> Column:
    """Number of second boundaries crossed going from ``start`` to ``end``.

    This is floor(end) - floor(start) in epoch seconds: 00:00:00.9 to
    00:00:31.1 gives 31 although only 30.2 s elapsed. Plain
    ``timestamp_diff('SECOND', ...)`` would give 30. NULL if either is NULL;
    negative when ``end`` is earlier.
    """
    return (epoch_seconds_floor(end_ntz) - epoch_seconds_floor(start_ntz)).cast("long")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal.

    ``F.lit(datetime)`` would go through the session time zone; the text form
    cast to TIMESTAMP_NTZ does not.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_text(moment: Column, separator: str, digits: int) -> Column:
    """A zone-less timestamp as ISO text with a fixed number of fraction digits (one to six).

    ``date_format`` would take it through the session's time zone, which
    shifts times that a clock change skips.
    """
    text = moment.cast("string")
    fraction = F.rpad(F.substring(text, 21, digits), digits, "0")
    return F.concat(F.substring(text, 1, 10), F.lit(separator), F.substring(text, 12, 8), F.lit("."), fraction)
