"""Epoch-aligned time buckets.

All arithmetic uses epoch microseconds, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Shift ``instant`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(offset))


def bucket_start(instant: Column | str, length: timedelta) -> Column:
    """Round ``instant`` down to a multiple of ``length``."""
    return F.timestamp_micros(_floor_epoch_micros(instant, length))


def next_tick(instant: Column | str, interval: timedelta) -> Column:
    """Return the reporting tick: the first multiple of ``interval`` strictly after ``instant``."""
    return F.timestamp_micros(_floor_epoch_micros(instant, interval) + micros(interval))


def tick_sequence(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive, ``interval`` apart."""
    tick_micros = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(micros(interval))
    )
    return F.transform(tick_micros, lambda x: F.timestamp_micros(x))


def ticks_covering(
    instant: Column | str, window: timedelta, interval: timedelta
) -> Column:
    """Return the ticks whose trailing window, ``[tick - window, tick)``, contains ``instant``."""
    return tick_sequence(
        next_tick(instant, interval), shift_timestamp(instant, window), interval
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(
        (_floor_epoch_micros(instant, DAY) / micros(DAY)).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Format the UTC date and hour of ``instant`` as a string, such as 2025-03-11T07."""
    hour = F.pmod(F.unix_micros(instant), F.lit(micros(DAY))) / micros(HOUR)
    return F.concat_ws("T", utc_day(instant), F.lpad(hour.cast("int"), 2, "0"))


def event_sort_key(time_column: str, id_column: str) -> Column:
    """Encode ``(time, id)`` as a single decimal with the same sort order.

    Spark can use a hash aggregate for a decimal, whereas min or max over a struct forces a sort
    of all input rows. The id occupies the last 20 digits, enough for any 64-bit value.
    """
    return F.expr(
        f"CAST(unix_micros({time_column}) AS DECIMAL(18, 0)) * {10**20} + {id_column}"
    )


def _floor_epoch_micros(instant: Column | str, length: timedelta) -> Column:
    epoch_micros = F.unix_micros(instant)
    return epoch_micros - F.pmod(epoch_micros, F.lit(micros(length)))
