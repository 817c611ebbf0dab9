"""Fill gaps in sparse time series."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.clock import shift_timestamp, tick_sequence
from shortlist.period import ALL_TIME, MICROSECOND, Period, round_down
from shortlist.session import materialize

_TICKS_PER_BLOCK = 4096


def explode_ticks(
    rows: DataFrame, start_col: str, end_col: str, interval: timedelta
) -> DataFrame:
    """Explode each row into one per ``tick`` in its range, in blocks to support very long ranges."""
    block_starts = tick_sequence(start_col, end_col, interval * _TICKS_PER_BLOCK)
    block_end = F.least(
        end_col, shift_timestamp("tick", interval * (_TICKS_PER_BLOCK - 1))
    )
    by_block = rows.withColumn("tick", F.explode(block_starts))
    return by_block.withColumn(
        "tick", F.explode(tick_sequence("tick", block_end, interval))
    )


def fill_missing_ticks(
    rows: DataFrame, interval: timedelta, period: Period = ALL_TIME
) -> DataFrame:
    """Add a row of nulls for each ``tick`` missing between the first and the last.

    The series is also extended to the start and end of ``period``, if set.
    """
    rows = materialize(rows)
    first_tick = F.min("tick")
    last_tick = F.max("tick")
    if period.start:
        first_tick = F.least(
            first_tick,
            F.lit(round_down(period.start - MICROSECOND, interval) + interval),
        )
    if period.end:
        last_tick = F.greatest(
            last_tick, F.lit(round_down(period.end - MICROSECOND, interval))
        )
    tick_range = rows.agg(first_tick.alias("first"), last_tick.alias("last")).filter(
        "first <= last"
    )
    return (
        explode_ticks(tick_range, "first", "last", interval)
        .select("tick")
        .join(rows, "tick", "left")
    )
