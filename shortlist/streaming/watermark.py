"""Event-time windows in Spark's state store, with a side output for late events.

A watermark lets Spark emit a window once and evict its state, but late rows for that window are
then silently dropped. To capture them, a query emits each event twice alongside its results: before
and after the watermark filter. Events seen only before the filter were dropped, and are passed to
the job separately.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.functions.clock import micros, shift_timestamp
from shortlist.session import materialize
from shortlist.streaming import runner

# Watermark delay: how far event time must advance past the end of a window before it closes.
GRACE_PERIOD = timedelta(minutes=1)


def add_tumbling_window(
    events_df: DataFrame, duration: timedelta, grace_period: timedelta
) -> DataFrame:
    """Add a tumbling ``window`` column based on ``ts``. An event is late once its window closes."""
    watermarked_df = events_df.withWatermark("ts", _format_interval(grace_period))
    windowed_df = watermarked_df.withColumn(
        "window", F.window("ts", _format_interval(duration))
    )
    # Recomputing ts drops its watermark metadata, leaving window as the only event-time column.
    return windowed_df.withColumn("ts", shift_timestamp("ts", timedelta()))


def sliding_window(duration: timedelta, every: timedelta) -> Column:
    """Return the sliding windows that contain ``window`` and end at multiples of ``every``."""
    return F.window(
        "window",
        _format_interval(duration),
        _format_interval(every),
        _format_interval(-duration % every),
    )


def start(
    results_df: DataFrame,
    input_df: DataFrame,
    windowed_df: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame], None],
    output: str,
    every: timedelta | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch's distinct finalized results and dropped events.

    ``input_df`` is a narrow projection of all events. ``windowed_df`` must have gone through the
    same :func:`add_tumbling_window` call as the input of ``results_df``. Redelivered events are also
    reported as dropped.
    """
    accepted_df = windowed_df.dropDuplicates().select(*input_df.columns)
    stream_df = results_df.select(F.struct("*").alias("result"))
    for events_df, passed in ((input_df, False), (accepted_df, True)):
        tagged_df = events_df.select(
            F.struct("*").alias("event"), F.lit(passed).alias("passed")
        )
        stream_df = stream_df.unionByName(tagged_df, allowMissingColumns=True)

    def split_batch(batch_df: DataFrame) -> None:
        deduped_df = batch_df.groupBy("result", "event").agg(
            F.bool_or("passed").alias("passed")
        )
        output_df = materialize(deduped_df.filter("passed IS NOT TRUE"))
        finalized_df = output_df.filter("result IS NOT NULL")
        dropped_df = output_df.filter("event IS NOT NULL")
        process_batch(finalized_df.select("result.*"), dropped_df.select("event.*"))

    return runner.start_stateful_query(
        stream_df, split_batch, output, every, partitions=partitions
    )


def _format_interval(duration: timedelta) -> str:
    return f"{micros(duration)} microseconds"
