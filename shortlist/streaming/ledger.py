"""Exactly-once aggregation of a stream with unbounded late and duplicate events.

A watermark would drop late events, and streaming state without one would grow indefinitely. State
is therefore stored in two time-partitioned tables, and a batch reads only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.period import EPOCH, Periods
from shortlist.session import materialize
from shortlist.sources.table import Table

# Compact a past hourly or daily partition once this many batches have appended to it.
_MOST_FOLDERS = 8


class EventLedger:
    """Stores events deduplicated by ``key`` in ``events`` and aggregates their deltas in ``totals``."""

    def __init__(
        self,
        events: Table,
        key: Sequence[str],
        totals: Table,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.events = events
        self.key = key
        self.totals = totals
        self.add_up = aggregate

    def post(
        self,
        batch_df: DataFrame,
        compute_delta: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        """Append a batch of distinct events, then merge all uncounted events into the totals.

        ``compute_delta`` receives the uncounted events and a predicate matching the stored events
        that were already counted. It returns rows with the schema of the totals. The high-water
        mark is committed atomically with the totals, so a failure at any point neither loses nor
        double-counts an event.
        """
        batch_version = self.events.manifest().version + 1
        self.events.append_unseen(
            batch_df.withColumn("arrival", F.lit(batch_version)), self.key
        )

        high_water_mark = self.totals.manifest().marks.get("counted_through", 0)
        is_counted = (
            F.col("arrival") <= high_water_mark if high_water_mark else F.lit(False)
        )
        pending_df = self.events.read_written_after(high_water_mark).filter(~is_counted)
        delta_df = materialize(compute_delta(pending_df, is_counted))
        self.totals.merge(delta_df, self.add_up, counted_through=batch_version)
        self._compact_the_past()

    def _compact_the_past(self) -> None:
        """Compact past partitions so the folder count grows with time, not with the batch count."""
        folder_counts = self.events.periods()
        past_periods = sorted(folder_counts, key=lambda period: period.start or EPOCH)[
            :-1
        ]
        if to_compact := [
            period for period in past_periods if folder_counts[period] >= _MOST_FOLDERS
        ]:
            self.events.compact(Periods(to_compact))
