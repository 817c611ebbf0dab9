"""Maintain per-minute service metrics, lifetime totals and gauges from the telemetry stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shortlist.functions.histogram import BUCKET_BOUNDS
from shortlist.operators import telemetry
from shortlist.session import configured
from shortlist.sources.table import Table
from shortlist.streaming import runner
from shortlist.streaming.ledger import EventLedger

# Partial aggregation leaves one row per gauge per task before the shuffle, so a few partitions
# suffice. Each partition also writes checkpoint files in every batch.
_STATE_PARTITIONS = "8"
# Number of appends of updated totals before the table is compacted.
_APPENDS_PER_MERGE = 16


class ServiceMetricsMonitor:
    """Maintains per-minute endpoint metrics in ``minutes``.

    Events are deduplicated, and late events are counted in their event-time minute.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self._events = Table(spark, f"{output}/events", "minute_start", hourly=True)
        self.minutes = Table(spark, f"{output}/minutes", "minute_start", hourly=True)

    def start(
        self, events_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of telemetry events."""
        return runner.start(events_df, self._process, self.output, every)

    def _process(self, batch_df: DataFrame) -> None:
        ledger = EventLedger(
            self._events, ["event_id"], self.minutes, telemetry.minute_metrics
        )
        ledger.post(
            telemetry.extract_request_events(batch_df),
            lambda df, _: telemetry.aggregate_by_minute(df),
        )


class TotalsMonitor:
    """Maintains each instance's counter totals and cumulative histograms, which never reset.

    Spark deduplicates events and updates the totals in its state store, and each batch writes only
    the series that changed. Duplicates can arrive at any time, so the on-disk state holds a key for
    every event seen, in addition to one row per series.
    """

    def __init__(
        self, spark: SparkSession, output: str, bounds: Sequence[float] = BUCKET_BOUNDS
    ) -> None:
        self.output = output
        self.bounds = sorted(set(map(float, bounds)))
        self._updates = Table(spark, f"{output}/updates")
        if self._updates.manifest().marks.get("bounds", self.bounds) != self.bounds:
            raise ValueError(f"The histograms at {output} were begun with other bounds")

    def start(
        self,
        events_df: DataFrame,
        every: timedelta | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of telemetry events."""
        totals_df = telemetry.compute_lifetime_totals(events_df, self.bounds)
        return runner.start_stateful_query(
            totals_df, self._store, self.output, every, "update", partitions
        )

    def totals(self) -> DataFrame:
        """Return the totals as of the last batch, with one row per counter and histogram bucket."""
        return telemetry.to_exposition_rows(
            _get_latest_totals(self._updates.read()), self.bounds
        )

    def _store(self, updates_df: DataFrame) -> None:
        if len(self._updates.manifest().folders) < _APPENDS_PER_MERGE:
            self._updates.append(updates_df, bounds=self.bounds)
        else:
            self._updates.replace(
                _get_latest_totals(updates_df.unionByName(self._updates.read()))
            )


class GaugeMonitor:
    """Maintains the latest value of each instance's gauges in ``gauges``.

    The streaming state holds one row per gauge, so it needs no watermark or state eviction.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.output = output
        self.gauges = Table(spark, f"{output}/gauges")

    def start(
        self, events_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of telemetry events."""
        latest_df = telemetry.get_latest_gauges(events_df)
        with configured(
            events_df.sparkSession, {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
        ):
            return runner.start(
                latest_df, self.gauges.replace, self.output, every, mode="complete"
            )


def _get_latest_totals(updates_df: DataFrame) -> DataFrame:
    """Return the latest totals for each series.

    Totals only increase, so the latest row has the highest event count, even after a batch retry.
    """
    value_columns = updates_df.drop(*telemetry.EXPOSED_SERIES_KEY).columns
    by_series = updates_df.groupBy(*telemetry.EXPOSED_SERIES_KEY)
    return by_series.agg(
        *[F.max_by(name, "events").alias(name) for name in value_columns]
    )
