"""Secondary index for looking up job-applicant pairs without scanning the full history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.domain import PAIR_KEY_COLUMNS
from shortlist.functions.clock import DAY, utc_day
from shortlist.operators.feedback import filter_to_matching_pairs
from shortlist.period import ALL_TIME, EPOCH, Period, Periods
from shortlist.sources.buckets import ROWS_PER_BUCKET, BucketedTable
from shortlist.sources.table import Table


class PairIndex:
    """An index at ``path`` mapping each pair key to the days on which ``table`` has rows for it.

    The index is bucketed by pair hash, so a batch reads only the buckets containing its pairs. It
    is refreshed incrementally on each lookup, so the table's writer does not have to maintain it.
    ``is_prediction`` is a SQL predicate identifying predictions in a table that also has feedback.
    """

    def __init__(
        self,
        table: Table,
        path: str,
        is_prediction: str = "true",
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self.table = table
        self.is_prediction = is_prediction
        self.days = BucketedTable(table.spark, path, "pair", rows_per_bucket)

    def rows_affected_by(
        self, new_events: DataFrame, time_column: str, period: Period = ALL_TIME
    ) -> DataFrame:
        """Return a superset of the rows in ``period`` affected by new predictions or feedback.

        Each pair is read from its latest prior prediction onward, so even a pair that is scored
        daily scans only its most recent partitions.
        """
        return filter_to_matching_pairs(
            self.table.read(self._days_of(new_events, time_column).within(period)),
            new_events,
        )

    def _catch_up(self) -> None:
        table_version = self.table.manifest().version
        indexed_version = self.days.marks().get("indexed_through", -1)
        if indexed_version < table_version:
            entries = (
                self.table.read_written_after(indexed_version)
                .groupBy(_pair_hash(), utc_day(self.table.time_column).alias("day"))
                .agg(F.bool_or(F.expr(self.is_prediction)).alias("predicted"))
            )
            self.days.append(entries, indexed_through=table_version)

    def _days_of(self, new_events: DataFrame, time_column: str) -> Periods:
        self._catch_up()
        lookup_keys = new_events.groupBy(_pair_hash()).agg(
            F.min(utc_day(time_column)).alias("first_day")
        )
        start_day_sql = "coalesce(max(day) FILTER (WHERE predicted AND day < first_day), min(first_day))"
        days_per_pair = (
            self.days.matching(lookup_keys)
            .join(lookup_keys, "pair")
            .groupBy("pair")
            .agg(
                F.collect_set("day").alias("days"), F.expr(start_day_sql).alias("since")
            )
        )
        days_to_scan = days_per_pair.select(
            "since", F.explode("days").alias("day")
        ).filter("day >= since")
        (epoch_days,) = days_to_scan.agg(F.collect_set(F.unix_date("day"))).first()
        return Periods(
            Period(EPOCH + day * DAY, EPOCH + day * DAY + DAY) for day in epoch_days
        )


def _pair_hash() -> Column:
    """Hash the pair key to 128 bits, since a collision could mask another pair's predictions."""
    return F.unhex(
        F.sha2(F.to_json(F.array(*PAIR_KEY_COLUMNS)), 256).substr(1, 32)
    ).alias("pair")
