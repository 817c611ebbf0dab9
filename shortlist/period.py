"""Half-open time intervals and unions of intervals."""

import bisect
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.clock import HOUR, bucket_start

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_EARLIEST = datetime.min.replace(tzinfo=UTC)
_LATEST = datetime.max.replace(tzinfo=UTC)


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp. Naive values are UTC, regardless of the system time zone."""
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def round_down(instant: datetime, interval: timedelta) -> datetime:
    """Round ``instant`` down to a multiple of ``interval`` since the epoch."""
    return instant - (instant - EPOCH) % interval


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo is None for bound in (self.start, self.end)):
            raise ValueError("The bounds of a period need a time zone")

    @classmethod
    def through(cls, min_micros: int | None, max_micros: int | None) -> "Period":
        """Build a period from inclusive epoch-microsecond bounds; empty if they are ``None``."""
        if min_micros is None:
            return cls(EPOCH, EPOCH)
        return cls(
            EPOCH + min_micros * MICROSECOND, EPOCH + (max_micros + 1) * MICROSECOND
        )

    @classmethod
    def spanning(cls, rows: DataFrame, column: str) -> "Period":
        """Return the shortest period that contains every timestamp in ``column``."""
        micros = F.unix_micros(column)
        return cls.through(*rows.agg(F.min(micros), F.max(micros)).first())

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Period":
        """Return this period extended on each side. A bound that would overflow becomes ``None``."""
        start, end = _bounds(self)
        return Period(
            start - before if start - _EARLIEST > before else None,
            end + after if _LATEST - end > after else None,
        )

    def holds(self, column: str) -> Column:
        """Return a range predicate on a timestamp column that Spark can push down to the scan."""
        predicate = F.lit(True)
        if self.start:
            predicate &= F.col(column) >= self.start
        if self.end:
            predicate &= F.col(column) < self.end
        return predicate

    def overlaps(self, other: "Period") -> bool:
        """Return whether the two periods overlap."""
        (start, end), (other_start, other_end) = _bounds(self), _bounds(other)
        return max(start, other_start) < min(end, other_end)


ALL_TIME = Period()


class Periods:
    """A union of periods, so that a few outlier timestamps do not force a scan of the full range.

    Periods separated by a gap of at most ``bridged`` are merged.
    """

    def __init__(
        self, parts: Iterable[Period], bridged: timedelta = timedelta()
    ) -> None:
        self.parts: list[Period] = []
        for part in sorted(filter(ALL_TIME.overlaps, parts), key=_bounds):
            if (
                not self.parts
                or _bounds(part)[0] - _bounds(self.parts[-1])[1] > bridged
            ):
                self.parts.append(part)
            elif _bounds(part)[1] > _bounds(self.parts[-1])[1]:
                self.parts[-1] = Period(self.parts[-1].start, part.end)

    @classmethod
    def around(
        cls, rows: DataFrame, column: str, bridged: timedelta = HOUR / 2
    ) -> "Periods":
        """Return periods that cover every row, split at gaps longer than ``bridged``."""
        micros = F.unix_micros(column)
        buckets = rows.groupBy(bucket_start(column, bridged).cast("long"))
        bucket_bounds = buckets.agg(F.min(micros), F.max(micros)).collect()
        return cls(
            (Period.through(first, last) for _, first, last in bucket_bounds), bridged
        )

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Periods":
        """Return these periods, each extended by ``before`` and ``after``."""
        return Periods(part.widened(before, after) for part in self.parts)

    def within(self, period: Period) -> "Periods":
        """Return the intersection with ``period``."""
        return Periods(
            Period(
                max(filter(None, (part.start, period.start)), default=None),
                min(filter(None, (part.end, period.end)), default=None),
            )
            for part in self.parts
        )

    def holds(self, column: str) -> Column:
        """Return a pushdown predicate, built as a balanced OR tree to limit expression depth."""
        predicates = [part.holds(column) for part in self.parts] or [F.lit(False)]
        while len(predicates) > 1:
            predicates.append(predicates.pop(0) | predicates.pop(0))
        return predicates[0]

    def overlaps(self, other: Period) -> bool:
        """Return whether any of these periods overlaps ``other``."""
        index = bisect.bisect_right(
            self.parts, _bounds(other)[0], key=lambda p: _bounds(p)[1]
        )
        return any(part.overlaps(other) for part in self.parts[index : index + 1])


TimeRanges = Period | Periods


def _bounds(period: Period) -> tuple[datetime, datetime]:
    return period.start or _EARLIEST, period.end or _LATEST
