"""Cumulative histograms with fixed bucket bounds, and quantile estimation from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.functions.arrays import array_literal

# Inclusive upper bounds of the latency buckets, in seconds. Larger values fall in the +Inf bucket.
BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def cumulative_counts(column: str, bounds: Sequence[float] = BUCKET_BOUNDS) -> Column:
    """Aggregate a column into an array of counts at or below each bound, then the total count."""
    bucket_counts = [
        F.expr(f"count_if({column} <= {float(bound)!r}D)") for bound in bounds
    ]
    return F.array(*bucket_counts, F.count(column))


def bucket_labels(bounds: Sequence[float] = BUCKET_BOUNDS) -> Column:
    """Return the bucket labels for :func:`cumulative_counts`."""
    return array_literal([*(str(float(bound)) for bound in bounds), "+Inf"], "string")


def histogram_quantile(
    counts_col: str, quantile: float, bounds: Sequence[float] = BUCKET_BOUNDS
) -> Column:
    """Estimate a quantile from cumulative counts by linear interpolation within its bucket.

    Returns the highest bound if the quantile is in the +Inf bucket, and null for an empty histogram.
    """
    rank = quantile * F.element_at(counts_col, -1)
    bucket_idx = F.size(F.filter(counts_col, lambda count: count < rank))
    prev_count = F.coalesce(F.get(counts_col, bucket_idx - 1), F.lit(0))
    fraction = F.try_divide(
        rank - prev_count, F.get(counts_col, bucket_idx) - prev_count
    )
    edges = array_literal([0.0, *bounds, bounds[-1]], "double")
    lower = F.get(edges, bucket_idx)
    upper = F.get(edges, bucket_idx + 1)
    return lower + (upper - lower) * fraction
