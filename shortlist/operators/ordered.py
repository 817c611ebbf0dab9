"""Running aggregates, ranks and sequential IDs that stay parallel on skewed groups.

A plain window sorts each group in a single task. This module samples the data to find oversized
groups and the boundaries at which to range-partition them into slices. Each slice is windowed
independently and then merged with the aggregate of the preceding slices. Sampling only affects load
balancing: the result is exact for any boundaries.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shortlist.functions.arrays import array_literal, evaluate_once
from shortlist.operators import skew
from shortlist.operators.joins import broadcast_if_small
from shortlist.session import fits_one_split, materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a column over all rows up to and including the current one.

    ``aggregate`` must also accept its own partial results, and ``merge`` must combine two of them.
    """

    column: Column | str
    aggregate: Callable[[Column | str], Column] = F.sum
    merge: Callable[[Column, Column], Column] = operator.add


def running_max(column: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(column, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, in ascending ``order_by`` order.

    Rows that tie on ``order_by`` are processed in arbitrary order and cannot be split across
    slices. If ``group_by`` is empty, the whole table is one group.
    """
    sort_keys = [F.col(key) if isinstance(key, str) else key for key in order_by]
    if group_by and fits_one_split(rows):
        return _with_window_aggregates(rows, group_by, sort_keys, aggregates)

    rows = materialize(
        rows.withColumn("_group", F.xxhash64(*group_by) if group_by else F.lit(0))
    )
    group_by = group_by or ["_group"]
    range_key = F.struct(
        "_group", *[key.alias(f"key{index}") for index, key in enumerate(sort_keys)]
    )
    boundaries = _sample_slice_boundaries(rows, range_key)
    if not boundaries:
        return _with_window_aggregates(rows, group_by, sort_keys, aggregates).drop(
            "_group"
        )

    is_sliced = F.col("_group").isin(*{boundary.group for boundary in boundaries})
    slices = rows.withColumn(
        "_slice", F.when(is_sliced, _slice_number(rows, range_key, boundaries))
    )
    prefix_aggregates = broadcast_if_small(
        _compute_slice_prefix_aggregates(
            slices.filter(is_sliced), group_by, aggregates
        ),
        2 * len(boundaries),
    )
    merged_columns = {}
    for name, spec in aggregates.items():
        prefix_value = F.col("_carried")[name]
        slice_value = F.col(name)
        merged_columns[name] = F.coalesce(
            spec.merge(prefix_value, slice_value), prefix_value, slice_value
        )
    return (
        _with_window_aggregates(slices, [*group_by, "_slice"], sort_keys, aggregates)
        .join(
            prefix_aggregates, F.struct(*group_by, "_slice") == F.col("_into"), "left"
        )
        .withColumns(merged_columns)
        .drop("_group", "_slice", "_into", "_carried")
    )


def with_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in ascending ``order_by`` order."""
    return with_running_aggregates(
        rows, group_by, order_by, **{name: RunningAggregate(F.lit(1))}
    )


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Up to the window group limit threshold, Spark limits every group to ``n`` rows in each task
    before the shuffle, so a plain window is safe. Above it, oversized groups are sliced.
    """
    group_limit_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(group_limit_threshold):
        window = Window.partitionBy(*group_by).orderBy(*order_by)
        ranked = rows.withColumn("rank", F.row_number().over(window))
    else:
        ranked = with_rank(rows, group_by, order_by)
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_sequential_ids(
    rows: DataFrame, name: str, first_id: int
) -> tuple[DataFrame, int]:
    """Add consecutive IDs in the current row order, without a shuffle. Also return the next ID."""
    with_monotonic_ids = materialize(
        rows.withColumn(name, F.monotonically_increasing_id())
    )
    sequential_id, next_id = to_sequential_ids(with_monotonic_ids, name, first_id)
    return with_monotonic_ids.withColumn(name, sequential_id), next_id


def to_sequential_ids(
    rows: DataFrame, id_column: str, first_id: int = 0
) -> tuple[Column, int]:
    """Convert a materialized ``monotonically_increasing_id`` column to consecutive IDs.

    Also return the next ID.
    """
    partition_id = F.shiftright(id_column, _ROW_NUMBER_BITS).cast("int")
    id_ranges = (
        rows.groupBy(partition_id).agg(F.min(id_column), F.max(id_column)).collect()
    )
    offsets = [0] * (max((index for index, _, _ in id_ranges), default=0) + 1)
    for index, min_id, max_id in sorted(id_ranges):
        offsets[index] = first_id - min_id
        first_id += max_id - min_id + 1
    return (
        F.col(id_column) + F.get(array_literal(offsets, "bigint"), partition_id),
        first_id,
    )


def _with_window_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    sort_keys: Sequence[Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {
            name: spec.aggregate(spec.column).over(window)
            for name, spec in aggregates.items()
        }
    )


def _sample_slice_boundaries(rows: DataFrame, range_key: Column) -> list[Row]:
    """Sample the range keys at which to split oversized groups, sorted and serialized as JSON."""
    sample_columns = F.col("_group").alias("group"), F.to_json(range_key).alias("json")
    sample = skew.collect_sorted_sample(rows, range_key, *sample_columns)
    step = skew.SAMPLED_ROWS_PER_SLICE
    by_group = itertools.groupby(sample, key=operator.attrgetter("group"))
    return [
        boundary
        for _, group_rows in by_group
        for boundary in itertools.islice(group_rows, step, None, step)
    ]


def _slice_number(
    rows: DataFrame, range_key: Column, boundaries: Sequence[Row]
) -> Column:
    """Count the boundaries at or before each row's range key, using binary search."""
    key_type = rows.select(range_key).schema[0].dataType
    boundary_keys = F.from_json(
        F.lit(f"[{','.join(boundary.json for boundary in boundaries)}]"),
        ArrayType(key_type),
    )
    strides = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def binary_search(search_key: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.try_element_at(boundary_keys, index + stride) <= search_key
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(array_literal(strides, "int"), F.lit(0), advance)

    return evaluate_once(range_key, binary_search)


def _compute_slice_prefix_aggregates(
    slices: DataFrame, group_by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, compute the aggregates over the preceding slices of its group."""
    slice_aggregates = slices.groupBy(*group_by, "_slice").agg(
        *[spec.aggregate(spec.column).alias(name) for name, spec in aggregates.items()]
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    prefix_columns = [
        F.lag(spec.aggregate(name).over(window)).over(window).alias(name)
        for name, spec in aggregates.items()
    ]
    return slice_aggregates.select(
        F.struct(*group_by, "_slice").alias("_into"),
        F.struct(*prefix_columns).alias("_carried"),
    )
