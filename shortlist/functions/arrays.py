"""Helpers for array expressions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call. ``lit`` makes several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in element order, so the result is deterministic."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), func)[0]


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array, doubling the stride on each pass."""

    def scan_step(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(
        array_literal((2**power for power in range(31)), "int"), values, scan_step
    )
