"""Detect data skew: hot keys with too many rows for one task.

A table is modelled as equal-sized *slices*, a few per shuffle partition. A key is hot if its rows
fill more than one slice. Detection uses a sample whose size scales with the cluster, not the data.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shortlist.session import fits_one_split

SAMPLED_ROWS_PER_SLICE = 40

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 4096
_SMALLEST_SLICE_ROWS = 10_000


def collect_sorted_sample(rows: DataFrame, key: Column, *columns: Column) -> list[Row]:
    """Collect ``columns`` for about ``SAMPLED_ROWS_PER_SLICE`` rows per slice, sorted by ``key``.

    A table with fewer than two slices is counted but not sampled, and yields an empty list.
    """
    row_count = rows.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        num_partitions * _SLICES_PER_PARTITION,
        row_count // _SMALLEST_SLICE_ROWS,
        _MAX_SLICES,
    )
    if num_slices < 2:
        return []
    sample_size = num_slices * SAMPLED_ROWS_PER_SLICE
    sample = rows.sample(fraction=sample_size / row_count, seed=0)
    return sample.orderBy(key).limit(2 * sample_size).select(*columns).collect()


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> dict[str, dict[int, int]]:
    """For each column, map the ``xxhash64`` of each hot key to the number of slices it fills."""
    sample = []
    if not fits_one_split(rows):
        hashes = rows.select(*[F.xxhash64(name).alias(name) for name in columns])
        sample = collect_sorted_sample(hashes, hashes[0], F.col("*"))
    return {
        name: {
            key_hash: math.ceil(sample_count / SAMPLED_ROWS_PER_SLICE)
            for key_hash, sample_count in Counter(row[name] for row in sample).items()
            if sample_count > SAMPLED_ROWS_PER_SLICE
        }
        for name in columns
    }
