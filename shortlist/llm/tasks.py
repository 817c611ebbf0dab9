"""Helpers for running Python text UDFs in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.columns import sanitize_text

# Intermediate arrays can be tens of times larger than the input text.
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one slice, unless the session already configures a limit.

    With Spark's 64 MB default, each task holds several copies of a batch off-heap. Tasks read the
    setting at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES * 7 // 8)


class WorkerSingleton[Source, Built]:
    """An object that is lazily built once per Python worker and reused across tasks.

    ``source`` is broadcast, so it must be plain data whose size does not depend on the corpus.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[[Source], Built], source: Source
    ):
        self._build = build
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` over strings or numeric lists, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: str, return_type: str
) -> Column:
    """Apply a vectorized function to a text column. It never receives nulls or an empty batch."""

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    return apply_in_slices(sanitize_text(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def unflatten_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``bounds``; the inverse of ``flatten_bytes``."""
    offsets = pa.array(bounds).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def as_list(strings: pa.Array) -> list:
    """Convert a string array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()
