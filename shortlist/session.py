"""Spark session configuration and helpers for checkpointing and parallelism."""

import contextlib
import functools
import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # For duplicate JSON keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches repeat many small plans. These settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark does not create file splits below this size, regardless of how many cores are idle.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_SMALLEST_USEFUL_TASK_BYTES = 32 * 1024


def build_session(
    app_name: str = "shortlist", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextlib.contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlsplit(configured_dir).path not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(_local_folder().name)
    return context.getCheckpointDir()


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode, kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="shortlist-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint ``rows`` and count the rows matching each condition in the same pass.

    The counts are observed in the job's final stage, where retried tasks are not double-counted.
    They are read from the query execution because using an ``Observation`` makes a Spark 4.1
    session unserializable, along with every MLlib model that has a training summary.
    """
    observation_name = f"counts-{uuid.uuid4().hex}"
    observed_df = rows.observe(observation_name, *map(F.count_if, conditions))
    checkpointed_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    # The optimizer eliminates a plan that is known to be empty, including its metrics.
    return checkpointed_df, [
        0 if metrics.isEmpty() else metrics.get().get(i) for i in range(len(conditions))
    ]


def reusable(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that will be read several times, unless it fits in one split."""
    return rows if fits_one_split(rows) else materialize(rows)


def fits_one_split(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is small enough for a single read task."""
    return _estimated_bytes(rows) <= _SMALLEST_SPLIT_BYTES


def estimate_parallelism(rows: DataFrame) -> int:
    """Estimate the number of input splits for ``rows``, capped at the default parallelism."""
    num_splits = math.ceil(_estimated_bytes(rows) / _SMALLEST_SPLIT_BYTES)
    return max(1, min(num_splits, rows.sparkSession.sparkContext.defaultParallelism))


def repartition_small_input(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across idle cores before expensive per-row work.

    A few megabytes of compressed text form a single split but take seconds to parse. An input that
    is large enough to use every core is returned unchanged, so the shuffle is always small.

    If the file-backed ``source`` of the rows is given, repartition only when that at least doubles
    the number of tasks. Spark already reads small files in separate tasks when cores are idle.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(rows)
    if not _SMALLEST_USEFUL_TASK_BYTES < size_bytes < num_cores * _SMALLEST_SPLIT_BYTES:
        return rows
    num_partitions = min(num_cores, math.ceil(size_bytes / _SMALLEST_USEFUL_TASK_BYTES))
    if source is not None and num_partitions < 2 * max(
        estimate_parallelism(source), len(source.inputFiles())
    ):
        return rows
    return rows.repartition(num_partitions)


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def create_indexed_df(
    spark: SparkSession, texts: Sequence[str], number: str, text: str
) -> DataFrame:
    """Create a DataFrame with ``texts`` in column ``text`` and a 0-based index in ``number``."""
    columns = {
        number: pa.array(range(len(texts)), pa.int32()),
        text: pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
