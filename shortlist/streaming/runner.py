"""Helpers for starting streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shortlist.session import configured

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    every: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing under ``output``.

    The last batch is retried after a failure, so ``process_batch`` must be idempotent. If ``every``
    is set, it is the trigger interval; otherwise the query processes all available data and stops.
    """
    if every is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{every.total_seconds()} seconds"}
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode(mode)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_stateful_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    every: timedelta | None = None,
    mode: str = "append",
    partitions: int | None = None,
) -> StreamingQuery:
    """Like :func:`start`, but with the RocksDB state store for queries whose state may be large.

    ``process_batch`` must read its batch exactly once. The number of state ``partitions`` defaults
    to one per core and cannot change after the first run. Each partition writes checkpoint files
    in every batch.
    """
    spark = stream_df.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    with configured(
        spark, _STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        return start(stream_df, process_batch, output, every, mode)


def count_state_rows(query: StreamingQuery) -> int:
    """Return the number of rows in a query's state store after its last batch."""
    progress = query.lastProgress
    return (
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        if progress
        else 0
    )
