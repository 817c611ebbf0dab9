"""Backfill a streaming job by replaying historical data."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shortlist.sources.files import temporary_folder

# A batch may contain only a few files. Small row groups let Spark split each file across many tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class StreamInbox:
    """A Parquet directory that is written in batches and read as a stream."""

    spark: SparkSession
    schema: StructType | str
    path: str

    def deliver(self, rows: DataFrame) -> None:
        """Append rows to the directory."""
        rows.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the directory as a stream. At least one batch must already have been written."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def replay(
    start_query: Callable[..., StreamingQuery], *dfs: DataFrame, instalments: int = 3
) -> None:
    """Replay DataFrames in batches, running a streaming query to completion after each batch.

    ``start_query`` starts the query with one input stream per DataFrame.
    """
    for inboxes in deliver_batches(*dfs, instalments=instalments):
        start_query(*[inbox.stream() for inbox in inboxes]).awaitTermination()


def deliver_batches(
    *dfs: DataFrame, instalments: int = 3
) -> Iterator[list[StreamInbox]]:
    """Write each DataFrame to its own inbox in batches, yielding the inboxes after each batch.

    Batches are ordered by each DataFrame's first column, a serial ID that reflects the original
    arrival order. The inboxes are deleted once iteration finishes.
    """
    spark = dfs[0].sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        inboxes = [
            StreamInbox(spark, df.schema, f"{temp_dir}/{i}") for i, df in enumerate(dfs)
        ]
        for batches in zip(*[_split_into_batches(df, instalments) for df in dfs]):
            for inbox, batch_df in zip(inboxes, batches):
                inbox.deliver(batch_df)
            yield inboxes


def _split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ID ranges of equal width."""
    id_col = df[0]
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).fillna(0).first()
    boundaries = [
        min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches)
    ]
    lower_filters = [F.lit(True), *(id_col > boundary for boundary in boundaries)]
    upper_filters = [*(id_col <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
