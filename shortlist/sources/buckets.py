"""An append-only bucketed table for efficient lookups by key.

Spark assigns each row to a bucket by hashing its key. Key filters then benefit from bucket pruning,
and joins on the key do not shuffle the table.

The bucket count is fixed at write time, and no single count suits both a minute and a year of data.
Each append therefore writes a *run* with a bucket count based on its size, and compacts into it any
earlier runs that are not much larger, as in an LSM tree. The number of runs grows logarithmically.
"""

import contextlib
import math
import uuid
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.session import materialize
from shortlist.sources.files import Folder, VersionedFolder

ROWS_PER_BUCKET = 200_000

_MANIFEST = "_manifest.json"
_RUN_GROWTH = 4
_MOST_BUCKETS = "spark.sql.sources.bucketing.maxBuckets"
# Above this many keys, an IN filter hits a large share of any run's buckets and prunes little.
_MOST_NAMED_KEYS = 30_000


class VersionRun(NamedTuple):
    """Metadata for the run written by one table version."""

    version: int
    rows: int
    buckets: int


class BucketedTable:
    """A table at ``path``, bucketed by the binary column ``key``. Appends are atomic."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self.spark = spark
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._versions = VersionedFolder(Folder(spark, path))
        self._listed: dict[VersionRun, DataFrame] = {}

    def marks(self) -> dict:
        """Return the metadata recorded by the latest append."""
        return self._manifest().get("marks", {})

    def runs(self) -> list[VersionRun]:
        """Return the table's active runs, largest first."""
        return [VersionRun(*run) for run in self._manifest().get("runs", [])]

    def append(self, rows: DataFrame, **marks) -> None:
        """Append rows, writing one sorted file per bucket."""
        rows, runs = materialize(rows), self.runs()
        row_count = rows.count()
        while runs and runs[-1].rows <= max(
            row_count * _RUN_GROWTH, self.rows_per_bucket
        ):
            row_count += runs[-1].rows
            rows = rows.unionByName(self._scan(runs.pop()))
        max_buckets = int(self.spark.conf.get(_MOST_BUCKETS))
        num_buckets = min(math.ceil(row_count / self.rows_per_bucket) or 1, max_buckets)
        runs.append(
            VersionRun(self._versions.last_number() + 1, row_count, num_buckets)
        )

        with self._versions.publishing() as staging_dir, self._catalog_name() as table_name:
            writer = rows.repartition(num_buckets, self.key).write.bucketBy(
                num_buckets, self.key
            )
            writer.sortBy(self.key).saveAsTable(
                table_name, "parquet", path=staging_dir.uri()
            )
            staging_dir.write_json(
                _MANIFEST, {"schema": _schema_ddl(rows), "runs": runs, "marks": marks}
            )
        self._listed = {run: scan for run, scan in self._listed.items() if run in runs}

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in the distinct ``keys``, without shuffling the table."""
        keys = keys.select(self.key)
        hex_keys = keys.limit(_MOST_NAMED_KEYS + 1).select(F.hex(self.key)).collect()
        if len(hex_keys) <= _MOST_NAMED_KEYS:
            literals = ", ".join(f"X'{key}'" for (key,) in hex_keys)
            key_filter = F.expr(f"{self.key} IN ({literals})" if hex_keys else "false")
            matched_dfs = [self._scan(run).filter(key_filter) for run in self.runs()]
        else:
            matched_dfs = [
                self._scan(run).join(
                    keys.repartition(run.buckets, self.key), self.key, "left_semi"
                )
                for run in self.runs()
            ]
        return reduce(DataFrame.unionByName, matched_dfs)

    def _scan(self, run: VersionRun) -> DataFrame:
        """Read a run as a bucketed table. Its files are immutable, so the listing is cached."""
        if run not in self._listed:
            location = (self._versions.folder / VersionedFolder.name(run.version)).uri()
            with self._catalog_name() as table_name:
                self.spark.sql(
                    f"CREATE TABLE {table_name} ({self._manifest()['schema']}) USING parquet "
                    f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {run.buckets} BUCKETS "
                    f"LOCATION {location!r}"
                )
                self._listed[run] = self.spark.table(table_name)
        return self._listed[run]

    @contextlib.contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through the catalog. The table is external, so dropping it
        keeps the files.
        """
        table_name = f"shortlist_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _manifest(self) -> dict:
        version_dir = self._versions.current()
        return version_dir.read_json(_MANIFEST) if version_dir else {}


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
