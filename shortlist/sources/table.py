"""Versioned Parquet output tables with atomic commits.

Each write adds a version directory containing the new data files and a manifest that lists every
directory in the resulting snapshot::

    drift/v00000001/utc_day=2025-03-10/part-....parquet
    drift/v00000002/utc_day=2025-03-11/part-....parquet
    drift/v00000002/_manifest.json

Committed files are never modified or deleted. A table supports one writer at a time; if two
writers race, the second commit fails.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortlist.functions.clock import DAY, HOUR, utc_day, utc_hour
from shortlist.period import ALL_TIME, Period, Periods, TimeRanges, parse_instant
from shortlist.session import fits_one_split
from shortlist.sources.files import Folder, VersionedFolder

_MANIFEST_FILE = "_manifest.json"
_DAY, _HOUR = "utc_day", "utc_hour"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. ``marks`` holds writer progress, committed with the data."""

    version: int = 0
    schema: dict | None = None
    time_column: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)
    hourly: bool = False


class Table:
    """A versioned table at ``path``, partitioned by UTC day if it has a ``time_column``.

    Set ``hourly`` to partition by hour instead when a stream frequently rewrites the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        hourly: bool = False,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._versions = VersionedFolder(self._folder)
        self._manifest = Manifest()
        self.path = self._folder.path
        self.time_column = self.manifest().time_column or time_column
        self.hourly = self._manifest.hourly if self._manifest.version else hourly

    def manifest(self) -> Manifest:
        """Return the current manifest, whose version is 0 if nothing has been committed."""
        latest_version = self._versions.last_number()
        if latest_version != self._manifest.version:
            self._manifest = Manifest(
                **(self._folder / VersionedFolder.name(latest_version)).read_json(
                    _MANIFEST_FILE
                )
            )
        return self._manifest

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.manifest().version > 0

    def periods(self) -> Counter[Period]:
        """Count the partition directories for each day or hour that has data."""
        return Counter(map(_partition_period, self.manifest().folders))

    def read(self, period: TimeRanges = ALL_TIME) -> DataFrame:
        """Read the rows in ``period``, scanning only the overlapping partitions."""
        manifest = self.manifest()
        if period == ALL_TIME:
            return self._scan(manifest, manifest.folders)
        df = self._scan(manifest, _prune_partitions(manifest, period))
        return df.filter(period.holds(self.time_column))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows at or near the timestamps in ``rows``, skipping long gaps."""
        return self.read(self._times_of(rows))

    def read_written_after(self, version: int) -> DataFrame:
        """Read the rows in files committed after ``version``."""
        manifest = self.manifest()
        min_version_name = VersionedFolder.name(version + 1)
        return self._scan(
            manifest, [name for name in manifest.folders if name >= min_version_name]
        )

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the table yet.

        A redelivered row keeps its timestamp, so only the matching time ranges are scanned.
        """
        if not self.manifest().folders:
            return rows
        return rows.join(self.read_around(rows).select(*keys), list(keys), "left_anti")

    def append(self, rows: DataFrame, **marks) -> None:
        """Append rows to the table."""
        self._publish(self.manifest(), rows, (), marks)

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not in the table yet, making the write idempotent."""
        self._publish(self.manifest(), self.unseen(rows, keys), (), {})

    def replace(self, rows: DataFrame, **marks) -> None:
        """Overwrite the entire table with ``rows``."""
        manifest = self.manifest()
        self._publish(manifest, rows, manifest.folders, marks)

    def replace_period(self, rows: DataFrame, period: TimeRanges, **marks) -> None:
        """Overwrite the data in ``period`` with ``rows``, ignoring input rows outside it."""
        manifest = self.manifest()
        in_period = period.holds(self.time_column)
        rows = rows.filter(in_period)
        if folders := _prune_partitions(manifest, period):
            rows = rows.unionByName(self._scan(manifest, folders).filter(~in_period))
        self._publish(manifest, rows, folders, marks)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], **marks
    ) -> None:
        """Rewrite affected partitions by applying ``merge_fn`` to their existing and new rows."""
        manifest = self.manifest()
        folders = _prune_partitions(manifest, self._times_of(rows))
        if folders:
            rows = rows.unionByName(self._scan(manifest, folders).select(*rows.columns))
        self._publish(manifest, merge_fn(rows), folders, marks)

    def compact(self, period: TimeRanges = ALL_TIME) -> None:
        """Compact a period's partitions into fewer, larger files, e.g. after many small appends."""
        manifest = self.manifest()
        folders = _prune_partitions(manifest, period)
        df = self._scan(manifest, folders)
        if self.time_column:
            partition_column, partition_expr = self._partition()
            df = (
                df.withColumn(partition_column, partition_expr)
                .hint("rebalance", partition_column)
                .drop(partition_column)
            )
        else:
            df = df.hint("rebalance")
        self._publish(manifest, df, folders, {})

    def unused_versions(self) -> list[str]:
        """List the paths of unreferenced versions, which a retention job can delete."""
        manifest = self.manifest()
        referenced_versions = {name.partition("/")[0] for name in manifest.folders}
        current_version = VersionedFolder.name(manifest.version)
        older_versions = (
            name for name in self._folder.names("v*") if name < current_version
        )
        return [
            f"{self.path}/{name}"
            for name in older_versions
            if name not in referenced_versions
        ]

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(manifest.schema))
        return reader.parquet(*[f"{self.path}/{name}" for name in folders])

    def _times_of(self, rows: DataFrame) -> TimeRanges:
        if not self.manifest().folders or not self.time_column:
            return ALL_TIME
        return Periods.around(rows, self.time_column)

    def _partition(self) -> tuple[str, Column]:
        partition_column, partition_fn = (
            (_HOUR, utc_hour) if self.hourly else (_DAY, utc_day)
        )
        return partition_column, partition_fn(self.time_column)

    def _publish(
        self,
        base_manifest: Manifest,
        rows: DataFrame,
        replaced_folders: Collection[str],
        marks: dict,
    ) -> None:
        version_name = VersionedFolder.name(base_manifest.version + 1)
        with self._folder.publishing(version_name) as staging_dir:
            if self.time_column:
                partition_column, partition_expr = self._partition()
                output_df = rows.withColumn(partition_column, partition_expr)
                if self.hourly and fits_one_split(rows):
                    # Creating many small files dominates the write, so spread it across all cores.
                    output_df = output_df.repartition(
                        self.spark.sparkContext.defaultParallelism, partition_column
                    )
                output_df.write.partitionBy(partition_column).parquet(staging_dir.path)
                added_folders = [
                    f"{version_name}/{name}"
                    for name in staging_dir.names(f"{partition_column}=*")
                ]
            else:
                rows.write.parquet(staging_dir.path)
                added_folders = [version_name]
            manifest = Manifest(
                version=base_manifest.version + 1,
                schema=rows.schema.jsonValue(),
                time_column=self.time_column,
                folders=sorted(set(base_manifest.folders).difference(replaced_folders))
                + added_folders,
                marks=base_manifest.marks | marks,
                hourly=self.hourly,
            )
            staging_dir.write_json(_MANIFEST_FILE, asdict(manifest))


def _partition_period(folder: str) -> Period:
    key, _, value = folder.rpartition("/")[2].partition("=")
    start = parse_instant(value)
    return Period(start, start).widened(after=HOUR if key == _HOUR else DAY)


def _prune_partitions(manifest: Manifest, period: TimeRanges) -> list[str]:
    if period == ALL_TIME:
        return manifest.folders
    return [
        name for name in manifest.folders if period.overlaps(_partition_period(name))
    ]
