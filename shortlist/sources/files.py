"""Directory access and atomic publishing on any Hadoop-compatible file system."""

import contextlib
import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from shortlist.session import scratch_folder

_VERSION_NAME = re.compile(r"v(\d{8})")
# Readers buffer one row group at a time, and files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


class Folder:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI of this path."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        matches = self._files.globStatus((self / pattern)._hadoop_path) or []
        return sorted(match.getPath().getName() for match in matches)

    def read_json(self, name: str) -> dict:
        """Read a small JSON file from this directory."""
        with contextlib.closing(self._files.open((self / name)._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file to this directory. Fails if the file already exists."""
        with contextlib.closing(
            self._files.create((self / name)._hadoop_path, False)
        ) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    @contextlib.contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging directory and rename it to the subdirectory ``name`` on success.

        Readers never see partial output. If the block raises or another writer has already
        published ``name``, only the staging directory is deleted.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        staging_dir = self / staging_name
        target = self / name
        try:
            yield staging_dir
            if target.exists() or not self._files.rename(
                staging_dir._hadoop_path, target._hadoop_path
            ):
                raise FileExistsError(
                    f"Could not publish {target.path}; it may already exist"
                )
            # If the target was created concurrently, the rename moves the staging directory into it.
            if (target / staging_name).exists():
                staging_dir = target / staging_name
                raise FileExistsError(f"Another writer has published {target.path}")
        except BaseException:
            staging_dir._discard()
            raise

    def _discard(self) -> None:
        """Delete this directory recursively. Use only for temporary paths this module created."""
        self._files.delete(self._hadoop_path, True)


class VersionedFolder:
    """Versioned subdirectories ``v00000001``, ``v00000002``, ... where the highest is current.

    Output is replaced by publishing the next version, so a failed run leaves the previous version
    intact and concurrent readers are unaffected.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        matches = map(_VERSION_NAME.fullmatch, folder.names("v*"))
        self._last_seen = max((int(match[1]) for match in matches if match), default=0)

    @staticmethod
    def name(version: int) -> str:
        """Return the subdirectory name for a version number."""
        return f"v{version:08d}"

    def last_number(self) -> int:
        """Return the current version number, or 0 if there is none."""
        while (self.folder / self.name(self._last_seen + 1)).exists():
            self._last_seen += 1
        return self._last_seen

    def current(self) -> Folder | None:
        """Return the directory of the current version, or None if there is none."""
        version = self.last_number()
        return self.folder / self.name(version) if version else None

    def publishing(self) -> contextlib.AbstractContextManager[Folder]:
        """Open a staging directory that is published as the next version on success."""
        return self.folder.publishing(self.name(self.last_number() + 1))


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    folder = Folder(spark, scratch_folder(spark, purpose))
    try:
        yield folder.path
    finally:
        folder._discard()


@contextlib.contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage wide rows as temporary Parquet under the checkpoint directory, deleting it on exit.

    Unlike a checkpoint, Parquet supports column pruning, so a scan that needs only ids or labels
    skips the text columns.
    """
    with temporary_folder(rows.sparkSession, "staged") as path:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to Parquet like :func:`staged`, but keep the files for results to read later."""
    path = scratch_folder(rows.sparkSession, purpose)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
