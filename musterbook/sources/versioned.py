"""Versioned Parquet tables with atomic writes.

Each write attempt goes to its own directory and is committed once Spark adds the ``_SUCCESS``
marker. Nothing is overwritten or deleted, so a failed job leaves the table unchanged. Writes to an
already committed version are skipped, which makes micro-batch replays idempotent. Concurrent
writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.workspace import Folder


def write_attempt(rows: DataFrame, folder: Folder, *partition_by: str) -> str:
    """Write ``rows`` to a new attempt directory under ``folder`` and return its path."""
    path = folder / f"attempt-{uuid.uuid4().hex}"
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return path


def find_committed_attempt(folder: Folder) -> str | None:
    """Return the path of the committed attempt in ``folder``, or ``None`` if there is none."""
    markers = folder.glob("attempt-*/_SUCCESS")
    return markers[0].removesuffix("/_SUCCESS") if markers else None


class VersionedWrites:
    """Manages the committed versions in one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema: StructType | None = None

    def newest(self) -> int | None:
        versions = (
            int(path.rpartition("-")[2])
            for path in reversed(self.folder.glob("write-*"))
        )
        return next(
            (
                version
                for version in versions
                if find_committed_attempt(self.place(version))
            ),
            None,
        )

    def exists(self) -> bool:
        return self.newest() is not None

    def write(self, number: int, rows: DataFrame) -> None:
        if not find_committed_attempt(self.place(number)):
            write_attempt(rows, self.place(number))
        self._schema = rows.schema

    def place(self, number: int) -> Folder:
        return self.folder.child(f"write-{number:010d}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"nothing to read has been written to {self.folder.path}"
            )
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)


class LogTable(VersionedWrites):
    """An append-only table containing the rows of all committed versions."""

    def read(self) -> DataFrame:
        attempts = map(dirname, self.folder.glob("write-*/attempt-*/_SUCCESS"))
        attempt_by_version = {dirname(attempt): attempt for attempt in attempts}
        return self._scan(list(attempt_by_version.values()))


class SnapshotTable(VersionedWrites):
    """A table that reads its latest version by default. Older versions stay readable by number."""

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may derive from this table, as a new version and read it back."""
        latest_version = self.newest()
        next_version = 0 if latest_version is None else latest_version + 1
        self.write(next_version, rows)
        return self.read(next_version)

    def read(self, number: int | None = None) -> DataFrame:
        version = self.newest() if number is None else number
        attempt = (
            None if version is None else find_committed_attempt(self.place(version))
        )
        return self._scan([attempt] if attempt else [])
