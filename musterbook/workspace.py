"""Helpers for working directories on shared storage and for truncating DataFrame lineage."""

from __future__ import annotations

import copy
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.path = self._system.makeQualified(self._hadoop_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def child(self, *names: str) -> Folder:
        folder = copy.copy(self)
        folder.path = self / "/".join(names)
        return folder

    def exists(self) -> bool:
        return self._system.isDirectory(self._hadoop_path(self.path))

    def make(self) -> Folder:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._hadoop_path(self.path))
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        matches = (
            self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
            or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def touch(self, name: str) -> bool:
        """Create an empty file if it does not exist, and return whether it was created."""
        return self._system.createNewFile(self._hadoop_path(self / name))

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to this directory and return its path."""
        stream = self._system.create(self._hadoop_path(self / name))
        try:
            stream.write(content)
        finally:
            stream.close()
        return self / name

    def read(self, name: str) -> bytes:
        """Read the contents of a small file in this directory."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path(self.path))

    def _remove(self) -> None:
        self._system.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._system.delete(self._hadoop_path(self.path), True)


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="musterbook-")).as_uri()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared root."""
    return f"{get_shared_root(spark)}/musterbook/{prefix}-{uuid.uuid4().hex}"


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to shared storage and return its URI. It is deleted on application exit."""
    folder = Folder(spark, make_unique_path(spark, "file"))
    path = folder.write(name, content)
    folder._remove_at_exit()
    return folder._hadoop_path(path).toUri().toString()


def _materialise_to_parquet(frame: DataFrame) -> tuple[DataFrame, Folder]:
    spark = frame.sparkSession
    folder = Folder(spark, make_unique_path(spark, "step"))
    frame.write.parquet(folder.path)
    folder._remove_at_exit()
    return spark.read.schema(frame.schema).parquet(folder.path), folder


def materialise(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, truncating its lineage.

    The data survives executor loss and is deleted on application exit. Unlike a checkpoint,
    Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    return _materialise_to_parquet(frame)[0]


class ScratchSpace:
    """Materialises temporary tables and deletes them when the ``with`` block exits.

    The tables must not be read afterwards. Without a ``with`` block, they remain until released or
    until the application exits. Only directories created by this instance are deleted.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def materialise(self, frame: DataFrame) -> DataFrame:
        materialised_df, folder = _materialise_to_parquet(frame)
        self._folders[materialised_df] = folder
        return materialised_df

    def release(self, *frames: DataFrame | None) -> None:
        """Delete temporary tables early, ignoring DataFrames not materialised by this instance."""
        for frame in frames:
            if frame in self._folders:
                self._folders.pop(frame)._remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within a ``with`` block, without truncating its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
