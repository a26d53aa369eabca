"""A merge-on-read table with one row per key that supports micro-batch upserts and deletes.

Each batch writes only its changed rows, which readers merge with the latest snapshot. Keys are
hashed into buckets. Every few batches, the changes are compacted into a new snapshot of only the
affected buckets. A small index maps each bucket to the snapshot version that contains it.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import cache
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.operators.dedup import keep_last
from musterbook.sources.versioned import (
    LogTable,
    VersionedWrites,
    find_committed_attempt,
    write_attempt,
)

DELETED_COLUMN = "_deleted"
BUCKET_COLUMN = "bucket"
_INDEX_FILE_NAME = "index.json"


class KeyedTable:
    """A table with one row per key, bucketed by the first column in ``keys``.

    The number of ``buckets`` is fixed by the first write. As with streaming state, it defaults to
    the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.keys = list(keys)
        self.compact_every = compact_every
        # Snapshot version n includes the changes from all batches before n.
        self._snapshots = VersionedWrites(spark, f"{path}/snapshots")
        self._batches_since = cache(
            lambda version: LogTable(spark, f"{path}/since-{version:010d}")
        )
        self._index = cache(
            lambda version: json.loads(
                self._snapshots.place(version).read(_INDEX_FILE_NAME)
            )
        )
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self.exists():
            self.buckets = len(self._index(0)["holders"])

    def exists(self) -> bool:
        return self._snapshots.exists()

    def bucket(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets))
            .cast("int")
            .alias(BUCKET_COLUMN)
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs for the keys in ``df``."""
        return sorted(
            row[BUCKET_COLUMN] for row in df.select(self.bucket()).distinct().collect()
        )

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless the table already exists."""
        if not self.exists():
            self._snapshot(0, df, [0] * self.buckets)

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` (one row per key), deleting keys where ``DELETED_COLUMN`` is true."""
        self.start_from(changes_df.drop(DELETED_COLUMN).limit(0))
        version = self._snapshots.newest()
        if batch_id < version:
            return
        is_deleted = (
            F.col(DELETED_COLUMN)
            if DELETED_COLUMN in changes_df.columns
            else F.lit(False)
        )
        metadata_columns = {
            DELETED_COLUMN: is_deleted,
            "_batch": F.lit(batch_id).cast("bigint"),
        }
        change_log = self._batches_since(version)
        change_log.write(batch_id, changes_df.withColumns(metadata_columns))
        if batch_id + 1 - version >= self.compact_every:
            affected_buckets = set(self.buckets_of(change_log.read()))
            old_versions = enumerate(self._index(version)["holders"])
            bucket_versions = [
                batch_id + 1 if bucket in affected_buckets else old_version
                for bucket, old_version in old_versions
            ]
            self._snapshot(batch_id + 1, self.read(affected_buckets), bucket_versions)

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. If ``buckets`` is given, all other buckets are pruned."""
        version = self._snapshots.newest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been written to {self._snapshots.folder.path}"
            )
        snapshot_df = self._stored(
            version, range(self.buckets) if buckets is None else buckets
        )
        if not self._batches_since(version).exists():
            return snapshot_df
        changes_df = self._batches_since(version).read()
        if buckets is not None:
            changes_df = changes_df.filter(self.bucket().isin(list(buckets)))
        latest_df = keep_last(changes_df, self.keys, ["_batch"])
        upserts_df = latest_df.filter(~F.col(DELETED_COLUMN)).drop(
            DELETED_COLUMN, "_batch"
        )
        join_condition = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self.keys
        ]
        return snapshot_df.join(changes_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    def read_first(self, buckets: Collection[int]) -> DataFrame:
        """Read ``buckets`` from the initial snapshot, before any batch was applied."""
        return self._stored(0, buckets)

    def _snapshot(
        self, version: int, df: DataFrame, bucket_versions: list[int]
    ) -> None:
        # Write the index first. It takes effect only once the snapshot data is committed.
        folder = self._snapshots.place(version)
        index = {"schema": df.schema.jsonValue(), "holders": bucket_versions}
        folder.write(_INDEX_FILE_NAME, json.dumps(index).encode())
        write_attempt(
            df.select("*", self.bucket()).hint("rebalance", BUCKET_COLUMN),
            folder,
            BUCKET_COLUMN,
        )

    def _stored(self, version: int, buckets: Collection[int]) -> DataFrame:
        index, paths = self._index(version), []
        partition_versions = {
            f"{BUCKET_COLUMN}={bucket}": index["holders"][bucket] for bucket in buckets
        }
        for partition_version in set(partition_versions.values()):
            folder = self._snapshots.place(partition_version)
            partition_paths = folder.glob(
                f"{basename(find_committed_attempt(folder))}/{BUCKET_COLUMN}=*"
            )
            paths += [
                path
                for path in partition_paths
                if partition_versions.get(basename(path)) == partition_version
            ]
        return self.spark.read.schema(StructType.fromJson(index["schema"])).parquet(
            *paths
        )
