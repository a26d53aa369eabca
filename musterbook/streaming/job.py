"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.streaming.arrivals import read_backfill_stream
from musterbook.workspace import Folder, make_unique_path, is_local_mode

BACKFILL_BATCHES = 3

# State grows with the number of employees or messages, so store it on disk on a cluster.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under ``out_dir``.

    No job sets a watermark, so late data is never dropped. Sinks are idempotent per batch, so
    restarting a job with the same ``out_dir`` neither loses nor duplicates rows.
    """

    input_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(
            spark, out_dir or make_unique_path(spark, type(self).__name__)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Spark may replay a batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job on a stream of ``input_schema`` with the given ``trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder / "checkpoint")
            .foreachBatch(self._take_batch)
        )
        settings = {} if is_local_mode(self.spark) else ROCKSDB_STATE_STORE_CONF
        # The query copies the session config on start, so the settings can be unset afterwards.
        with _apply_session_defaults(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def backfill(self, path: str, num_batches: int = BACKFILL_BATCHES) -> DataFrame:
        """Stream the unprocessed files of the Parquet table at ``path`` and return the result."""
        self.catch_up(
            read_backfill_stream(self.spark, path, self.input_schema, num_batches)
        )
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.folder.touch(f"begun/{batch_id:010d}"):
            # On replay, sinks skip committed writes, but Spark must run the batch to update state.
            batch_df.write.format("noop").mode("overwrite").save()
        self.write_batch(batch_df, batch_id)


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once over the lifetime of a stream running in update mode.

    Streaming ``dropDuplicates`` has no map-side combine, so all copies of a heavily duplicated row
    would go to one task. An aggregation combines them before the shuffle and keeps one state row
    per distinct row. In a stream, ``current_timestamp`` is the batch timestamp, so a row is new if
    its minimum and maximum timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )
