"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.workspace import write_shared_file

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 256 << 10
SLICE_ROWS = 4_096
# Keep batches small: several off-heap copies of each exist during transfer from Spark to Python.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_name = f"musterbook-{uuid.uuid4().hex}.zip"
        spark.sparkContext.addPyFile(
            write_shared_file(spark, archive_name, buffer.getvalue())
        )
    _contexts_with_library.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    spark = df.sparkSession
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            batch = pa.RecordBatch.from_pydict(columns, arrow_schema)
            if batch.num_rows:
                yield batch
        # Spark reuses the worker for other stages, and both allocators hold on to freed memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(transform_batches, spark_schema)


def map_slices(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``transform`` to each slice of a DataFrame that has a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(transform, iter_slices(batches)), schema
    )


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def iter_slices(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``SLICE_ROWS`` rows and about ``target_bytes`` bytes of text.

    A slice can exceed the byte target by at most one text.
    """
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + target_bytes // SLICE_ROWS
        )
        for start, end in pairwise(
            find_run_bounds((np.cumsum(row_sizes) - row_sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)


def batch_results(
    results: Iterator[np.ndarray], batch_size: int = 128
) -> Iterator[list[np.ndarray]]:
    """Group slice results into lists of up to ``batch_size`` for map-side aggregation."""
    return iter(lambda: list(islice(results, batch_size)), [])


def iter_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by the integer columns ``keys``."""

    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_run_bounds(*key_columns)):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    for _, parts in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([part for _, part in parts])


def decode_texts(batch: pa.RecordBatch) -> list[str]:
    """Decode the ``text`` column as UTF-8, using the replacement character for invalid bytes."""
    encoded = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
