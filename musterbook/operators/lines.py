"""Packing of short string columns into one delimited string to reduce sort and shuffle size.

Spark stores eight bytes per field for its offset and length, and pads each string to a multiple
of eight bytes. For names, dates and codes, this overhead roughly doubles the size.
Packing prevents column pruning, so it only helps when every column is needed downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import empty_to_null

_SEPARATOR = "\N{UNIT SEPARATOR}"
_PACKED_COLUMN = "_joined_fields"
_FALLBACK_COLUMN = "_separate_fields"


def pack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string ``columns`` with a single delimited string.

    Values that contain the separator or invalid UTF-8 would not round-trip through a split, so
    those rows fall back to an array of fields.
    """
    packed = F.concat_ws(_SEPARATOR, *(F.coalesce(name, F.lit("")) for name in columns))
    contains_separator = F.concat_ws("", *columns).contains(_SEPARATOR)
    return (
        df.withColumn(
            _PACKED_COLUMN, F.when(~contains_separator, F.try_validate_utf8(packed))
        )
        .withColumn(
            _FALLBACK_COLUMN, F.when(F.isnull(_PACKED_COLUMN), F.array(*columns))
        )
        .drop(*columns)
    )


def unpack_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reverse ``pack_columns``, appending ``columns`` last. Empty strings become null, as in CSV."""
    # Spark splits the string once for all fields. ``transform`` also keeps this step out of the
    # downstream whole-stage codegen method, which would get too large for the JVM to compile.
    fields = F.transform(
        F.coalesce(_FALLBACK_COLUMN, F.split(_PACKED_COLUMN, _SEPARATOR)), empty_to_null
    )
    unpacked_columns = {
        name: F.get(fields, index) for index, name in enumerate(columns)
    }
    return df.withColumns(unpacked_columns).drop(_PACKED_COLUMN, _FALLBACK_COLUMN)
