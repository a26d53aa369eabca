"""Read and write directories of CSV files with a common header. For mixed headers, see ``drops``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from musterbook.functions.text import empty_to_null, string_array_literal
from musterbook.operators.reshape import with_columns_evaluated_once
from musterbook.schemas import RAW_COLUMNS, quoted, require_columns

# Lineage columns added by ``read_export_csv``. Sorting by them restores file order.
CSV_LINEAGE_COLUMNS = ("source_file", "source_split", "source_row")

# Quotes are escaped by doubling and backslashes are literal. ``charToEscapeQuoteEscaping``
# prevents the parser from using its default, the NUL character, as an escape.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_BOM = "\N{BYTE ORDER MARK}"
# Treat a row as a header if it contains more than this many known column names.
_HEADER_NAMES = 3


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Strings are preserved, but empty strings become null."""
    df.write.options(**_CSV_OPTIONS).csv(
        path,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, preserving carriage returns within values."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n"
    )


def _add_lineage_columns(df: DataFrame) -> DataFrame:
    lineage_exprs = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return df.select(
        *(expr.alias(name) for expr, name in zip(lineage_exprs, CSV_LINEAGE_COLUMNS)),
        "*",
    )


def _strip_trailing_carriage_return(column_names: Sequence[str]) -> dict[str, Column]:
    """Build expressions that strip the carriage return from the last field of a CRLF record."""
    fields, next_field = {}, F.lit(None)
    for name in reversed(column_names):
        field = F.col(quoted(name))
        stripped = empty_to_null(F.left(field, F.length(field) - 1))
        fields[name] = F.when(
            field.endswith("\r") & next_field.isNull(), stripped
        ).otherwise(field)
        next_field = field
    return fields


def _read_multiline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV, splitting on unquoted line feeds to support mixed LF and CRLF endings.

    By default, Spark assumes a file's first line ending is used throughout. With an explicit
    ``lineSep``, CRLF headers retain a carriage return, so headers are validated here instead.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")

    column_names = [
        name.removesuffix("\r").removeprefix(_BOM)
        for name in create_reader().csv(path).columns
    ]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    raw_df = create_reader().csv(path, schema, header=False)
    require_columns(raw_df, RAW_COLUMNS)

    fields = [F.col(quoted(name)) for name in column_names]
    is_header = (
        F.size(F.array_intersect(F.array(*fields), string_array_literal(RAW_COLUMNS)))
        > _HEADER_NAMES
    )
    header_matches = (
        F.col(name).isin(name, _BOM + name, f"{name}\r") for name in RAW_COLUMNS
    )
    is_empty_line = fields[0].eqNullSafe("\r") & F.coalesce(*fields[1:]).isNull()
    header_error = F.raise_error(
        F.concat(F.lit("CSV header does not conform: "), F.col(CSV_LINEAGE_COLUMNS[0]))
    )
    is_record = F.when(reduce(and_, header_matches), False).when(
        is_header, header_error
    )
    return (
        with_columns_evaluated_once(
            _add_lineage_columns(raw_df), _is_record=is_record.otherwise(~is_empty_line)
        )
        .filter("_is_record")
        .drop("_is_record")
        .withColumns(_strip_trailing_carriage_return(column_names))
    )


def read_export_csv(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read an export as ``CSV_LINEAGE_COLUMNS`` plus string columns named by the header.

    Lines may end in LF or CRLF. Short records are padded and long ones truncated. A header with
    a different column order fails the read instead of misaligning values. If ``line_breaks`` is
    true, quoted values may span lines and each file is read by one task; otherwise files can be
    split across tasks.
    """
    if line_breaks:
        return _read_multiline_csv(spark, path)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, enforceSchema=False)
    require_columns(raw_df, RAW_COLUMNS)
    return _add_lineage_columns(raw_df)
