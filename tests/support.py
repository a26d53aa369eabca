"""Helpers to build test inputs and compare results. All people and addresses are synthetic."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.schemas import EXPORT_SCHEMA

VALID_RECORD = {
    "employee_id": "7",
    "first_name": "ines",
    "last_name": "HALVORT",
    "email": "Ines.Halvort@Firm.example",
    "hire_date": "2020-01-15",
    "job_title": "Fitter",
    "department": "Assembly",
    "salary": "$75,000",
    "manager_id": "3",
    "address": "1 Mill Lane",
    "city": "Orsk Ferry",
    "state": "XN",
    "zip_code": "00501",
    "birth_date": "1990-05-15",
    "status": "ACTIVE",
}


def record(**overrides):
    return {**VALID_RECORD, **overrides}


def table(spark, rows, schema):
    """Create a DataFrame from tuples or dicts, using Arrow so scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def export(spark, *records):
    """Create a raw export DataFrame. ``row_seq`` defaults to each record's 1-based position."""
    rows = [{"row_seq": row_seq, **fields} for row_seq, fields in enumerate(records, 1)]
    return table(spark, rows, EXPORT_SCHEMA).coalesce(2)


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return a mapping of inputs to results."""
    df = table(spark, [(value,) for value in values], f"value {data_type}").coalesce(1)
    return dict(map(tuple, df.select("value", column_fn(F.col("value"))).collect()))


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_report_metrics(report_dir):
    """Read the metrics from the single JSON report under ``report_dir``."""
    [path] = Path(report_dir).rglob("*.json")
    return json.loads(path.read_text())


def collect_by_key(df, key):
    """Collect ``df`` into a dict of rows indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@contextmanager
def settings(spark, values):
    """Temporarily set session configs. On exit they reset to Spark's defaults, not prior values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_within_five_sigma(count, expected):
    """Return whether a random event count is within five standard deviations of ``expected``."""
    return abs(count - expected) <= 5 * math.sqrt(expected) + 1


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _rows(arrow_table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _values_match(value, other):
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-13)
    return value == other


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches a DuckDB query in column names, types and rows (in any order)."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows
