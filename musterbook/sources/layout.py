"""Partition and cluster a copy of the roster to reduce the data scanned by common lookups.

This replaces indexes on department, status, salary band and hire date. Salary band has three
controlled values, so it is the partition column. The others are free text or dates and make poor
partition keys, so rows are clustered on them to enable data skipping with Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered from low to high cardinality. The trailing employee ID avoids skew by spreading rows
# across tasks even when all the other values are identical.
_CLUSTERING_COLUMNS = (
    "salary_band",
    "status",
    "department",
    "hire_date",
    "employee_id",
)


def write_for_lookups(
    roster_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write ``roster_df`` as clustered Parquet partitioned by ``salary_band`` and read it back."""
    clustered_df = roster_df.repartitionByRange(
        *_CLUSTERING_COLUMNS
    ).sortWithinPartitions(*_CLUSTERING_COLUMNS)
    writer = clustered_df.write.partitionBy("salary_band").option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(path)
    return roster_df.sparkSession.read.schema(roster_df.schema).parquet(path)


def run_lookups(roster_df: DataFrame, lookups: Mapping[str, Column]) -> DataFrame:
    """Run one pruned scan per lookup and union the matching rows, labelled by ``lookup_name``."""
    result_dfs = (
        roster_df.filter(condition).select(F.lit(name).alias("lookup_name"), "*")
        for name, condition in lookups.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)
