"""Privacy jobs: personal data erasure and anonymisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.cleaning import with_salary_band
from musterbook.operators.privacy import Erasure, anonymise
from musterbook.sources import tables
from musterbook.sources.versioned import SnapshotTable
from musterbook.workspace import ScratchSpace, make_unique_path

RECEIPTS_TABLE = "erasure_receipts"
QUASI_IDENTIFIERS = ("department", "state", "zip_code", "birth_year")


def erase_employees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge employees deleted in the change feed and return an erasure receipt for each.

    The purged roster, change feed and reject log, followed by the receipts, are written to the
    new directory ``out_dir``, which can then replace ``data_dir``. The inputs are snapshotted so
    all four tables stay consistent even if the feed grows during the run. The snapshots are
    removed on completion; the caller is responsible for retiring ``data_dir``.
    """
    out_dir = out_dir or make_unique_path(spark, "erased")
    scratch = ScratchSpace()
    stored_df, changes, reject_log = (
        scratch.materialise(tables.read_table(spark, data_dir, name))
        for name in (
            tables.STORED_TABLE_NAME,
            tables.CHANGES_TABLE_NAME,
            tables.REJECT_LOG_TABLE_NAME,
        )
    )
    erasure = Erasure.of_deleted(changes, stored_df, scratch)
    outputs = {
        tables.STORED_TABLE_NAME: erasure.purge(stored_df, spread_by="employee_id"),
        tables.CHANGES_TABLE_NAME: erasure.purge(changes, spread_by="change_id"),
        tables.REJECT_LOG_TABLE_NAME: erasure.purge_log(reject_log),
        RECEIPTS_TABLE: erasure.receipts(stored_df, changes, reject_log),
    }
    for name, df in outputs.items():
        df.write.parquet(tables.get_table_path(out_dir, name))
    scratch.release(stored_df, changes, reject_log, erasure.erased)
    return tables.read_table(spark, out_dir, RECEIPTS_TABLE)


def anonymous_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, least_group: int = 5
) -> DataFrame:
    """Write a k-anonymous roster extract without names or IDs, where k is ``least_group``.

    Groups smaller than k are generalised in stages: truncate the ZIP code and bucket birth year
    by decade, then suppress the ZIP code, then the state, then all quasi-identifiers.
    """
    roster = with_salary_band(tables.read_stored(spark, data_dir))
    employees = roster.withColumn("birth_year", F.year("birth_date"))
    null_string = F.lit(None).cast("string")
    masks = (
        {
            "zip_code": F.substring("zip_code", 1, 3),
            "birth_year": F.expr("birth_year - pmod(birth_year, 10)"),
        },
        {"zip_code": null_string},
        {"state": null_string},
        {"department": null_string, "birth_year": F.lit(None).cast("int")},
    )
    extract = anonymise(
        employees.select(*QUASI_IDENTIFIERS, "status", "salary_band"),
        QUASI_IDENTIFIERS,
        masks,
        least_group,
    )
    return SnapshotTable(spark, out_dir or make_unique_path(spark, "extract")).publish(
        extract
    )
