"""Processing for the nine-column export, where missing values are imputed instead of rejected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.bands import WIDE_JUNIOR_BANDS, BandScale
from musterbook.functions.dates import to_day, timestamp_ntz_literal, whole_years_since
from musterbook.functions.numbers import to_money
from musterbook.functions.text import fold, join_names
from musterbook.operators.validation import (
    REASON,
    with_validation_flags,
    empty_strings_to_null,
)
from musterbook.run import Run
from musterbook.schemas import BRIEF_COLUMNS, MONEY_TYPE


@dataclass(frozen=True)
class RepairPolicy:
    """Employee statuses to keep, defaults for missing values, and salary bands."""

    statuses: tuple[str, ...] = ("active",)
    email: str = "unknown@company.com"
    salary: int = 50_000
    bands: BandScale = WIDE_JUNIOR_BANDS


DEFAULT_POLICY = RepairPolicy()


def filter_by_status(df: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Trim and lowercase ``status``, then keep rows matching one of the lowercase ``statuses``."""
    return df.withColumn("status", fold(F.col("status"))).filter(
        F.col("status").isin(*statuses)
    )


def repair_records(
    df: DataFrame, run: Run, policy: RepairPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Impute missing values, then add derived columns and an ``is_valid`` flag to every row."""
    imputed = empty_strings_to_null(df, BRIEF_COLUMNS).withColumns(
        {
            "email": F.coalesce("email", F.lit(policy.email)),
            "salary": F.coalesce(
                to_money(F.col("salary")), F.lit(policy.salary).cast(MONEY_TYPE)
            ),
        }
    )
    derived_cols = {
        "full_name": join_names(F.col("first_name"), F.col("last_name")),
        "salary_band": policy.bands.label(F.col("salary")),
        "experience_years": whole_years_since(F.col("hire_date"), run.as_of),
        "processed_at": timestamp_ntz_literal(run.started_at),
        "is_valid": F.isnull(REASON),
    }
    return (
        with_validation_flags(imputed, run.as_of)
        .withColumn("hire_date", to_day(F.col("hire_date")))
        .withColumns(derived_cols)
        .select(*df.columns, *derived_cols)
    )


def repair(df: DataFrame, run: Run, policy: RepairPolicy = DEFAULT_POLICY) -> DataFrame:
    """Repair records and filter by ``policy.statuses``. Duplicate rows and ids are preserved."""
    return filter_by_status(repair_records(df, run, policy), policy.statuses)
