"""From a raw export to clean rows and reject entries, in one shuffle.

``origin`` names the columns that place a record in its source, such as ``row_seq``. They decide
which record of a repeated id is the first, and they trace each output row back to its input.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.bands import STANDARD_BANDS
from musterbook.functions.dates import tenure_since, to_day, whole_years_since
from musterbook.functions.json_text import record_to_json
from musterbook.functions.numbers import to_id, to_money
from musterbook.functions.text import domain_of, fold, join_names, proper_case
from musterbook.operators.dedup import keep_first
from musterbook.operators.validation import (
    REASON,
    filter_valid,
    validate_records,
    rejected,
)
from musterbook.schemas import CLEAN_COLUMNS, LINEAGE_FIELDS, require_columns

ROW_ORIGIN = ("row_seq",)
COPY_COUNT_COLUMN = "_copies"

# How each raw column is converted. The others are loaded as they arrive.
CONVERSIONS = {
    "employee_id": to_id,
    "first_name": proper_case,
    "last_name": proper_case,
    "email": fold,
    "hire_date": to_day,
    "salary": to_money,
    "manager_id": to_id,
    "birth_date": to_day,
    "status": proper_case,
}


def screen(
    raw: DataFrame, as_of: date, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """The first record of each exact id text, with its verdicts.

    Nothing is filtered before the choice, so an invalid first record displaces a later valid
    one. The verdicts are computed before the shuffle, which lets a report that needs only a
    few columns leave the names and emails behind.
    """
    require_columns(raw, origin)
    return keep_first(validate_records(raw, as_of), ["employee_id"], origin)


def deduplicate_with_counts(
    records: DataFrame, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """The first record of each exact id text, and as ``COPIES`` how many records have that id."""
    require_columns(records, origin)
    return keep_first(
        records, ["employee_id"], origin, F.count("*").alias(COPY_COUNT_COLUMN)
    )


def build_origin_columns(origin: Sequence[str]) -> dict[str, Column]:
    """``ORIGIN_FIELDS`` from a source's own: its file and split, if any, and its position."""
    *outer, position = map(F.col, origin)
    if len(origin) > len(LINEAGE_FIELDS):
        raise ValueError(
            f"an origin has at most {len(LINEAGE_FIELDS)} columns, got {origin}"
        )
    parts = [*outer, *[F.lit(None)] * (len(LINEAGE_FIELDS) - len(origin)), position]
    return {
        field.name: part.cast(field.type) for field, part in zip(LINEAGE_FIELDS, parts)
    }


def convert_raw_columns(records: DataFrame) -> DataFrame:
    """Replace the raw text columns by their cleaned and typed values."""
    return records.withColumns(
        {name: read(F.col(name)) for name, read in CONVERSIONS.items()}
    )


def with_salary_band(roster: DataFrame) -> DataFrame:
    return roster.withColumn("salary_band", STANDARD_BANDS.label(F.col("salary")))


def with_derived_columns(roster: DataFrame, as_of: date) -> DataFrame:
    """Add the clean table's five derived columns to typed rows."""
    return with_salary_band(roster).withColumns(
        {
            "full_name": join_names(F.col("first_name"), F.col("last_name")),
            "email_domain": domain_of(F.col("email")),
            "age": whole_years_since(F.col("birth_date"), as_of),
            "tenure_years": tenure_since(F.col("hire_date"), as_of),
        }
    )


def clean_rows(
    judged: DataFrame, as_of: date, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """The accepted records as ``origin`` and the 20 clean columns."""
    return with_derived_columns(
        convert_raw_columns(filter_valid(judged)), as_of
    ).selectExpr(*origin, *CLEAN_COLUMNS)


def clean_export(
    raw: DataFrame, as_of: date, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """The rows that a load of ``raw`` puts in the clean table."""
    return clean_rows(screen(raw, as_of, origin), as_of, origin)


def _build_reject_columns(
    judged: DataFrame, origin: Sequence[str]
) -> dict[str, Column]:
    members = [
        name for name in judged.columns if name not in (*origin, COPY_COUNT_COLUMN)
    ]
    return {
        "raw_employee_id": F.col("employee_id"),
        "rejection_reason": F.col(REASON),
        "raw_data": F.when(F.isnotnull(REASON), record_to_json(members)),
    }


def get_rejected_records(
    judged: DataFrame, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """The rejected records as ``origin``, the uncast id, the reason and the record as JSON."""
    entry = _build_reject_columns(judged, origin)
    return rejected(judged).withColumns(entry).selectExpr(*origin, *entry)


def clean_and_flag_rejects(
    judged: DataFrame, as_of: date, origin: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """``clean_rows`` and ``reject_entries`` in one pass, told apart by ``rejection_reason``.

    Every row has its ``raw_employee_id``. The clean columns of a rejected row are null.
    """
    entry = _build_reject_columns(judged, origin)
    counted = [COPY_COUNT_COLUMN] if COPY_COUNT_COLUMN in judged.columns else []
    return with_derived_columns(
        convert_raw_columns(judged.withColumns(entry)), as_of
    ).selectExpr(
        *origin,
        *counted,
        *entry,
        *(f"IF({REASON} IS NULL, {name}, NULL) AS {name}" for name in CLEAN_COLUMNS),
    )


def count_stages(counted: DataFrame, reason: str = REASON) -> DataFrame:
    """One row: the raw, deduplicated, accepted and rejected records behind rows with ``COPIES``."""
    return counted.selectExpr(
        f"coalesce(sum({COPY_COUNT_COLUMN}), 0) AS raw_rows",
        "count(*) AS deduplicated_rows",
        f"count_if({reason} IS NULL) AS accepted_rows",
        f"count({reason}) AS rejected_rows",
    )
