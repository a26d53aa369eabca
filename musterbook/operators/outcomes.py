"""Data quality reports for an export: rows a load would drop and values it would lose."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.lenient import lenient_day, lenient_id, lenient_money
from musterbook.functions.numbers import (
    has_unexpected_money_chars,
    to_id,
    to_money,
    sum_amounts,
)
from musterbook.functions.text import email_defect
from musterbook.operators import validation
from musterbook.operators.cleaning import CONVERSIONS, screen
from musterbook.operators.dedup import keep_first, flag_duplicates
from musterbook.operators.reshape import (
    cells,
    unpivot_measures,
    with_columns_evaluated_once,
)
from musterbook.operators.validation import (
    REASON,
    filter_valid,
    failure_counts,
    validate_records,
)
from musterbook.schemas import REQUIRED_COLUMNS

_ID_COLUMNS = ("employee_id", "manager_id")
_DATE_COLUMNS = ("hire_date", "birth_date")
_TYPED_COLUMNS = (*_ID_COLUMNS, *_DATE_COLUMNS, "salary")


def compute_validation_flags(raw: DataFrame, as_of: date) -> DataFrame:
    """Return each raw row's validation results and whether it duplicates an earlier row's id."""
    return flag_duplicates(
        validate_records(raw, as_of), ["employee_id"], "row_seq", "is_duplicate"
    ).select(
        "row_seq",
        "is_duplicate",
        F.col(validation.MISSING_REQUIRED).alias("missing_required"),
        F.col(validation.EMAIL_VALID).alias("email_valid"),
        F.col(validation.HIRE_FUTURE).alias("hire_future"),
        F.col(REASON).alias("rejection_reason"),
    )


def build_scorecard(
    raw: DataFrame, as_of: date, group_column: str = "department"
) -> DataFrame:
    """Count input, duplicate, rejected (by rule) and clean rows per raw value of ``group_column``.

    Duplicates are the difference in row count before and after deduplication, which avoids a join
    back on the id.
    """
    raw_counts = (
        validate_records(raw, as_of)
        .groupBy(group_column)
        .agg(F.count("*").alias("raw_rows"))
    )
    deduplicated_counts = (
        screen(raw, as_of)
        .groupBy(group_column)
        .agg(*failure_counts(), F.count_if(F.isnull(REASON)).alias("clean_rows"))
    )
    outcome_columns = deduplicated_counts.columns[1:]
    totals = (
        raw_counts.unionByName(deduplicated_counts, allowMissingColumns=True)
        .groupBy(group_column)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("raw_rows", *outcome_columns)
            )
        )
    )
    return totals.selectExpr(
        group_column,
        "raw_rows",
        f"raw_rows - ({' + '.join(outcome_columns)}) AS duplicate_rows",
        *outcome_columns,
        "clean_rows / raw_rows AS clean_share",
    )


def find_conversion_losses(raw: DataFrame, as_of: date) -> DataFrame:
    """Return values in valid rows that type conversion ``nulled`` or, for salaries, ``altered``."""

    def classify_loss(name: str) -> dict[str, Column]:
        raw_value = F.col(name)
        loss_kind = F.when(
            raw_value.isNotNull() & CONVERSIONS[name](raw_value).isNull(), "nulled"
        )
        if name == "salary":
            loss_kind = loss_kind.when(has_unexpected_money_chars(raw_value), "altered")
        return {"loss_kind": loss_kind, "raw_value": raw_value}

    return (
        filter_valid(screen(raw, as_of))
        .select("row_seq", unpivot_measures(_TYPED_COLUMNS, classify_loss))
        .filter("loss_kind IS NOT NULL")
    )


def suggest_corrections(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the ``find_conversion_losses`` rows that parse leniently, with a ``proposed_value``."""
    column_name = F.col("column_name")
    raw_value = F.col("raw_value")
    proposed_value = (
        F.when(column_name.isin(*_ID_COLUMNS), lenient_id(raw_value).cast("string"))
        .when(column_name.isin(*_DATE_COLUMNS), lenient_day(raw_value).cast("string"))
        .otherwise(lenient_money(raw_value).cast("string"))
    )
    corrections = with_columns_evaluated_once(
        find_conversion_losses(raw, as_of), proposed_value=proposed_value
    )
    return corrections.filter("proposed_value IS NOT NULL")


def count_defects(raw: DataFrame, as_of: date) -> DataFrame:
    """Count rejected rows per column and defect, and how many of them have no other defect."""
    non_null_defects = {
        "email": F.when(~F.col(validation.EMAIL_VALID), email_defect(F.col("email"))),
        "hire_date": F.when(F.col(validation.HIRE_FUTURE), "in the future"),
    }
    defect_columns = {
        name: F.when(F.isnull(name), "missing").otherwise(non_null_defects.get(name))
        for name in REQUIRED_COLUMNS
    }
    row_defects = (
        validation.rejected(screen(raw, as_of))
        .withColumns(defect_columns)
        .withColumn("is_sole", F.size(F.array_compact(F.array(*defect_columns))) == 1)
    )
    return (
        cells(row_defects, REQUIRED_COLUMNS, keep=["is_sole"])
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("defect"))
        .agg(
            F.count("*").alias("rejected_rows"),
            F.count_if("is_sole").alias("recoverable_rows"),
        )
    )


def compute_control_totals(
    raw: DataFrame, clean: DataFrame, reject_log: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile the row count and payroll expected from ``raw`` with those written, per destination.

    ``reject_log`` holds the reject entries of this load only. Their salaries are parsed from the
    stored JSON, which also verifies that the stored records are still readable.
    """

    def tag_rows(
        df: DataFrame, side: str, destination: Column, salary: Column
    ) -> DataFrame:
        return df.select(destination, F.lit(side), salary).toDF(
            "destination", "side", "salary"
        )

    expected_destination = F.when(F.isnull(REASON), "clean").otherwise("rejected")
    rejected_salary = to_money(F.get_json_object("raw_data", "$.salary"))
    side_filters = {side: F.col("side") == side for side in ("expected", "written")}
    is_balanced = (
        "expected_rows = written_rows AND expected_payroll <=> written_payroll"
    )
    return (
        tag_rows(
            screen(raw, as_of),
            "expected",
            expected_destination,
            to_money(F.col("salary")),
        )
        .union(tag_rows(clean, "written", F.lit("clean"), F.col("salary")))
        .union(tag_rows(reject_log, "written", F.lit("rejected"), rejected_salary))
        .groupBy("destination")
        .agg(
            *(
                F.count_if(condition).alias(f"{side}_rows")
                for side, condition in side_filters.items()
            ),
            *(
                sum_amounts(F.when(condition, F.col("salary"))).alias(f"{side}_payroll")
                for side, condition in side_filters.items()
            ),
        )
        .withColumn("is_balanced", F.expr(is_balanced))
    )


def find_displaced_valid_rows(raw: DataFrame, as_of: date) -> DataFrame:
    """Return ids whose first row is rejected although a later duplicate would pass validation."""
    valid_seq = F.when(F.isnull(REASON), F.col("row_seq"))
    first_rows = keep_first(
        validate_records(raw, as_of).select("employee_id", "row_seq", REASON),
        ["employee_id"],
        ["row_seq"],
        F.min(valid_seq).alias("valid_seq"),
        F.count(valid_seq).alias("valid_rows"),
    )
    return first_rows.filter(
        F.isnotnull(REASON) & (F.col("valid_rows") > 0)
    ).withColumnsRenamed({"row_seq": "kept_seq", REASON: "rejection_reason"})


def find_missing_managers(raw: DataFrame, as_of: date) -> DataFrame:
    """Return manager ids in clean rows that match no clean employee, marked rejected or unknown.

    Each deduplicated row emits one entry for its own id and one for its manager's, so a single
    aggregation replaces the joins. Deduplication keeps a row for every raw id in the export.
    """
    is_clean = F.isnull(REASON)

    def tag_id(column: str, role: Column) -> Column:
        return F.struct(to_id(F.col(column)).alias("manager_id"), role.alias("role"))

    tagged_ids = F.array(
        tag_id("employee_id", F.when(is_clean, "loaded").otherwise("rejected")),
        tag_id("manager_id", F.when(is_clean, "named")),
    )
    return (
        screen(raw, as_of)
        .select(F.inline(tagged_ids))
        .dropna()
        .groupBy("manager_id")
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(role)
                for role in ("named", "loaded", "rejected")
            )
        )
        .filter("named > 0 AND loaded = 0")
        .selectExpr(
            "manager_id",
            "named AS direct_reports",
            "IF(rejected > 0, 'rejected', 'unknown') AS cause",
        )
    )
