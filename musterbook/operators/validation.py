"""Validate raw records against an ordered list of rules.

Rules run on the raw, untrimmed text: a padded email is invalid, and a name containing only
spaces is not considered missing. The first rule a record fails determines its reject reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.dates import date_literal, to_day
from musterbook.functions.numbers import to_id
from musterbook.functions.text import is_email
from musterbook.schemas import RAW_COLUMNS, REQUIRED_COLUMNS, quoted, require_columns

# Reject reasons for the standard rules, in evaluation order.
MISSING_FIELD = "Missing required field"
INVALID_EMAIL = "Invalid email"
FUTURE_HIRE = "Future hire_date"

# Validation result columns. Their names and order match the reject log.
EMAIL_VALID = "_email_valid"
HIRE_FUTURE = "_hire_future"
MISSING_REQUIRED = "_missing_required"
REASON = "_reject_reason"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects records where ``fails`` is true. A null result counts as a pass."""

    reason: str
    fails: Column


def first_failure_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the reason for the first failed rule, or null if all rules pass."""
    return F.coalesce(*(F.when(rule.fails, rule.reason) for rule in rules))


def any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def empty_strings_to_null(
    df: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Check that ``columns`` exist and convert their empty strings to null, like a CSV reader."""
    require_columns(df, columns)
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if name in columns else quoted(name)
            for name in df.columns
        )
    )


def with_validation_flags(
    df: DataFrame, as_of: date, more_rules: Sequence[ValidationRule] = ()
) -> DataFrame:
    """Add the three standard validation flags and ``REASON``. ``more_rules`` are evaluated last."""
    flags = {
        EMAIL_VALID: is_email(F.col("email")),
        HIRE_FUTURE: to_day(F.col("hire_date")) > date_literal(as_of),
        MISSING_REQUIRED: any_null(REQUIRED_COLUMNS),
    }
    rules = [
        ValidationRule(MISSING_FIELD, F.col(MISSING_REQUIRED)),
        ValidationRule(INVALID_EMAIL, ~F.col(EMAIL_VALID)),
        ValidationRule(FUTURE_HIRE, F.col(HIRE_FUTURE)),
        *more_rules,
    ]
    return df.withColumns(flags).withColumn(REASON, first_failure_reason(rules))


def validate_records(
    raw_df: DataFrame, as_of: date, more_rules: Sequence[ValidationRule] = ()
) -> DataFrame:
    """Validate each record of the main export independently and add the result columns."""
    return with_validation_flags(empty_strings_to_null(raw_df), as_of, more_rules)


def filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull(REASON))


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnotnull(REASON))


def failure_counts() -> list[Column]:
    """Return aggregate expressions that count the records with each standard reject reason."""
    reason = F.col(REASON)
    return [
        F.count_if(reason == MISSING_FIELD).alias("missing_required"),
        F.count_if(reason == INVALID_EMAIL).alias("invalid_email"),
        F.count_if(reason == FUTURE_HIRE).alias("future_hire"),
    ]


def parseable_key_rules() -> list[ValidationRule]:
    """Return rules that reject unparseable ids and hire dates, which would otherwise load as null."""
    return [
        ValidationRule("Unreadable id", to_id(F.col("employee_id")).isNull()),
        ValidationRule("Unreadable hire_date", to_day(F.col("hire_date")).isNull()),
    ]


def strict_rules() -> list[ValidationRule]:
    """Return ``parseable_key_rules`` followed by a rule rejecting birth dates after the hire date."""
    born_after_hire = to_day(F.col("birth_date")) > to_day(F.col("hire_date"))
    return [*parseable_key_rules(), ValidationRule("Born after hire", born_after_hire)]
