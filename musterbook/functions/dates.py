"""Date parsing and elapsed-time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.text import is_full_match
from musterbook.schemas import TENURE_TYPE

# Age and tenure use an average year length, so an age can be one year too low on a birthday.
DAYS_PER_YEAR = 365.25


def date_literal(value: date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def timestamp_ntz_literal(value: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_day(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for invalid dates, including year 0."""
    well_formed = is_full_match(text, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(well_formed, text.try_cast("date"))


def truncate_to_month(column: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(column.cast("date"), "month")


def days_since(start: Column, as_of: date) -> Column:
    return F.datediff(date_literal(as_of), start)


def whole_years_since(start: Column, as_of: date, step: int = 1) -> Column:
    """Return years since ``start``, floored to a multiple of ``step``; negative if in the future."""
    return (F.floor(days_since(start, as_of) / (DAYS_PER_YEAR * step)) * step).cast(
        "int"
    )


def tenure_since(start: Column, as_of: date) -> Column:
    """Return years since ``start``, rounded to one decimal place; null for 100 years or more.

    Rounding ties cannot occur for a whole number of days. The intermediate integer avoids a
    double-to-decimal cast, which formats every value as a string.
    """
    tenths = F.rint(days_since(start, as_of) / (DAYS_PER_YEAR / 10)).cast("int")
    return (tenths * Decimal("0.1")).try_cast(TENURE_TYPE)
