"""Parsers for ids and monetary amounts, and exact decimal aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.text import is_full_match
from musterbook.schemas import MONEY_TYPE, PAYROLL_TYPE


def to_id(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring outer whitespace; null if invalid."""
    return F.when(is_full_match(text, r"\s*[+-]?[0-9]+\s*"), text.try_cast("int"))


def strip_non_numeric(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9.]+", "")


def to_money(text: Column) -> Column:
    """Parse the digits and dots in ``text`` as an amount, rounded half up to cents.

    Signs and suffixes are dropped: ``-500`` becomes 500 and ``75k`` becomes 75. Return null if
    the text has no digits, has multiple dots or exceeds 99,999,999.99.
    """
    return strip_non_numeric(text).try_cast(MONEY_TYPE)


def has_unexpected_money_chars(text: Column) -> Column:
    """Check whether ``to_money`` strips characters other than ``$``, commas and spaces."""
    return text.rlike(r"[^0-9.,$ ]")


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(PAYROLL_TYPE)


def exact_mean(column: str, precision: int = 10, scale: int = 2) -> Column:
    """Average a ``decimal(precision, scale)`` column, rounding once with ties away from zero.

    ``avg`` and decimal division first round to a higher scale, and double rounding can be off by
    one in the last place. Integer division of the unscaled values avoids this.
    """
    return F.expr(exact_mean_sql(column, precision, scale))


def exact_mean_sql(column: str, precision: int = 10, scale: int = 2) -> str:
    """Return the Spark SQL for ``exact_mean``, for use in views."""
    return exact_quotient_sql(f"sum({column})", f"count({column})", precision, scale)


def exact_quotient_sql(
    total: str, count: str, precision: int = 10, scale: int = 2
) -> str:
    """Return SQL dividing decimal ``total`` by integer ``count``, rounded like ``exact_mean``."""
    scale_factor = 10**scale
    rounding_offset = f"IF({total} < 0, -{count}, {count})"
    unscaled = f"({total} * {2 * scale_factor} + {rounding_offset}) DIV greatest(2 * {count}, 1)"
    return f"CAST(CAST({unscaled} AS DECIMAL(20, 0)) / {scale_factor} AS DECIMAL({precision}, {scale}))"
