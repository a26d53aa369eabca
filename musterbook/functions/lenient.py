"""Lenient parsers that suggest corrections for values in formats the loader does not accept.

Each parser returns null unless the input matches one of its documented formats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.dates import to_day
from musterbook.functions.numbers import to_id, to_money
from musterbook.functions.text import fold, is_full_match
from musterbook.schemas import MONEY_TYPE

_FULLWIDTH_DIGITS = "".join(
    chr(ord("\N{FULLWIDTH DIGIT ZERO}") + digit) for digit in range(10)
)

# Regex replacements, applied in order, that normalise a date to yyyy-MM-dd.
_DATE_REWRITES = (
    (r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z", ""),
    (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
    (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$1-$2"),
    (r"-([0-9])\b", "-0$1"),
)


def lenient_day(text: Column) -> Column:
    """Parse a date with padding or a time, or written as yyyyMMdd, yyyy-M-d or M/d/yyyy."""
    text = F.trim(text)
    for pattern, replacement in _DATE_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return to_day(text)


def lenient_id(text: Column) -> Column:
    """Parse an id that a spreadsheet has formatted as a float, such as ``123.0``."""
    return to_id(F.regexp_replace(text, r"\.0+\z", ""))


def lenient_money(text: Column) -> Column:
    """Parse an amount written as ``75k``, ``10.500,00``, ``1.250.000``, or in full-width digits."""
    normalised = F.translate(fold(text), _FULLWIDTH_DIGITS, "0123456789")
    has_k_suffix = is_full_match(normalised, r"\$?[0-9]+(?:\.[0-9]{1,2})?k")
    is_dot_grouped = is_full_match(
        normalised, r"[0-9]{1,3}(?:\.[0-9]{3})+(?:\.[0-9]{3}|,[0-9]{2})"
    )
    return (
        F.when(has_k_suffix, (to_money(normalised) * 1000).try_cast(MONEY_TYPE))
        .when(is_dot_grouped, to_money(F.translate(normalised, ",.", ".")))
        .when(is_full_match(normalised, "[0-9]+"), to_money(normalised))
    )
