"""Helpers for names, emails and other strings. Trimming removes spaces, not other whitespace."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid email address must match this pattern in full.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Letters that expand to multiple characters in title case, such as German sharp s and ligatures.
_MULTI_CHAR_TITLECASE_CHARS = "".join(
    char for char in map(chr, range(0x10000)) if len(char.title()) > 1
)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal sent to Spark as one value; ``lit`` sends each element separately."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. A ``$`` anchor would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` contains a non-space character; null for null input."""
    return F.trim(text) != ""


def proper_case(text: Column) -> Column:
    """Trim, then capitalise each space-separated word: ``o'NEIL`` becomes ``O'neil``.

    An initial whose title case is multiple characters, such as German sharp s, stays lowercase.
    It is temporarily escaped with an underscore so that ``initcap`` does not expand it.
    """
    escaped = F.regexp_replace(
        fold(text), f"(?<![^ ])(?=_*[{_MULTI_CHAR_TITLECASE_CHARS}])", "_"
    )
    title_cased = F.regexp_replace(
        F.initcap(escaped), f"(?<![^ ])_(?=_*[{_MULTI_CHAR_TITLECASE_CHARS}])", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.initcap(F.trim(text))).otherwise(title_cased)


def join_names(*names: Column) -> Column:
    return F.concat_ws(" ", *names)


def fold(text: Column) -> Column:
    """Trim and lowercase ``text``, matching how emails are stored."""
    return F.lower(F.trim(text))


def normalize_join_key(text: Column) -> Column:
    """Trim and lowercase ``text`` for matching across sources; null if blank."""
    return F.when(is_not_blank(text), fold(text))


def is_email(text: Column) -> Column:
    return is_full_match(text, EMAIL_PATTERN)


def email_defect(invalid: Column) -> Column:
    """Return the first applicable failure reason for a value rejected by ``is_email``."""
    return (
        F.when(is_email(F.trim(invalid)), "padded")
        .when(~invalid.contains("@"), "no @")
        .when(invalid.rlike("(?s)@.*@"), "several @")
        .when(~invalid.rlike(r"(?s)@.*\."), "no dot in the domain")
        .otherwise("other characters or form")
    )


def domain_of(email: Column) -> Column:
    """Return the text after the first ``@``, or an empty string if there is none."""
    return F.regexp_extract(email, r"(?s)@(.*)", 1)


def shape_of(text: Column) -> Column:
    """Return a format mask with ASCII digits as 9 and letters as A or a: ``$75k`` -> ``$99a``."""
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, alphabet, "9" * 10 + "A" * 26 + "a" * 26)
