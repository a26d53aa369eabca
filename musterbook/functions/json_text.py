"""Convert raw records to and from the JSON strings stored in the reject log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.schemas import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def record_to_json(columns: Sequence[str]) -> Column:
    """Serialise ``columns`` to a JSON object, preserving their order and omitting nulls."""
    record = F.expr(f"struct({', '.join(map(quoted, columns))})")
    return F.to_json(record, {"ignoreNullFields": "true"})


def record_from_json(text: Column, columns: Sequence[str]) -> Column:
    """Parse ``text`` into a struct of string ``columns``; null unless it is a single JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel and accepted only if the sentinel parses as the second of
    exactly two elements.
    """
    fields = ", ".join(f"`{name}` string" for name in columns)
    schema = f"pair array<struct<{fields}, _end string>>, _corrupt string"
    wrapped = F.concat(F.lit('{"pair":['), text, F.lit(',{"_end":"reached"}]}'))

    def extract_record(parsed: Column) -> Column:
        pair = parsed["pair"]
        is_fully_parsed = (F.size(pair) == 2) & (F.get(pair, 1)["_end"] == "reached")
        return F.when(parsed["_corrupt"].isNull() & is_fully_parsed, F.get(pair, 0))

    # Bind the parsed value to a lambda variable so the JSON is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_record
    )[0]
