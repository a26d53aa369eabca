"""Text quality signals, computed per row with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _find_duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key`` occurs more than once."""

    def is_duplicate(element: Column, index: Column) -> Column:
        previous_key, next_key = (
            key(F.get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == previous_key) | (key(element) == next_key)

    return F.filter(sorted_array, is_duplicate)


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by trigrams that repeat in the text.

    Each trigram is packed into an integer, with its hash in the high bits and its position in the
    low bits. Sorting these rules out most trigrams, and only the rest are compared as strings. Each
    step gets its own column because an expression inside a lambda is re-evaluated per element.
    """
    words = F.col("words")

    def get_trigram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(3)]

    def encode_trigram(position: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*get_trigram(position)), _POSITION_BITS
        ).bitwiseOR(position)

    def decode_trigram(code: Column) -> Column:
        position = code.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    positions = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3))
    candidates = _find_duplicate_elements(
        F.col("codes"), lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeated_trigrams = _find_duplicate_elements(
        F.col("windows"), lambda trigram: trigram["words"]
    )
    covered_positions = F.transform(
        repeated_trigrams,
        lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2),
    )
    repeated_word_count = F.coalesce(
        F.array_size(F.array_distinct(F.flatten(covered_positions))), F.lit(0)
    )
    return (
        df.withColumn("codes", F.sort_array(F.transform(positions, encode_trigram)))
        .withColumn("windows", F.sort_array(F.transform(candidates, decode_trigram)))
        .withColumn("n_repeat_words", repeated_word_count)
    )


def compute_text_signals(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for each non-null ``text``.

    - ``n_words`` and ``word_chars``: tokens split on ASCII whitespace, and their total length.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: ``#*$%&|<>``, uppercase letters and digits.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated trigrams, including the first occurrence.

    Materialise the result before filtering on it, or Spark will inline the intermediate columns.
    """
    words = F.array_remove(F.split("text", f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
    }
    tokenised = docs.select(
        *passthrough_cols, "text", words.alias("words"), lines.alias("lines")
    )
    return _with_repeated_word_count(tokenised).select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
