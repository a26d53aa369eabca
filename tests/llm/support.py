"""Helpers for building small synthetic test corpora."""

import random

from tests.support import table

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(num_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words, seed, syllables=SYLLABLES):
    """Generate ``num_words`` synthetic words, grouped into ten-word sentences."""
    tokens = words(num_words, seed, syllables)
    return " ".join(
        f"{' '.join(tokens[i : i + 10]).capitalize()}." for i in range(0, num_words, 10)
    )


def corpus(spark, texts):
    """Create a documents DataFrame from a dict keyed by ID, or from a list with IDs starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, rows, "doc_id long, text string").coalesce(2)


def create_labels_df(spark, label_col, labels):
    return table(spark, enumerate(labels), f"doc_id long, {label_col} int").coalesce(1)
