"""Tests for executor-side helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterbook.llm import corpus as selection
from musterbook.llm.lookup import Vocabulary, broadcast_bloom_filter
from musterbook.llm.tasks import SLICE_ROWS, iter_groups, iter_slices, decode_texts
from musterbook.llm.words import LETTERS, CharacterBatch, WordBatch, mix64
from tests.llm.support import corpus
from tests.support import collect_multiset, get_physical_plan, table
from tests.support import settings as session_settings

TEXTS = st.lists(
    st.text("abAÉé1 .\n中\N{GRINNING FACE}\x00", max_size=20), min_size=1, max_size=6
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def is_one_to_one(values, hashes):
    return len({*zip(values, hashes, strict=True)}) == len({*values}) == len({*hashes})


@hypothesis_settings
@given(TEXTS)
def test_words_stems_and_bigrams_match_reference_regex(texts):
    words = WordBatch(texts)
    matches_by_row = [list(regex.finditer("中|[abAÉé1]+", text)) for text in texts]
    expected_spans = [
        (row, *match.span())
        for row, matches in enumerate(matches_by_row)
        for match in matches
    ]
    assert list(zip(words.rows, *words.spans())) == expected_spans
    words_by_row = [
        [match.group().lower() for match in matches] for matches in matches_by_row
    ]
    assert is_one_to_one([word for row in words_by_row for word in row], words.hashes)
    assert is_one_to_one(
        [word[:2] for row in words_by_row for word in row], words.stems(2)
    )
    bigrams = [bigram for row in words_by_row for bigram in zip(row, row[1:])]
    assert is_one_to_one(bigrams, words.ngrams(2)[1])


@hypothesis_settings
@given(TEXTS)
def test_character_ngrams_do_not_cross_document_boundaries(texts):
    padded = [regex.sub(r"\P{L}+", " ", f" {text.lower()} ") for text in texts]
    [(rows, hashes)] = CharacterBatch(texts).ngrams(LETTERS, range(3, 4))
    expected = [
        (row, text[i : i + 3])
        for row, text in enumerate(padded)
        for i in range(len(text) - 2)
    ]
    assert rows.tolist() == [row for row, _ in expected]
    assert is_one_to_one([ngram for _, ngram in expected], hashes)


def test_slices_are_bounded_and_preserve_all_rows():
    texts = [""] * 10_000 + ["x" * 600_000, "y"]
    slices = list(iter_slices([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in decode_texts(batch)] == texts
    assert max(batch.num_rows for batch in slices) <= SLICE_ROWS
    assert decode_texts(slices[-1]) == ["y"]


def test_groups_can_span_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in iter_groups(batches, ["key"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members = mix64(np.arange(3_000))
    non_members = mix64(np.arange(3_000, 100_000))
    bloom_filter = broadcast_bloom_filter(
        table(spark, zip(members.tolist()), "hash long")
    ).value
    assert len(bloom_filter.passing(members)) == len(members)
    assert len(bloom_filter.passing(non_members)) < len(non_members) / 200
    indices, _ = Vocabulary(members).find(np.concatenate([members, non_members]))
    assert indices.tolist() == list(range(len(members)))


def test_ids_are_broadcast_only_within_row_threshold(spark, monkeypatch):
    docs_df = corpus(spark, list("abcdef"))
    excluded_df = docs_df.filter(F.col("doc_id") < 4)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for threshold in (4, 3):
            monkeypatch.setattr(selection, "BROADCAST_ROWS", threshold)
            remaining_df = selection.exclude_doc_ids(docs_df, excluded_df)
            assert ("Broadcast" in get_physical_plan(remaining_df)) == (threshold == 4)
            assert collect_multiset(remaining_df) == {(4, "e"): 1, (5, "f"): 1}
