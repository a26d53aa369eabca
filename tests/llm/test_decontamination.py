"""Tests for benchmark decontamination. The items and their perturbed copies are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from musterbook.llm.alignment import GAP, MATCH, MISMATCH, align
from musterbook.llm.decontamination import (
    find_aligned_passages,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.support import corpus, generate_prose, words
from tests.support import collect_by_key, table

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def compute_best_alignment_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def benchmark(spark, items):
    return table(spark, enumerate(map(" ".join, items)), "item_id long, text string")


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.points == compute_best_alignment_score(item, passage)
    assert alignment.points == compute_best_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(3)
    items = [words(rng.randint(20, 50), seed) for seed in range(6)]

    def perturb(item, edit_rate):
        replacements = ([], ["other"], ["extra", "words"])
        edits = (
            rng.choice(replacements) if rng.random() < edit_rate else [word]
            for word in item
        )
        return [word for edit in edits for word in edit]

    prefixes = (words(rng.randint(0, 60), 100 + n) for n in range(80))
    texts = [
        prefix + perturb(rng.choice(items), n / 120) + words(20, 200 + n)
        for n, prefix in enumerate(prefixes)
    ]
    result_df = detect_contamination(
        corpus(spark, list(map(" ".join, texts))), benchmark(spark, items)
    )
    scores = [
        max(
            compute_best_alignment_score(item, text) / MATCH / len(item)
            for item in items
        )
        for text in texts
    ]
    expected = {doc_id: score for doc_id, score in enumerate(scores) if score >= 0.5}
    assert 20 < len(expected) < 60
    effective_lengths = [
        max(compute_best_alignment_score(item, text) / MATCH for item in items)
        for text in texts
    ]
    expected |= {
        doc_id: scores[doc_id]
        for doc_id, length in enumerate(effective_lengths)
        if length >= 13
    }
    assert {
        row.doc_id: row.score for row in result_df.collect() if row.contaminated
    } == expected


def test_detects_copies_and_excerpts_but_ignores_common_phrases(spark):
    common_phrase = "it is one of the most".split()
    items = [words(30, 1), common_phrase + words(6, 2), words(400, 3), words(20, 4)]
    uppercase_copy = ", ".join(items[0]).upper()
    texts = [
        f"\N{GRINNING FACE} Intro: {uppercase_copy}! The end.",
        f"{generate_prose(40, 5)} {' '.join(items[2][100:160])}",
        f"{' '.join(items[3])} {generate_prose(200, 6)} {' '.join(items[0])}",
        *(
            f"{generate_prose(20, n)} {' '.join(common_phrase)} {generate_prose(20, -n)}"
            for n in range(10, 40)
        ),
        *(f"{generate_prose(5, n)} {' '.join(items[3])}" for n in range(40, 100)),
    ]
    rows = collect_by_key(
        detect_contamination(corpus(spark, texts), benchmark(spark, items)), "doc_id"
    )
    assert texts[0][rows[0].start : rows[0].end] == uppercase_copy
    assert [(rows[n].item_id, rows[n].n_items) for n in range(3)] == [
        (0, 1),
        (2, 1),
        (0, 2),
    ]
    assert [rows[n].contaminated for n in range(3, len(texts))] == [False] * 30 + [
        True
    ] * 60


def test_flags_long_excerpt_regardless_of_item_length(spark):
    items = [words(59, 1), words(400, 2)]
    excerpts = [items[0][10:39], items[1][200:249], items[1][50:63], items[1][50:62]]
    texts = [
        f"{generate_prose(30, 3)} {' '.join(excerpt)} {generate_prose(30, 4)}"
        for excerpt in excerpts
    ]
    docs = corpus(spark, texts)
    benchmark_df = benchmark(spark, items)
    rows = sorted(detect_contamination(docs, benchmark_df).collect())
    assert [row.contaminated for row in rows] == [True, True, True, False]
    assert [
        texts[row.doc_id][row.start : row.end].split() for row in rows[:3]
    ] == excerpts[:3]
    assert [row.doc_id for row in drop_contaminated(docs, benchmark_df).collect()] == [
        3
    ]


def test_template_shared_by_many_items_does_not_seed_alignment(spark):
    template = words(5, 0)
    items = [template + words(20, n) for n in range(1, 200)]
    docs = corpus(
        spark,
        [f"{generate_prose(2_000, -1_000)} {' '.join(template)}", " ".join(items[7])],
    )
    passages_df = find_aligned_passages(docs, benchmark(spark, items))
    assert [(row.doc_id, row.item_id, row.score) for row in passages_df.collect()] == [
        (1, 7, 1)
    ]
