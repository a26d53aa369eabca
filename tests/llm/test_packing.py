"""Tests for tokenisation and bin packing against the reference tokenizer and brute-force search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm import tokens
from musterbook.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from musterbook.llm.packing import (
    TokenizerConfig,
    pack_documents,
    build_training_sequences,
)
from tests.llm.support import corpus, generate_prose

CAPACITY = 20
SIZES = st.lists(st.integers(1, CAPACITY), max_size=10)
TEXT_FRAGMENTS = [
    *"aZ1 .,'\n\t\xa0\x85 é×中\N{GRINNING FACE}",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@cache
def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_str(definition(name))


@cache
def encoder_for(name):
    return tokens.Encoder(definition(name))


def ids_of(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


@cache
def fewest_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    options = {tuple(sorted((*loads, sizes[0])))}
    for i, load in enumerate(loads):
        options.add(tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :]))))
    return min(
        fewest_bins(sizes[1:], option) for option in options if option[-1] <= CAPACITY
    )


def get_bin_loads(plan):
    return sorted(
        sum(s * n for s, n in pattern.contents)
        for pattern in plan
        for _ in range(pattern.bins)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=15).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder_for(name).encode(texts)
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in encoded] == expected


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 1_000)
    encoder = tokens.Encoder(definition("byte_bpe_50k.json"))
    for text in (generate_prose(700, 1), generate_prose(900, 1)):
        assert encoder.encode([text])[0].tolist() == ids_of(text)[:-1]


def test_worker_caches_each_tokenizer_across_tasks(monkeypatch):
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer_spy = Mock(wraps=Tokenizer)
        monkeypatch.setattr(tokens, "Tokenizer", tokenizer_spy)
        config = TokenizerConfig(str(Path(os.environ["TOKENIZER_DIR"], name)))
        for task in range(3):
            text = generate_prose(50, task)
            [ids] = tokens.Encoder(config.definition()).encode([text])
            assert (
                ids.tolist()
                == tokenizer(name).encode(text, add_special_tokens=False).ids
            )
        assert tokenizer_spy.from_str.call_count <= 1


@hypothesis_settings
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), CAPACITY)
    assert len(get_bin_loads(fixed)) + fewest_bins(
        tuple(remaining.elements())
    ) == fewest_bins(tuple(sizes))
    assert sum(get_bin_loads(fixed)) + sum(remaining.elements()) == sum(sizes)


@hypothesis_settings
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_best_fit_on_counts_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert get_bin_loads(best_fit_decreasing(Counter(sizes), CAPACITY)) == sorted(loads)


def test_bin_plan_stays_compact_for_trillions_of_items():
    counts = {size: 10**12 // size for size in range(1, 1025)}
    plan = plan_bins(counts, 1024)
    packed_counts = Counter()
    for contents, num_bins in plan:
        assert sum(size * count for size, count in contents) <= 1024
        for size, count in contents:
            packed_counts[size] += count * num_bins
    assert (packed_counts, len(plan) < 5_000) == (counts, True)


def test_chunks_cover_documents_and_are_contiguous_within_sequences(spark):
    rng = random.Random(2)
    texts = [
        generate_prose(rng.choice([5, 40, 150, 700]) + rng.randrange(60), n)
        for n in range(200)
    ]
    texts += [" a" * (length - 1) for length in (1023, 1024, 1025, 2048)] + [None] * 600
    chunks = sorted(pack_documents(corpus(spark, texts)).collect())
    assert chunks == sorted(
        pack_documents(corpus(spark, texts).repartition(3)).collect()
    )

    expected = []
    for doc_id, ids in enumerate(map(ids_of, texts)):
        ends = list(range(len(ids), 0, -1024))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((doc_id, chunk_index, start, end - start, checksum))
    assert [row[:5] for row in chunks] == expected

    sequences = defaultdict(list)
    for row in chunks:
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (offsets, sum(lengths) <= 1024) == ((0, *accumulate(lengths[:-1])), True)
    assert len(sequences) <= sum(row.length for row in chunks) / 1024 * 1.02 + 1


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_prose(n, n) for n in range(12)]
    decoded = {}
    for row in build_training_sequences(
        corpus(spark, texts), TokenizerConfig(capacity=64)
    ).collect():
        assert len(row.ids) <= 64
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            decoded[doc_id] = tokenizer().decode(row.ids[start:end][:-1])
    assert decoded == dict(enumerate(texts))
