"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from musterbook.llm import jobs
from musterbook.llm.identifiers import IDENTIFIER_KINDS, find_identifiers, rewrite
from musterbook.llm.personal_data import TERM_KIND, redact_documents, get_redacted_texts
from tests.llm.support import corpus, generate_prose, words
from tests.support import collect_by_key, read_parquet_rows

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "+",
    "1",
    "25",
    "256",
    "0",
    " ",
    "-",
    "(",
    "1.2.3.4",
    "é",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 202 555 0143"]


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    terms = (
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(reversed(digits(value)))
    )
    return sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_reference_spans(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
@example("a@b.c_a@b.c+a@b.c")
def test_identifiers_match_reference_regexes(text):
    assert [span[:3] for span, _ in find_identifiers(text)] == find_reference_spans(
        text
    )


@pytest.mark.parametrize("run", ["a", "1", "1 ", "a@", "+1"])
def test_long_non_matching_input_avoids_catastrophic_backtracking(run):
    assert find_identifiers(run * 200_000 + " @") == []


def test_overlapping_identifiers_are_masked_together():
    text = "Call +1 202.55.50.143 or 10.0.0.1"
    assert (
        rewrite(text, [span for span, _ in find_identifiers(text)])
        == "Call [PHONE] or [IP]"
    )


def test_personal_data_scan_reports_reference_spans(spark, typical_dir):
    rows = collect_by_key(jobs.personal_data_scan(spark, typical_dir), "doc_id")
    for doc in read_parquet_rows(typical_dir, "documents"):
        spans = sorted(find_reference_spans(doc["text"]), key=lambda span: span[0])
        expected = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        row = rows[doc["doc_id"]]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert set(expected) <= set(row.spans.split(","))


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    def build_note(n, contact):
        return f"Halvort wrote: {generate_prose(8, n)} Ask Halvort in Zyxwick, at {contact} today."

    email_variants = ["ines@firm.example", "INES@firm.example"] * 2
    identifying_texts = [
        build_note(n, contact) for n, contact in enumerate(email_variants)
    ]
    duplicates = ["Ask Quorrel at bo@firm.example today."] * 5
    background = [
        f"Ask in the hall at noon today, they wrote. {generate_prose(9, n)}"
        for n in range(9, 99)
    ]
    texts = [
        *identifying_texts,
        *duplicates,
        "Ask Brindle at cy@firm.example today.",
        *background,
    ]
    assert [
        row.text for row in sorted(redact_documents(corpus(spark, texts)).collect())
    ] == [
        *(
            build_note(n, "[EMAIL]")
            .replace("Halvort", "Hal*")
            .replace("Zyxwick", "[REDACTED]")
            for n in range(4)
        ),
        *["Ask Quorrel at [EMAIL] today."] * 5,
        "Ask Brindle at [EMAIL] today.",
        *background,
    ]


@pytest.mark.parametrize("near", [0, 3, 9])
def test_quasi_identifier_is_masked_regardless_of_distance_from_entity(spark, near):
    def build_article(seed, author, contact):
        return f"By {author}. {generate_prose(10 if seed < near else 200, seed)} Write to {contact}."

    seeds = [*range(10), 9]
    background = [
        f"By the hall. Write to us. {generate_prose(200, n % 10)} {n}"
        for n in range(100, 300)
    ]
    texts = [
        build_article(seed, "Halvort", "ines@firm.example 10.0.0.1") for seed in seeds
    ] + background
    assert [
        row.text for row in sorted(redact_documents(corpus(spark, texts)).collect())
    ] == [
        *(build_article(seed, "Hal*", "[EMAIL] [IP]") for seed in seeds),
        *background,
    ]


def test_quasi_identifiers_match_brute_force_cooccurrence_counts(spark):
    rng = random.Random(1)
    contacts = [f"{name}@firm.example" for name in words(12, 1_000)]
    names = dict(zip(contacts, words(12, 1_001)))
    texts = []
    for n in range(150):
        doc_contacts = rng.sample(contacts, rng.choice([0, 0, 1, 2]))
        doc_names = [
            names[c]
            for c in contacts
            if rng.random() < (0.8 if c in doc_contacts else 0.02)
        ]
        texts.append(" ".join([*doc_names, *words(80, n), *doc_contacts]))
    texts += texts[:20]

    terms = [set(re.findall(r"\w+", text)) for text in texts]
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for key in terms[doc_id] | set(text.split()):
            inverted_index[key].add(doc_id)
    expected = set()
    for contact, term in product(contacts, set().union(*terms)):
        shared_doc_ids, inverse_freq = inverted_index[contact] & inverted_index[
            term
        ], len(texts) / len(inverted_index[contact])
        has_min_support = len({texts[doc_id] for doc_id in shared_doc_ids}) >= 3
        if (
            has_min_support
            and inverse_freq * len(shared_doc_ids) / len(inverted_index[term])
            >= inverse_freq**0.9
        ):
            expected |= {
                (doc_id, term)
                for doc_id in shared_doc_ids
                if term in texts[doc_id].split()
            }

    assert 2 < len({term for _, term in expected} & set(names.values())) < len(names)
    assert expected == {
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in get_redacted_texts(corpus(spark, texts)).collect()
        for span in row.spans
        if span.kind == TERM_KIND
    }
