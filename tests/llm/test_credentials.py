"""Tests for credential detection and linking. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

from musterbook.llm import jobs
from musterbook.llm.credentials import _find_credential_parts, find_credentials
from tests.llm.support import corpus
from tests.support import collect_by_key, get_physical_plan

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0000000000"
FAKE_OPAQUE_TOKEN = "MadeUp0Value1For2This3Test4"
REFERENCE_DETECTORS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
LINKED_CREDENTIAL_CASES = {
    "user=bram": [],
    "user=bram host=db.example": [],
    f"pwd=made-up {FAKE_OPAQUE_TOKEN}": [],
    "user=bram\npwd=made-up": ["user=bram", "pwd=made-up"],
    "user=bram\n\npwd=made-up": [],
    "user=bram\r\n \r\npwd=made-up": [],
    "user=bram\n[other]\npwd=made-up": [],
    f"user=bram{' ' * 200}pwd=made-up": ["user=bram", "pwd=made-up"],
    f"user=bram{' ' * 201}pwd=made-up": [],
    f"\N{GRINNING FACE} {FAKE_AWS_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [
        FAKE_AWS_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
    ],
    f"{FAKE_AWS_ACCESS_KEY}\n---\n{FAKE_OPAQUE_TOKEN}": [FAKE_AWS_ACCESS_KEY],
    "token=abc": [],
    "host: db.example token=abc": ["host: db.example", "token=abc"],
    "pg://bram:made-up@db.example/x": [
        "pg://bram:made-up@db.example/x",
        "bram:made-up",
    ],
    f"See https://docs.example/{FAKE_OPAQUE_TOKEN} and https://docs.example/?page={FAKE_OPAQUE_TOKEN}": [],
    "The compass: north, says the superuser: nobody": [],
}


def test_strong_matches_agree_with_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "passwd",
        "API_KEY",
        "apikey",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        FAKE_AWS_ACCESS_KEY,
    ]
    fragments += [
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "0123456789ab",
        "AKIA",
        "\N{GRINNING FACE}",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(400)]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_key(jobs.secret_scan(spark, str(tmp_path)), "doc_id")
    for doc_id, text in enumerate(texts):
        matches = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_DETECTORS.items()
            )
            for match in filter(is_valid, re.finditer(pattern, text))
        ]
        expected_spans, row = [span for *_, span in sorted(matches)], rows[doc_id]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert all(
        sum(row[col_index] for row in rows.values()) > 20 for col_index in (1, 2, 3)
    )


def test_weak_matches_require_nearby_complementary_part(spark):
    texts = list(LINKED_CREDENTIAL_CASES)
    actual = {text: [] for text in LINKED_CREDENTIAL_CASES}
    for row in find_credentials(corpus(spark, texts)).orderBy("start").collect():
        actual[texts[row.doc_id]].append(texts[row.doc_id][row.start : row.end])
    assert actual == LINKED_CREDENTIAL_CASES


def test_links_each_part_to_nearest_secret_in_long_list(spark):
    line = "user=bram pwd=made-up host=db.example, and then      \n"
    parts = find_credentials(corpus(spark, [line * 3_000])).collect()
    assert len(parts) == 9_000
    assert all(
        row.credential == row.start - row.start % len(line) + 10 for row in parts
    )
    linked_roles = {tuple(row.linked_roles) for row in parts if row.role == "secret"}
    assert linked_roles == {("endpoint", "identifier")}


def test_plan_scans_once_without_python_udfs_or_cross_joins(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert get_physical_plan(_find_credential_parts(docs)).count("FileScan") == 1
    plans = get_physical_plan(_find_credential_parts(docs)) + get_physical_plan(
        find_credentials(docs)
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
