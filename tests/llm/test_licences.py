"""Tests for licence detection on wordings not seen in training. Copyright holders are fictional."""

import pytest

from musterbook.llm import jobs
from musterbook.llm.licences import find_licences, train_licence_model
from tests.llm.support import corpus, generate_prose
from tests.support import collect_by_key, read_parquet_rows

LINE_WRAPPED_NOTICE = """# This tool is free software; you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as
# published by the Free Software Foundation; either version 2.1 of
# the License, or (at your option) any later version."""
NOTICE_CASES = {
    "Our code is released under the terms of the MIT licence.": ("MIT", "MIT"),
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ("Apache", "Apache-2.0"),
    "// SPDX-License-Identifier: BSD-3-Clause": ("BSD", "BSD-3-Clause"),
    "It is distributed under the GNU General Public License, version 2.": (
        "GPL",
        "GPL-2.0",
    ),
    "Available under the GNU General Public License.": ("GPL", None),
    "The server is licensed under the GNU Affero General Public License v3": (
        "AGPL",
        "AGPL-3.0",
    ),
    LINE_WRAPPED_NOTICE: ("LGPL", "LGPL-2.1"),
    "The plug-in is made available under the Eclipse Public License 2.0.": (
        "EPL",
        "EPL-2.0",
    ),
    "Map data is available under the Open Database Licence.": ("ODbL", None),
    "Copy it under the GNU Free Documentation License, Version 1.3.": (
        "GFDL",
        "GFDL-1.3",
    ),
    "Photos are licensed under CC BY 4.0.": ("CC-BY", "CC-BY-4.0"),
    "Photos are licensed under CC BY-NC-SA 3.0.": ("CC-BY-NC-SA", "CC-BY-NC-SA-3.0"),
    "© 2021 Orsk Ferry Press. All Rights Reserved": ("proprietary", None),
    f"{generate_prose(300, 1)} Released under the ISC License. {generate_prose(300, 2)}": (
        "ISC",
        "ISC",
    ),
    "This font is licensed under the Orsk Ferry Type License.": ("unknown", None),
    "Licensed under the Siwyke Public License, version 2.": ("unknown", None),
}
NON_NOTICE_TEXTS = [
    "Two students from MIT won the prize.",
    "The Apache lived under the open sky.",
    "Her driving licence was in the car.",
    "We reserved a table for all of them.",
    "The general was released from public duties.",
    "The European Union held a public hearing during the eclipse.",
    "Open the database and read the free documentation.",
    "You should have received a parcel along with this letter.",
    "We hope that it will be useful.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        corpus(spark, [generate_prose(80, n) for n in range(30)])
    )


def test_detects_families_versions_and_unknown_licences(spark, model):
    texts = [
        f"\N{GRINNING FACE} {generate_prose(20, 3)}\n{text}\n\n{generate_prose(20, 4)}"
        for text in NOTICE_CASES
    ]
    actual = {
        texts[row.doc_id][notice.start : notice.end]: (notice.family, notice.licence)
        for row in find_licences(corpus(spark, texts), model).collect()
        for notice in row.notices
    }
    assert actual == NOTICE_CASES


def test_identifies_licence_family_from_later_clauses(spark, model):
    clauses = {
        "The above copyright notice and this permission notice shall be included in all\n"
        "copies or substantial portions of the Software.": "MIT",
        "1. Redistributions of source code must retain the above copyright notice, this\n"
        "   list of conditions and the following disclaimer.": "BSD",
        "You should have received a copy of the GNU Affero General Public License\n"
        "along with this program. If not, write to the authors.": "AGPL",
    }
    rows = sorted(find_licences(corpus(spark, list(clauses)), model).collect())
    assert [notice.family for row in rows for notice in row.notices] == list(
        clauses.values()
    )


def test_ignores_ordinary_prose_with_licence_keywords(spark, model):
    rows = find_licences(corpus(spark, NON_NOTICE_TEXTS), model).collect()
    assert [NON_NOTICE_TEXTS[row.doc_id] for row in rows if row.notices] == []


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = corpus(
        spark, ["Redistribution and use in source and binary forms, with or without"]
    )
    [notice] = find_licences(docs, model).first().notices
    assert (notice.predicted, notice.family, notice.similarity < 0.75) == (
        "BSD",
        "unknown",
        True,
    )


def test_licence_scan_finds_notices_without_false_positives(spark, typical_dir):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "General Public": "GPL",
    }
    family_by_phrase |= {"CC BY-NC": "CC-BY-NC", "All rights reserved": "proprietary"}
    rows = collect_by_key(jobs.licence_scan(spark, typical_dir), "doc_id")
    for doc in read_parquet_rows(typical_dir, "documents"):
        expected_families = {
            family
            for phrase, family in family_by_phrase.items()
            if phrase in doc["text"]
        }
        assert rows[doc["doc_id"]].family in (expected_families or {"none"})
