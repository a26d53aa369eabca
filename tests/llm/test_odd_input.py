"""Tests that every operator and stage behaves as documented on edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from musterbook.llm import jobs
from tests.llm.support import generate_prose
from tests.support import collect_multiset, collect_by_key, table

# Input column names that could collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "score label count spans class_id start words value a.b given".split()
)
# The email address and password are fake.
SENSITIVE_TEXT = (
    f"{generate_prose(60, 3)} Write to ann@firm.example with password=made-up-word"
)
LONG_TEXT = f"{generate_prose(150_000, 4)} ann@firm.example token=made-up-word\nAll rights reserved."
LEAKED_TEXT = generate_prose(30, 5)
ROWS = [
    (1, None, None, None),
    (2, "", "en", 0),
    (3, " \n\t", "en", 3),
    *[(4, generate_prose(60, 1), "en", 1)] * 3,
    (5, generate_prose(60, 1), None, 1),
    (6, "A text that sorts first", "en", 1),
    (6, SENSITIVE_TEXT, "en", 1),
    (None, generate_prose(60, 2), "en", 1),
    (-(2**62), LONG_TEXT, "de", 1),
    (2**62, f"{generate_prose(40, 6)} {LEAKED_TEXT}", "de", 1),
]
IDS = {1, 2, 3, 4, 5, 6, -(2**62), 2**62}

# Expected values per job for (null text, LONG_TEXT). The matches in LONG_TEXT are at the very end.
EXPECTED = {
    jobs.licence_scan: ({"family": "none", "n_notices": 0}, {"family": "proprietary"}),
    jobs.personal_data_scan: ({"n_email": 0, "spans": ""}, {"n_email": 1}),
    jobs.toxicity_scores: ({"predicted": 0, "n_clauses": 0}, {"predicted": 0}),
    jobs.jaccard_join: ({"class_id": 1, "n_links": 0}, {"n_links": 0}),
    jobs.benchmark_leaks: (
        {"contaminated": False, "score": 0},
        {"contaminated": False},
    ),
    jobs.secret_scan: ({"n_assign": 0, "spans": ""}, {"n_assign": 1}),
    jobs.sequence_packing: ({"start": 0, "length": 1}, {"start": 0}),
    jobs.language_id: ({"lang_pred": "und", "score": 0}, {}),
    jobs.quality_rules: (
        {"n_words": 0, "kept": False},
        {"n_words": 150_005, "kept": True},
    ),
    jobs.quality_scores: ({"score": 0, "predicted": 0}, {}),
}


def write_tables(spark, output_dir, keep):
    docs = table(spark, ROWS, "doc_id long, text string, lang string, n_chars long")
    labels = [
        (4, 1, 0),
        (4, 1, 0),
        (5, None, None),
        (6, 1, 0),
        (6, 0, 1),
        (1, 0, 0),
        (None, 1, 1),
    ]
    items = [
        (1, LEAKED_TEXT),
        (1, LEAKED_TEXT),
        (None, LEAKED_TEXT),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    tables = {
        "documents": docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        extra_columns = (
            {"doc_id": F.lit(4)} if name == "benchmark" else {"mark": F.lit(7)}
        )
        output_df = df.withColumns(extra_columns).filter(F.lit(keep))
        output_df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), keep=True)


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"), keep=False)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_one_row_per_doc_id(spark, odd_dir, no_rows_dir, job):
    result_df = job(spark, odd_dir)
    rows = collect_by_key(
        result_df.filter("piece = 0") if "piece" in result_df.columns else result_df,
        "doc_id",
    )
    assert rows.keys() == IDS
    for doc_id, expected in zip((1, -(2**62)), EXPECTED[job]):
        assert {name: rows[doc_id][name] for name in expected} == expected
    empty_df = job(spark, no_rows_dir)
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good, {1, 2, 3}),
        (corpus_pipeline.keep_one_of_each, {5}),
        (corpus_pipeline.keep_uncontaminated, {2**62}),
        (corpus_pipeline.mask_personal_data, set()),
    ],
)
def test_stage_preserves_input_columns(spark, odd_dir, stage, dropped):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    result_df = stage(spark, docs, odd_dir)
    assert result_df.dtypes == docs.dtypes
    rows = collect_by_key(result_df, "doc_id")
    assert rows.keys() == IDS - dropped
    changed_ids = {
        row[0] for row in set(map(tuple, rows.values())) - collect_multiset(docs).keys()
    }
    if stage is corpus_pipeline.mask_personal_data:
        masked = SENSITIVE_TEXT.replace("ann@firm.example", "[EMAIL]")
        assert (changed_ids, rows[6].text, rows[6].n_chars) == (
            {6, -(2**62)},
            masked,
            len(masked),
        )
    else:
        assert (changed_ids, rows[6].text) == (set(), SENSITIVE_TEXT)


def test_pipeline_handles_empty_corpus(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []
