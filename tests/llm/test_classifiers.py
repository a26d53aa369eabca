"""Tests for the language and quality models, evaluated on held-out documents."""

import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.llm import jobs, regression
from musterbook.llm.language import identify_languages, train_language_model
from musterbook.llm.quality_model import score_quality, train_quality_model
from musterbook.llm.regression import Ftrl, fit_temperature, softmax
from tests.llm.support import SYLLABLES, corpus, create_labels_df, generate_prose
from tests.support import collect_by_key, read_parquet_rows, table


@pytest.mark.parametrize(
    ("job", "source", "label", "answer", "fold", "accuracy"),
    [
        (jobs.language_id, "documents", "lang", "lang_pred", (4, 2), 0.98),
        (jobs.quality_scores, "labels", "quality", "predicted", (5, 0), 0.95),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", (5, 0), 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, typical_dir, tmp_path, job, source, label, answer, fold, accuracy
):
    rows = collect_by_key(job(spark, typical_dir), "doc_id")
    held_out = {
        key for key in rows if zlib.crc32(str(key).encode()) % fold[0] == fold[1]
    }
    assert {key for key, row in rows.items() if row.held_out} == held_out
    true_labels = {
        row["doc_id"]: row[label] for row in read_parquet_rows(typical_dir, source)
    }
    assert (
        mean(
            rows[key][answer] == true_labels[key]
            for key in held_out & true_labels.keys()
        )
        >= accuracy
    )
    assert all(0 <= row.score <= 1 for row in rows.values())

    for name in ("documents", "labels"):
        input_df = spark.read.parquet(f"{typical_dir}/{name}.parquet")
        if name == source:
            wrong_label = F.lit("xx") if label == "lang" else 1 - F.col(label)
            is_held_out = F.col("doc_id").isin(list(held_out))
            input_df = input_df.withColumn(
                label, F.when(is_held_out, wrong_label).otherwise(F.col(label))
            )
        input_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    rerun_scores = {
        row.doc_id: row.score for row in job(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {key: row.score for key, row in rows.items()}, abs=1e-6
    )


def test_identifies_rare_language_with_small_sample_and_multiple_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(regression, "SHARD_BYTES", 10_000)
    # Synthetic languages with disjoint syllable sets.
    syllables_by_lang = {
        "aa": SYLLABLES[:35],
        "bb": SYLLABLES[35:],
        "cc": list("山川田中木水火"),
    }
    langs = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 12
    rows = [
        (n, generate_prose(40, n, syllables_by_lang[lang]), lang)
        for n, lang in enumerate(langs)
    ]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    model = train_language_model(docs, max_examples=120)
    test_texts = [
        generate_prose(15, -1, syllables) for syllables in syllables_by_lang.values()
    ] + ["12 + 3", "\N{GRINNING FACE}"]
    predictions = sorted(identify_languages(corpus(spark, test_texts), model).collect())
    assert [row.lang_pred for row in predictions] == [*syllables_by_lang, "und", "und"]


def test_shard_averaged_subword_embeddings_detect_low_quality_text(spark, monkeypatch):
    monkeypatch.setattr(regression, "SHARD_BYTES", 30_000)

    def generate_text(n):
        """Generate synthetic prose, corrupted with symbols when ``n`` is even."""
        return (
            generate_prose(40, n)
            if n % 2
            else generate_prose(40, n).replace(" ", " | " if n % 4 else "$$ ")
        )

    docs = corpus(spark, [generate_text(n) for n in range(200)])
    model = train_quality_model(
        docs, create_labels_df(spark, "quality", [n % 2 for n in range(200)])
    )
    scored = score_quality(
        corpus(spark, {n: generate_text(n) for n in range(200, 240)}), model
    ).collect()
    assert all(abs(row.score - row.doc_id % 2) < 0.2 for row in scored)
    forward_pass_probs = softmax(
        model.embed([generate_text(row.doc_id) for row in scored]) @ model.output.T
    )
    assert [row.score for row in scored] == pytest.approx(
        forward_pass_probs[:, 1], abs=1e-4
    )


def test_l1_penalty_removes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 3
    rows = [
        np.append(label, 3 + rng.choice(2_000, 5, replace=False)) for label in labels
    ]
    examples = [(features, np.ones(6, np.float32)) for features in rows]
    active_features, weights = Ftrl(l1=2.0).fit(examples, labels, 3)
    assert (active_features.tolist(), weights.argmax(axis=1).tolist()) == (
        [0, 1, 2],
        [0, 1, 2],
    )
    assert len(Ftrl(l1=0.0).fit(examples, labels, 3)[0]) > 1_000


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
