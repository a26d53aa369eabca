"""End-to-end tests for the five-stage corpus pipeline. All texts and addresses are synthetic."""

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from musterbook.sources.versioned import SnapshotTable
from tests.llm.support import corpus, create_labels_df, generate_prose
from tests.support import collect_by_key, table

ITEM = generate_prose(30, 0)
ORIGINAL = generate_prose(200, 1)
TEXTS = [
    " ".join([ORIGINAL] * 3),
    ORIGINAL,
    ORIGINAL.replace(ORIGINAL.split()[100], "changed"),
    f"{generate_prose(80, 2)} {ITEM}",
    f"{generate_prose(80, 3)} Ring +1 (202) 555-0143 now.",
    generate_prose(80, 4),
    generate_prose(20, 5),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": corpus(spark, TEXTS).withColumn("lang", F.lit("en")),
        "labels": create_labels_df(spark, "quality", [0, 1]),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def kept_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    retained_texts = {
        1: ORIGINAL,
        4: TEXTS[4].replace("+1 (202) 555-0143", "[PHONE]"),
        5: TEXTS[5],
    }
    return {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in retained_texts.items()
    }


def test_each_stage_processes_previous_stage_output(spark, data_dir, kept_ids):
    packed = collect_by_key(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert {doc_id: row.ids_crc32 for doc_id, row in packed.items()} == {
        doc_id: zlib.crc32(np.array(ids, "<u4")) for doc_id, ids in kept_ids.items()
    }


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, kept_ids, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    out_dir = str(tmp_path)

    def fail_while_writing(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", F.raise_error("stopped").cast("string"))

    def inject_stage_failure(name):
        patched_stages = dict(stages) | {name: fail_while_writing}
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(patched_stages.items()))

    inject_stage_failure("near_duplicates")
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.prepare(spark, data_dir, out_dir)
    inject_stage_failure("quality_rules")
    corpus_pipeline.main([data_dir, out_dir])

    assert kept_ids == {
        doc_id: row.ids[start:end]
        for row in SnapshotTable(spark, f"{out_dir}/sequences").read().collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        )
    }
    [report_path] = tmp_path.glob("rows-*.json")
    assert list(json.loads(report_path.read_text()).values())[:5] == [7, 5, 4, 3, 3]


def test_rejects_checkpoints_from_different_corpus(spark, data_dir, tmp_path):
    (tmp_path / "source.txt").write_text("file:/another/corpus")
    with pytest.raises(ValueError, match="another/corpus"):
        corpus_pipeline.prepare(spark, data_dir, str(tmp_path))
