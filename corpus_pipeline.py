"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id``, treats null text as an
empty string, and returns an empty DataFrame for empty input.

Running ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`` calls ``prepare``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.near_copies import drop_near_duplicates
from musterbook.llm.packing import pack_documents, build_training_sequences
from musterbook.llm.personal_data import redact_documents
from musterbook.llm.quality_rules import drop_low_quality
from musterbook.reporting import report
from musterbook.sources.tables import read_table
from musterbook.sources.versioned import SnapshotTable
from musterbook.workspace import Folder, ScratchSpace, materialise

_SOURCE_NOTE = "source.txt"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data (PII), leaving documents without any unchanged."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in filters:
            previous_docs, docs = docs, scratch.materialise(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialise(final_stage(spark, docs, sf_dir))


def _build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return build_training_sequences(docs)


def _check_resume_source(out: Folder, source: str) -> None:
    """Record the source corpus on the first run, and raise if a resumed run uses another."""
    recorded_source = out.read(_SOURCE_NOTE).decode() if out.glob(_SOURCE_NOTE) else ""
    if not recorded_source:
        out.write(_SOURCE_NOTE, source.encode())
    elif recorded_source != source:
        raise ValueError(
            f"{out.path} holds the stages of {recorded_source}, not of {source}"
        )


def prepare(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint every stage and return the token ids of each sequence.

    Each stage writes a ``SnapshotTable`` to ``out_dir``, alongside a row count report. An
    interrupted run resumes after its last completed stage, so use a new directory if the input
    tables change.
    """
    out = Folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    _check_resume_source(out, Folder(spark, sf_dir).path)
    counts = {"documents": docs.count()}
    for name, stage in (*STAGES[:-1], ("sequences", _build_sequences)):
        table = SnapshotTable(spark, out / name)
        docs = (
            table.read()
            if table.exists()
            else table.publish(stage(spark, docs, sf_dir))
        )
        counts[name] = docs.count()
    report(spark, out_dir, "rows", counts)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out_dir", help="a new folder, or that of a stopped run to finish it"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    prepare(spark, options.data_dir, options.out_dir)


if __name__ == "__main__":
    main()
