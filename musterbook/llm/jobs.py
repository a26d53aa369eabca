"""Jobs that run each operator on a directory's ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import credentials, identifiers
from musterbook.llm.decontamination import detect_contamination
from musterbook.llm.language import identify_languages, train_language_model
from musterbook.llm.licence_templates import PROPRIETARY
from musterbook.llm.licences import NONE, UNKNOWN, find_licences, train_licence_model
from musterbook.llm.near_copies import cluster_near_duplicates
from musterbook.llm.packing import pack_documents
from musterbook.llm.personal_data import get_redacted_texts
from musterbook.llm.quality_model import score_quality, train_quality_model
from musterbook.llm.quality_rules import apply_quality_rules
from musterbook.llm.toxicity import score_toxicity, train_toxicity_model
from musterbook.sources.tables import read_table

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _build_span_report(
    docs: DataFrame, detections: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts and a digest of the spans of ``kinds``, plus all spans as text.

    ``detections`` holds the ``spans`` of documents that have any. Spans are formatted as
    ``kind:start:end`` and sorted by start, then in the order of ``kinds``, with other kinds last.
    """

    def to_sortable(span: Column) -> Column:
        rank = F.nullif(F.array_position(F.lit(list(kinds)), span["kind"]), F.lit(0))
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            span["start"], F.coalesce(rank, F.lit(len(kinds) + 1)), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(spans, to_sortable))["text"], ",")

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(detections.select("doc_id", "spans"), "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            *(
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in kinds
            ),
            F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
            format_spans(F.col("spans")).alias("spans"),
            (F.size("spans") - F.size(filter_spans(*kinds)))
            .cast("long")
            .alias("n_added"),
        )
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and the spans of its licence notices.

    Known families rank above unknown ones, and licences above a bare reservation of rights, which
    many licensed works also carry. Ties are broken by highest probability, then earliest position.
    """
    docs = read_table(spark, data_dir, "documents")
    family_priority = f"n.family != '{UNKNOWN}', n.family != '{PROPRIETARY}'"
    sort_key = f"struct({family_priority}, n.probability, -n.start, n AS notice)"
    spans = "transform(notices, n -> concat_ws(':', n.family, n.start, n.end))"
    return (
        find_licences(docs, train_licence_model(docs))
        .withColumn(
            "best", F.expr(f"array_max(transform(notices, n -> {sort_key})).notice")
        )
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{NONE}') AS family",
            "best.licence",
            "best.probability",
            "best.similarity",
            "bigint(size(notices)) AS n_notices",
            f"array_join({spans}, ',') AS spans",
        )
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of direct identifiers and terms that could re-identify them."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        docs, get_redacted_texts(docs), identifiers.IDENTIFIER_KINDS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    n_clauses = F.size("clauses").cast("long").alias("n_clauses")
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD, n_clauses
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies, and how many documents it is linked with."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or edited copy of a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return detect_contamination(docs, read_table(spark, data_dir, "benchmark"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of secrets and their associated weaker credential parts."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.collect_list(F.struct("kind", "start", "end")).alias("spans")
    detections = credentials.find_credentials(docs).groupBy("doc_id").agg(spans)
    return _build_span_report(docs, detections, credentials.STRONG_KINDS)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules certified for its language."""
    docs = read_table(spark, data_dir, "documents")
    return apply_quality_rules(docs, read_table(spark, data_dir, "labels")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "stratum"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)
