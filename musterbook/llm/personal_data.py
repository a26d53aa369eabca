"""Redact PII and the quasi-identifiers that disclose it (based on Sánchez and Batet, 2016).

The protected entities are the values of direct identifiers. Masking an identifier is not enough
if another term in the text, such as a surname, co-occurs with that entity throughout the corpus.
With probabilities estimated from document frequencies, an entity ``e`` has information content
``-log p(e)``, of which a term ``t`` discloses ``log p(e, t) / (p(e) p(t))``, their pointwise mutual
information (PMI). A term that reaches the disclosure threshold is truncated to its stem if the
stem is guaranteed to stay below the threshold, and is fully redacted otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.corpus import (
    documents,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    exclude_doc_ids,
)
from musterbook.llm.identifiers import (
    CANDIDATE_PATTERN,
    Span,
    find_identifiers,
    rewrite,
)
from musterbook.llm.lookup import broadcast_bloom_filter
from musterbook.llm.tasks import (
    Batches,
    Columns,
    batch_results,
    map_partitions,
    map_slices,
    find_run_bounds,
    iter_slices,
    decode_texts,
)
from musterbook.llm.words import WordBatch
from musterbook.operators.skew import skew_join
from musterbook.workspace import ScratchSpace, materialise

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, replacement: string>>"
)


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for treating a term as a quasi-identifier of an entity.

    A term and an entity co-occur in every document that contains both, at any distance. They must
    co-occur in at least ``min_texts`` distinct texts, to rule out coincidences and duplicates, and
    the term must disclose at least ``max_share`` of the entity's information content. A stem is
    the first ``stem_length`` characters of a term.
    """

    max_share: float = 0.9
    min_texts: int = 3
    stem_length: int = 3


def _is_outside_spans(
    starts: np.ndarray, ends: np.ndarray, spans: list[Span]
) -> np.ndarray:
    """Return a boolean mask of the words in a text that do not overlap any span."""
    is_outside = np.ones(len(starts), bool)
    for span in spans:
        is_outside[
            np.searchsorted(ends, span.start, "right") : np.searchsorted(
                starts, span.end
            )
        ] = False
    return is_outside


def _filter_docs_with_identifiers(docs: DataFrame) -> DataFrame:
    """Return the documents that contain a direct identifier."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], CANDIDATE_PATTERN)
        )
        has_identifier = np.array(
            [bool(find_identifiers(text)) for text in decode_texts(candidates)], bool
        )
        return {
            name: candidates[name].filter(has_identifier) for name in ("doc_id", "text")
        }

    return map_slices(docs, filter_batch, "doc_id long, text string")


def _extract_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return each document's text hash (``digest``) and distinct entity hashes (``entities``)."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = decode_texts(batch)
        entity_sets = (
            {entity for _, entity in find_identifiers(text)} for text in texts
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": [xxhash.xxh3_64_intdigest(text) >> 1 for text in texts],
            "entities": [
                [xxhash.xxh3_64_intdigest(entity) >> 1 for entity in entities]
                for entities in entity_sets
            ],
        }

    return map_slices(
        pii_docs, extract_batch, "doc_id long, digest long, entities array<long>"
    )


def _find_recurring_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Find the entities that occur in at least ``min_texts`` distinct texts.

    Returns one row per ``entity`` and text, with the lowest ``doc_id`` and the number of
    ``copies``. Entities that occur in exactly the same texts have the same quasi-identifiers, so
    only one representative is kept.
    """
    entity_texts = (
        mentions.select("doc_id", "digest", F.explode("entities").alias("entity"))
        .groupBy("entity", "digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    entities = (
        entity_texts.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_docs"),
            F.count("*").alias("texts"),
            F.bit_xor("digest").alias("digests"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy("digests", "entity_docs")
        .agg(F.min("entity").alias("entity"))
        .drop("digests")
    )
    return skew_join(
        entity_texts, entities, "entity", spread_by="digest", may_broadcast=False
    )


def _extract_terms(docs: DataFrame, stem_length: int) -> DataFrame:
    """Return each distinct ``term`` in each document's full text, with its ``stem``."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(decode_texts(batch))
        order = np.lexsort((words.hashes, words.rows))
        first_indices = order[
            find_run_bounds(words.rows[order], words.hashes[order])[:-1]
        ]
        return {
            "doc_id": batch["doc_id"].take(words.rows[first_indices]),
            "term": words.hashes[first_indices],
            "stem": words.stems(stem_length)[first_indices],
        }

    return map_slices(docs, extract_batch, "doc_id long, term long, stem long")


def _count_co_occurrences(co_occurrences: DataFrame, min_texts: int) -> DataFrame:
    """Count documents per entity-term pair that occurs in at least ``min_texts`` distinct texts."""
    return (
        co_occurrences.groupBy("entity", "entity_docs", "term", "stem")
        .agg(F.sum("copies").alias("joint_docs"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= min_texts)
    )


def _compute_document_frequencies(
    docs: DataFrame, pairs: DataFrame, stem_length: int
) -> DataFrame:
    """Compute the document frequency in ``docs`` of each term and stem in ``pairs``."""
    bloom_filter = broadcast_bloom_filter(
        pairs.select(F.explode(F.array("term", "stem")))
    )

    def get_distinct_hashes_per_doc(batch: pa.RecordBatch) -> np.ndarray:
        words = WordBatch(decode_texts(batch))
        hashes = np.concatenate([words.hashes, words.stems(stem_length)])
        matches = bloom_filter.value.passing(hashes)
        hashes = hashes[matches]
        rows = np.tile(words.rows, 2)[matches]
        dedup_keys = hashes + rows
        order = np.argsort(dedup_keys)
        return hashes[order[find_run_bounds(dedup_keys[order])[:-1]]]

    def count_hashes(batches: Batches) -> Iterator[Columns]:
        for hashes in map(
            np.concatenate,
            batch_results(map(get_distinct_hashes_per_doc, iter_slices(batches))),
        ):
            yield dict(zip(("hash", "docs"), np.unique(hashes, return_counts=True)))

    partial_counts = map_partitions(
        docs.select("text"), count_hashes, "hash long, docs long"
    )
    return partial_counts.groupBy("hash").agg(F.sum("docs").alias("docs"))


def _disclosure_threshold(total_docs: int, max_share: float) -> Column:
    return max_share * F.log(total_docs / F.col("entity_docs"))


def _exceeds_disclosure_threshold(
    joint_docs_col: str, total_docs: int, max_share: float
) -> Column:
    """Check whether PMI reaches the threshold, given co-occurrence counts in ``joint_docs_col``."""
    threshold = _disclosure_threshold(total_docs, max_share)
    pmi = F.log(
        total_docs / F.col("entity_docs") * (F.col(joint_docs_col) / F.col("term_docs"))
    )
    return (pmi >= threshold) & (threshold > 0)


def _filter_risky_pairs(
    pairs: DataFrame, doc_freqs: DataFrame, total_docs: int, max_share: float
) -> DataFrame:
    """Keep the pairs that reach the disclosure threshold and add a ``stem_is_safe`` flag."""
    for join_key in ("term", "stem"):
        pair_hash = F.xxhash64("entity", "term")
        pairs = skew_join(
            pairs,
            doc_freqs.toDF(join_key, f"{join_key}_docs"),
            join_key,
            spread_by=pair_hash,
        )
    # Upper bound on the stem's PMI, assuming it co-occurs with the entity as often as possible.
    max_stem_pmi = F.log(total_docs / F.greatest("entity_docs", "stem_docs"))
    return (
        pairs.filter(_exceeds_disclosure_threshold("joint_docs", total_docs, max_share))
        .withColumn(
            "stem_is_safe", max_stem_pmi < _disclosure_threshold(total_docs, max_share)
        )
        .drop("term_docs", "stem_docs")
    )


def _find_quasi_identifiers(
    docs: DataFrame,
    pii_docs: DataFrame,
    config: DisclosureConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each document's quasi-identifiers and ``stem_is_safe`` flags in ``revealing``."""
    mentions = scratch.materialise(_extract_entity_mentions(pii_docs))
    entity_texts = scratch.materialise(
        _find_recurring_entities(mentions, config.min_texts)
    )
    texts = filter_by_doc_ids(pii_docs, entity_texts.select("doc_id").distinct())
    terms = scratch.materialise(_extract_terms(texts, config.stem_length))
    recurring_terms = (
        terms.groupBy("term", "stem").count().filter(F.col("count") >= config.min_texts)
    )
    recurring_terms = scratch.materialise(recurring_terms)
    total_docs = docs.count()

    # PMI falls as document frequency rises, so counts from the PII documents alone rule out most
    # terms, and only the rest need counting over the full corpus. Pairs are also pruned early if
    # the term is too common to reach the threshold even when all the entity's documents contain it.
    doc_freqs = scratch.materialise(
        _compute_document_frequencies(pii_docs, recurring_terms, config.stem_length)
    )
    terms_with_freqs = skew_join(
        terms, doc_freqs.toDF("term", "term_docs"), "term", spread_by="doc_id"
    )
    co_occurrences = terms_with_freqs.join(entity_texts, "doc_id")
    co_occurrences = co_occurrences.filter(
        _exceeds_disclosure_threshold("entity_docs", total_docs, config.max_share)
    )
    pairs = scratch.materialise(_count_co_occurrences(co_occurrences, config.min_texts))
    risky_pairs = scratch.materialise(
        _filter_risky_pairs(pairs, doc_freqs, total_docs, config.max_share)
    )
    if not risky_pairs.isEmpty():
        doc_freqs = scratch.materialise(
            _compute_document_frequencies(docs, risky_pairs, config.stem_length)
        )
        risky_pairs = scratch.materialise(
            _filter_risky_pairs(risky_pairs, doc_freqs, total_docs, config.max_share)
        )

    candidates = co_occurrences.select("digest", "entity", "term")
    terms_by_digest = (
        skew_join(
            candidates,
            risky_pairs,
            ["entity", "term"],
            spread_by="digest",
            may_broadcast=False,
        )
        .groupBy("digest")
        .agg(F.collect_set(F.struct("term", "stem_is_safe")).alias("revealing"))
    )
    doc_digests = mentions.select("doc_id", "digest")
    return skew_join(doc_digests, terms_by_digest, "digest", spread_by="doc_id").drop(
        "digest"
    )


def _find_term_spans(
    text: str, masked_spans: list[Span], quasi_identifiers: list[dict], stem_length: int
) -> list[Span]:
    """Return a redaction span for each quasi-identifier occurrence outside ``masked_spans``."""
    words = WordBatch([text])
    starts, ends = words.spans()
    unsafe_stem_terms = {
        entry["term"] for entry in quasi_identifiers if not entry["stem_is_safe"]
    }
    is_match = np.isin(words.hashes, [entry["term"] for entry in quasi_identifiers])
    is_match &= _is_outside_spans(starts, ends, masked_spans)
    spans = []
    for start, end, term in zip(
        *(array[is_match].tolist() for array in (starts, ends, words.hashes))
    ):
        can_truncate = term not in unsafe_stem_terms and end - start > stem_length
        replacement = (
            f"{text[start : start + stem_length]}*"
            if can_truncate
            else REDACTION_PLACEHOLDER
        )
        spans.append(Span(start, end, TERM_KIND, replacement))
    return spans


def get_redacted_texts(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the redacted ``text`` for each document that contains PII.

    Each span has ``start`` and ``end`` code point offsets into the original text, a ``kind`` and a
    ``replacement``. Direct identifiers are replaced with the name of their kind. A quasi-identifier
    is redacted throughout each document where it co-occurs with its entity, so documents without
    identifiers, including null and empty ones, are omitted. Malformed rows follow the package-wide
    conventions.
    """

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        texts, spans_per_doc = decode_texts(batch), []
        for text, quasi_identifiers in zip(texts, batch["revealing"].to_pylist()):
            spans = [span for span, _ in find_identifiers(text)]
            if quasi_identifiers:
                spans += _find_term_spans(
                    text, spans, quasi_identifiers, config.stem_length
                )
            spans_per_doc.append(sorted(spans))
        return {
            "doc_id": batch["doc_id"],
            "spans": spans_per_doc,
            "text": list(map(rewrite, texts, spans_per_doc)),
        }

    docs = documents(docs)
    with ScratchSpace() as scratch:
        pii_docs = scratch.materialise(_filter_docs_with_identifiers(docs))
        docs_to_redact = pii_docs.join(
            _find_quasi_identifiers(docs, pii_docs, config, scratch), "doc_id", "left"
        )
        return materialise(
            map_slices(
                docs_to_redact,
                redact_batch,
                f"doc_id long, spans {_SPANS_SCHEMA}, text string",
            )
        )


def redact_documents(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return all documents and columns, with ``text`` redacted and any ``n_chars`` updated."""
    docs = deduplicate_by_doc_id(docs)
    redactions = get_redacted_texts(docs, config)
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text")}
    # Alias the input columns by position to avoid name collisions in the join with the redactions.
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    join_condition = F.col(aliases[docs.columns.index("doc_id")]) == F.col("doc_id")
    columns = [
        (
            updated_columns[field.name].cast(field.dataType)
            if field.name in updated_columns
            else F.col(alias)
        )
        for alias, field in zip(aliases, docs.schema)
    ]
    redacted_docs = (
        filter_by_doc_ids(docs, redactions)
        .toDF(*aliases)
        .join(redactions, join_condition)
        .select(columns)
    )
    return exclude_doc_ids(docs, redactions).union(redacted_docs)
