"""Detect benchmark items in training documents, including edited or reworded copies.

Rare word n-grams from the items serve as seeds. A join on the seeds yields candidate passages,
and Smith-Waterman alignment scores each candidate against its item.

A seed is rare if its words are unlikely to occur in sequence by chance, given their corpus
frequencies, and if few other items contain it. Using the corpus frequency of the n-gram itself
would hide the worst leaks: those copied most often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.alignment import MATCH, align
from musterbook.llm.corpus import documents, deduplicate_by_doc_id, exclude_doc_ids
from musterbook.llm.lookup import broadcast_bloom_filter
from musterbook.llm.tasks import Columns, to_list_array, map_slices, decode_texts
from musterbook.llm.words import WordBatch
from musterbook.operators.skew import skew_join
from musterbook.workspace import ScratchSpace, materialise

# Passages are batched for alignment, so a document's text is sent once per this many passages.
_PASSAGES_PER_ROW = 64


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for treating a passage as a copy of a benchmark item.

    A seed has ``seed_words`` words and at least ``seed_bits`` of information. The rarer half of an
    item's n-grams are always seeds. The score is the raw alignment score divided by that of a
    verbatim copy, capped at ``full_words`` words so that a long excerpt of a longer item still
    counts. A leak must reach ``min_score`` and the equivalent of ``min_words`` matching words, or
    all the words of a shorter item.

    A passage equivalent to ``excerpt_words`` matching words is a leak regardless of its score. The
    rarest n-gram in every window of that length is a seed, so no such verbatim excerpt is missed.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_score: float = 0.5
    min_words: int = 8
    full_words: int = 100
    excerpt_words: int = 13


def _tokenize_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(decode_texts(batch))
        ngram_starts, ngrams = words.ngrams(seed_words)
        return {
            "item": batch["item"],
            "item_id": batch["item_id"],
            "words": to_list_array(words.hashes, words.bounds),
            "ngrams": to_list_array(
                ngrams, np.searchsorted(ngram_starts, words.bounds)
            ),
        }

    texts = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "text"))
    )
    schema = "item long, item_id long, words array<long>, ngrams array<long>"
    return map_slices(texts, tokenize_batch, schema).filter("size(ngrams) > 0")


def _count_corpus_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences of each benchmark ``word``. The null word holds the corpus total."""
    bloom_filter = broadcast_bloom_filter(items.select(F.explode("words")))

    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes = WordBatch(decode_texts(batch)).hashes
        words, counts = np.unique(
            hashes[bloom_filter.value.passing(hashes)], return_counts=True
        )
        return {"word": [*words.tolist(), None], "uses": np.append(counts, len(hashes))}

    partial_counts = map_slices(
        docs.select("text"), count_words, "word long, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _select_seeds(
    items: DataFrame, counts: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each rare ``seed`` with its ``item``, item ``length``, and first and last position."""
    total_words = counts.filter("word IS NULL").agg(F.sum("uses")).first()[0] or 0
    words = items.selectExpr(
        "item",
        "size(words) AS length",
        "posexplode(arrays_zip(words, ngrams)) AS (place, at)",
    ).selectExpr("item", "length", "place", "at.words AS word", "at.ngrams AS seed")
    item_window = Window.partitionBy("item")
    surprisal = F.log2(F.lit(total_words + 1) / (F.coalesce("uses", F.lit(0)) + 1))
    seed_window = item_window.orderBy("place").rowsBetween(0, config.seed_words - 1)
    offset = max(config.excerpt_words - config.seed_words, 0)
    ahead, behind = (
        item_window.orderBy("place").rowsBetween(i, i + offset) for i in (0, -offset)
    )
    is_excerpt_start = F.col("place") + config.excerpt_words <= F.col("length")
    salt = F.xxhash64("item", "place")
    join = partial(skew_join, spread_by=salt, how="left", may_broadcast=False)
    by_seed = items.select(F.explode(F.array_distinct("ngrams")).alias("seed")).groupBy(
        "seed"
    )
    return (
        join(
            join(words, counts, "word"),
            by_seed.agg(F.count("*").alias("sharers")),
            "seed",
        )
        .withColumn("bits", F.sum(surprisal).over(seed_window) - F.log2("sharers"))
        .dropna(subset="seed")
        .withColumn("run_bits", F.when(is_excerpt_start, F.max("bits").over(ahead)))
        .withColumn("tops_run", F.col("bits") >= F.min("run_bits").over(behind))
        .withColumn("rarer", F.percent_rank().over(item_window.orderBy(F.desc("bits"))))
        .filter(
            (F.col("bits") >= config.seed_bits) | F.expr("rarer <= 0.5 OR tops_run")
        )
        .groupBy("item", "length", "seed")
        .agg(F.min("place").alias("first_place"), F.max("place").alias("last_place"))
    )


def _find_candidate_docs(
    docs: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return documents that may contain a seed, with those ``seeds`` and their ``positions``."""
    bloom_filter = broadcast_bloom_filter(seeds.select("seed"))

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(decode_texts(batch))
        ngram_starts, ngrams = words.ngrams(seed_words)
        hits = bloom_filter.value.passing(ngrams)
        rows = words.rows[ngram_starts[hits]]
        matched_rows, starts = np.unique(rows, return_index=True)
        offsets = np.append(starts, len(hits))
        return {
            "doc_id": batch["doc_id"].take(matched_rows),
            "text": batch["text"].take(matched_rows),
            "seeds": to_list_array(ngrams[hits], offsets),
            "positions": to_list_array(
                ngram_starts[hits] - words.bounds[rows], offsets
            ),
        }

    schema = "doc_id long, text string, seeds array<long>, positions array<long>"
    return map_slices(docs, filter_batch, schema)


def _find_candidate_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the word ranges (``first`` to ``last``) that may contain a copy of an ``item``.

    Each seed hit implies a start position for its item. Hits are bucketed by that position, using
    the item's length as the bucket width. Each bucket forms one passage, padded by the same length
    on both sides to allow for inserted words.
    """
    hits = docs.selectExpr(
        "doc_id", "inline(arrays_zip(seeds, positions)) AS (seed, position)"
    )
    salt = F.xxhash64("doc_id", "position")
    return (
        skew_join(hits, seeds, "seed", spread_by=salt, may_broadcast=False)
        .groupBy(
            "doc_id",
            "item",
            F.expr("floor((position - first_place) / length) AS stretch"),
        )
        .agg(
            F.expr("greatest(min(position - last_place - length), 0) AS first"),
            F.expr("max(position - first_place + 2 * length) AS last"),
        )
    )


def _score_alignments(
    passages: DataFrame, items: DataFrame, docs: DataFrame
) -> DataFrame:
    columns = ("doc_id", "item_id", "item_words", "points", "start", "end")

    def iter_alignments(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = WordBatch(decode_texts(batch))
        starts, ends = words.spans()
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            for passage in batch["passages"][row]:
                item = passage["words"].values.to_numpy()
                first = passage["first"].as_py()
                match = align(
                    item, words.hashes[words.of(row)][first : passage["last"].as_py()]
                )
                offset = words.bounds[row] + first
                span = starts[offset + match.start], ends[offset + match.end - 1]
                yield doc_id, passage["item_id"].as_py(), len(item), match.points, *span

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return dict(zip(columns, zip(*iter_alignments(batch))))

    with_words = skew_join(passages, items.drop("ngrams"), "item", spread_by="doc_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("item", "stretch")
    )
    batched_passages = (
        with_words.withColumn("lot", F.floor(row_number / _PASSAGES_PER_ROW))
        .groupBy("doc_id", "lot")
        .agg(
            F.collect_list(F.struct("item_id", "words", "first", "last")).alias(
                "passages"
            )
        )
        .join(docs.select("doc_id", "text"), "doc_id")
    )
    return map_slices(
        batched_passages, score_batch, ", ".join(f"{name} long" for name in columns)
    )


def find_aligned_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Score each passage that shares a seed with a ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` in code points, ``score`` from 0 to 1,
    and ``leaked``. Case and punctuation are ignored. Duplicate items count once. Items that are
    null or shorter than a seed match nothing, while items with a null id can still match.
    """
    docs = documents(docs)
    with ScratchSpace() as scratch:
        items = scratch.materialise(_tokenize_benchmark(benchmark, config.seed_words))
        counts = scratch.materialise(_count_corpus_words(docs, items))
        seeds = scratch.materialise(_select_seeds(items, counts, config))
        candidates = scratch.materialise(
            _find_candidate_docs(docs, seeds, config.seed_words)
        )
        net_matches = F.col("points") / MATCH
        score = F.least(
            net_matches / F.least("item_words", F.lit(config.full_words)), F.lit(1.0)
        )
        long_enough = net_matches >= F.least("item_words", F.lit(config.min_words))
        leaked = ((score >= config.min_score) & long_enough) | (
            net_matches >= config.excerpt_words
        )
        return materialise(
            _score_alignments(
                _find_candidate_passages(candidates, seeds), items, candidates
            )
            .groupBy("doc_id", "item_id", "start", "end")
            .agg(F.max(score).alias("score"), F.max(leaked).alias("leaked"))
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` leaked and highest ``score``.

    ``item_id``, ``start`` and ``end`` identify the highest-scoring leak, or are null if there is
    none. Ties are broken by lowest item id, then earliest passage. Null and empty texts are clean
    and score 0. Malformed rows are handled as elsewhere in this package.
    """
    leak = F.when(F.col("leaked"), F.struct(-F.col("score"), "item_id", "start", "end"))
    leak_summary = (
        find_aligned_passages(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.max("score").alias("score"),
            F.expr(
                "bigint(size(collect_set(IF(leaked, struct(item_id), NULL)))) AS n_items"
            ),
            F.min(leak).alias("leak"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leak_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "leak IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(score, 0) AS score",
        "leak.item_id",
        "leak.start",
        "leak.end",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a leaked ``benchmark`` item, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_doc_ids(
        docs, find_aligned_passages(docs, benchmark, config).filter("leaked")
    )
