"""Pack tokenised documents into training sequences, splitting only those too long for one.

A single bin-packing plan is computed for the corpus from the histogram of chunk lengths. Spark
numbers the chunks of each length, and a chunk's number determines its position in that plan.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.llm.bin_plan import BinPattern, plan_bins
from musterbook.llm.corpus import documents
from musterbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    iter_slices,
    decode_texts,
)
from musterbook.llm.tokens import ID_TYPE, Encoder
from musterbook.workspace import materialise

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Target bucket size for numbering chunks of one length. Buckets grow once the bucket limit is hit.
_LOT_PIECES, _MOST_LOTS = 256, 1 << 18


@dataclass(frozen=True)
class TokenizerConfig:
    """Settings for the ``tokenizers`` file, the end-of-document (EOS) id and the sequence length.

    If ``vocabulary`` is unset, the byte-level vocabulary in ``TOKENIZER_DIR`` is used. The file
    is read on the driver, so executors do not need access to it.
    """

    vocabulary: str | None = None
    end_id: int = 2
    capacity: int = 1_024

    def definition(self) -> str:
        path = self.vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return Path(path).read_text(encoding="utf-8")


def _tokenize_and_chunk(
    docs: DataFrame, config: TokenizerConfig, with_ids: bool
) -> DataFrame:
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(config.definition())
    capacity = config.capacity
    eos = np.array([config.end_id], ID_TYPE)

    def iter_chunks(batch: pa.RecordBatch, encoder: Encoder) -> Iterator[tuple]:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(decode_texts(batch))
        ):
            ids = np.concatenate([text_ids, eos])
            ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            for chunk_index, (start, end) in enumerate(pairwise([0, *ends])):
                yield doc_id, chunk_index, start, end - start, zlib.crc32(
                    ids[start:end]
                ), ids[start:end]

    def chunk_partition(batches: Batches) -> Iterator[Columns]:
        column_names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
        encoder = None
        for batch in iter_slices(batches):
            encoder = encoder or Encoder(broadcast_definition.value)
            columns = dict(zip(column_names, zip(*iter_chunks(batch, encoder))))
            yield columns | {"ids": [ids.view(np.int32) for ids in columns["ids"]]}

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_partitions(
        docs, chunk_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def _create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *column_names: str
) -> DataFrame:
    """Create an integer lookup table for broadcast joins. Its size depends only on the capacity."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
    )


def _number_chunks_by_length(
    chunks: DataFrame, length_counts: dict[int, int]
) -> DataFrame:
    """Add a zero-based row ``number`` within each chunk length, using hash buckets to avoid skew."""
    bucket_size = max(_LOT_PIECES, sum(length_counts.values()) // _MOST_LOTS)
    bucket_counts = [
        (length, count // bucket_size + 1) for length, count in length_counts.items()
    ]
    bucketed = chunks.join(
        _create_broadcast_table(chunks.sparkSession, bucket_counts, "length", "lots"),
        "length",
    )
    bucketed = bucketed.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), "lots"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("first"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "lot"]).withColumn(
        "number", F.col("first") + rank_in_bucket - 1
    )


def _build_placement_table(
    spark: SparkSession, plan: Sequence[BinPattern]
) -> DataFrame:
    """Map each bin pattern and length to its chunk number range, first sequence and start offset."""
    rows, assigned_counts, sequence_id = [], {}, 0
    for contents, num_bins in plan:
        offset = 0
        for length, chunks_per_bin in contents:
            low = assigned_counts.get(length, 0)
            assigned_counts[length] = low + chunks_per_bin * num_bins
            rows.append(
                (
                    length,
                    low,
                    assigned_counts[length],
                    chunks_per_bin,
                    sequence_id,
                    offset,
                )
            )
            offset += length * chunks_per_bin
        sequence_id += num_bins
    return _create_broadcast_table(
        spark, rows, "length", "low", "high", "each", "sequence", "origin"
    )


def assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length`` columns."""
    length_counts = dict(chunks.groupBy("length").count().collect())
    return (
        _number_chunks_by_length(chunks, length_counts)
        .join(
            _build_placement_table(
                chunks.sparkSession, plan_bins(length_counts, capacity)
            ),
            "length",
        )
        .filter("number >= low AND number < high")
        .selectExpr(
            *chunks.columns,
            "sequence + (number - low) DIV each AS sequence_id",
            "origin + (number - low) % each * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, config: TokenizerConfig = TokenizerConfig(), with_ids: bool = False
) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence.

    Each document is encoded as its token ids plus EOS, so a null or empty text is one token. A
    document longer than a sequence is split into full chunks, with any remainder first. The columns
    are ``doc_id``, the zero-based chunk index ``piece``, its ``start`` and ``length`` in tokens,
    ``ids_crc32`` (the CRC-32 of its token ids as little-endian 32-bit integers), ``ids`` if
    ``with_ids`` is set, a zero-based ``sequence_id``, and a gapless ``offset`` in that sequence.
    Chunks of equal length are placed by ``doc_id`` and ``piece``, regardless of partitioning.
    Invalid rows are handled as in the rest of this package.
    """
    chunks = materialise(_tokenize_and_chunk(documents(docs), config, with_ids))
    return assign_sequences(chunks, config.capacity)


def build_training_sequences(
    docs: DataFrame, config: TokenizerConfig = TokenizerConfig()
) -> DataFrame:
    """Return each ``sequence_id`` with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    return (
        pack_documents(docs, config, with_ids=True)
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
