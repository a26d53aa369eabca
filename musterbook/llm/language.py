"""Language identification: sparse softmax regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.corpus import documents, sample
from musterbook.llm.regression import (
    Ftrl,
    SparseRows,
    fit_temperature,
    fit_in_shards,
    softmax,
)
from musterbook.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_slices,
    matrix_to_list_array,
    iter_slices,
    decode_texts,
)
from musterbook.llm.words import LETTERS, CharacterBatch
from musterbook.workspace import ScratchSpace

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 4)
FEATURE_BITS = 20
# More distinct labels than real languages indicates that the wrong label column was passed.
MAX_LANGUAGES = 10_000
_CALIBRATION_MODULUS = 5


def _count_ngrams(characters: CharacterBatch) -> SparseRows:
    ngrams = characters.ngrams(LETTERS, NGRAM_SIZES)
    buckets = ((rows, hashes >> (32 - FEATURE_BITS)) for rows, hashes in ngrams)
    return SparseRows.count(len(characters.bounds) - 1, FEATURE_BITS, buckets)


def _compute_tf_idf(characters: CharacterBatch, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF rows with sublinear (logarithmic) term frequencies."""
    counts = _count_ngrams(characters)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return replace(counts, values=values / norms[counts.rows])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier.

    ``slots`` maps each hashed n-gram to a row of ``weights``. Most map to the zero row.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, characters: CharacterBatch) -> np.ndarray:
        rows = _compute_tf_idf(characters, self.idf)
        reindexed = replace(rows, features=self.slots[rows.features].astype(np.intp))
        return reindexed.times(self.weights) / self.temperature


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in iter_slices(batches):
            np.add.at(
                doc_freqs,
                _count_ngrams(CharacterBatch(decode_texts(batch))).features,
                1,
            )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    counts = (
        map_partitions(
            docs.select("text"), count_doc_freqs, "feature long, holders long"
        )
        .groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << FEATURE_BITS)
    doc_freqs[counts["feature"].to_numpy()] = counts["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _calibrate_temperature(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        logits = broadcast_model.value.logits(CharacterBatch(decode_texts(batch)))
        return {"label": batch["label"], "logits": matrix_to_list_array(logits)}

    scored = map_slices(
        examples, score_batch, "label long, logits array<double>"
    ).toArrow()
    logits = scored["logits"].combine_chunks().flatten().to_numpy()
    labels = scored["label"].to_numpy()
    temperature = fit_temperature(logits.reshape(-1, len(model.languages)), labels)
    return replace(model, temperature=temperature)


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    *,
    max_examples: int = 10_000,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on the column named by ``label``, ignoring null labels.

    Document frequencies are counted over all labelled documents. Weights are fitted on a
    class-balanced sample of at most ``max_examples``, of which 20% is held out for temperature
    calibration. A model trained without any labels predicts ``und`` for every text.
    """
    labelled = (
        documents(docs, label)
        .toDF("doc_id", "text", "language")
        .dropna(subset="language")
    )
    labelled = labelled.withColumn("language", F.col("language").cast("string"))
    label_stats = labelled.groupBy("language").agg(
        F.count("*").alias("size"), F.min("doc_id")
    )
    label_rows = sorted(label_stats.limit(MAX_LANGUAGES + 1).collect())
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    slots = np.zeros(1 << FEATURE_BITS, np.int32)
    if not label_rows:
        return LanguageModel(
            (), np.ones(len(slots), np.float32), slots, np.zeros((1, 1))
        )
    languages, sizes, first_ids = zip(*label_rows)
    idf = _compute_idf(labelled, sum(sizes))

    def fit_shard(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = (
            _compute_tf_idf(CharacterBatch(decode_texts(batch)), idf)
            for batch in iter_slices([shard])
        )
        examples = [example for part in rows for example in part.examples()]
        return optimiser.fit(examples, shard["label"].to_numpy(), len(languages))

    label_index = F.array_position(F.lit(list(languages)), F.col("language")) - 1
    # Always train on the first document of each language so that sampling never drops a language.
    is_first = F.col("doc_id").isin(*first_ids)
    bucket = F.pmod(
        F.xxhash64("doc_id", "language"),
        F.get(F.lit(list(sizes)), label_index.cast("int")),
    )
    balanced = labelled.filter(
        is_first | (bucket < 0.9 * max_examples / len(languages))
    )
    held_out = ~is_first & (F.xxhash64("doc_id", "label") % _CALIBRATION_MODULUS == 0)
    with ScratchSpace() as scratch:
        keys = balanced.select("doc_id", label_index.alias("label"))
        examples = scratch.materialise(sample(labelled, keys, max_examples))
        features, weights = fit_in_shards(
            examples.filter(~held_out), fit_shard, len(languages)
        )
        slots[features] = np.arange(1, len(features) + 1)
        model = LanguageModel(languages, idf, slots, np.pad(weights, ((1, 0), (0, 0))))
        return _calibrate_temperature(model, examples.filter(held_out))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its predicted language ``lang_pred`` and probability ``score``.

    Texts without letters, including null and empty texts, get ``und`` with a score of 0. Ties go
    to the language that sorts first. Malformed rows are handled as elsewhere in this package.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        characters = CharacterBatch(decode_texts(batch))
        languages = broadcast_model.value.languages
        probabilities = softmax(broadcast_model.value.logits(characters))
        is_classifiable = characters.have(r"\p{L}") & bool(languages)
        labels = np.array([*languages, UNDETERMINED], object)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[
                np.where(is_classifiable, probabilities.argmax(axis=1), -1)
            ],
            "score": probabilities.max(axis=1) * is_classifiable,
        }

    return map_slices(
        documents(docs), predict_batch, "doc_id long, lang_pred string, score double"
    )
