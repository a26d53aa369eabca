"""Two exact Jaccard bounds that resolve large MinHash buckets without enumerating their pairs.

Pages from one site share a template, and therefore many MinHash values, without being duplicates.
They split into *candidate groups* (the ``clan`` column), with no links between groups. Copies of a
page that differ only in a date or a name are all linked. They form a *clique*, whose link count
follows from its size. Finding either is linear in the number of words in the bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.shingles import compute_shingle_sets
from musterbook.llm.tasks import Columns, to_list_array, map_slices, decode_texts
from musterbook.operators.components import connected_components
from musterbook.operators.skew import skew_join
from musterbook.workspace import ScratchSpace

# Texts sampled per group to compute its centroid. A poor centroid affects speed, not results.
_CENTROID_SAMPLE_SIZE = 15


def extract_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_id``, ``copies`` and distinct ``shingles`` of each text."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = compute_shingle_sets(decode_texts(batch), shingle_words)
        shingles = to_list_array(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        return {
            "doc_id": batch["doc_id"],
            "copies": batch["copies"],
            "shingles": shingles,
        }

    schema = "doc_id long, copies long, shingles array<long>"
    return map_slices(texts.select("doc_id", "copies", "text"), shingle_batch, schema)


def find_candidate_groups(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``doc_id`` and group id (``clan``) of each set that may be linked to another.

    Uses prefix filtering (Chaudhuri et al., 2006). Each set is sorted by descending document
    frequency. Linked sets share at least a ``threshold`` fraction of either set, so their rarest
    shared shingle lies at least that far down both lists. Groups are the connected components
    formed by the shingles at or past that position.
    """
    postings = shingle_sets.select(
        "doc_id", F.size("shingles").alias("size"), "shingles"
    ).select("doc_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_holder"))
        .filter("holders > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    )
    edges = (
        skew_join(
            postings,
            shared_shingles,
            "shingle",
            spread_by="doc_id",
            may_broadcast=False,
        )
        .withColumn("place", rank)
        .filter(F.col("place") / F.col("size") >= threshold)
        .selectExpr("doc_id AS a", "first_holder AS b")
    )
    return connected_components(edges).selectExpr("node AS doc_id", "component AS clan")


def _compute_centroids(shingle_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group's centroid (``centre``): shingles in a majority of its sampled texts."""
    group_window = Window.partitionBy("clan")
    sampled_docs = (
        groups.withColumn(
            "turn", F.row_number().over(group_window.orderBy(F.xxhash64("doc_id")))
        )
        .filter(F.col("turn") <= _CENTROID_SAMPLE_SIZE)
        .withColumn("voters", F.count("*").over(group_window))
    )
    return (
        shingle_sets.join(sampled_docs, "doc_id")
        .select("clan", "voters", F.explode("shingles").alias("shingle"))
        .groupBy("clan", "voters", "shingle")
        .count()
        .filter("2 * count > voters")
        .groupBy("clan")
        .agg(F.collect_list("shingle").alias("centre"))
    )


def find_cliques(
    shingle_sets: DataFrame, groups: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Find texts close enough to their group's centroid that every pair must be linked.

    Returns each text's ``doc_id``, the lowest id in its clique as ``root``, and its number of
    ``links`` to the documents of the clique's other texts.

    A set's surplus is its overlap with the centroid minus half the centroid's size. Two sets
    overlap by at least the sum of their surpluses, so if each satisfies
    ``surplus / (size - surplus) >= threshold``, their Jaccard similarity meets the threshold.
    """
    surplus = F.size(F.array_intersect("shingles", "centre")) - F.size("centre") / 2
    members = shingle_sets.join(groups, "doc_id")
    centroids = _compute_centroids(shingle_sets, groups)
    nearby = scratch.materialise(
        skew_join(members, centroids, "clan", spread_by="doc_id", may_broadcast=False)
        .filter(surplus / (F.size("shingles") - surplus) >= threshold)
        .select("doc_id", "clan", "copies")
    )
    stats = nearby.groupBy("clan").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("docs")
    )
    cliques = skew_join(nearby, stats, "clan", spread_by="doc_id")
    return scratch.materialise(
        cliques.selectExpr("doc_id", "root", "docs - copies AS links")
    )
