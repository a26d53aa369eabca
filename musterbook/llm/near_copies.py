"""A Jaccard self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

1. Documents with the same shingle set are deduplicated into one *text*, keyed by their lowest id.
2. Each tree sorts the texts by MinHash label, so a bucket (a trie node) is a contiguous row range.
3. Texts in the same bucket are candidates. The prefix is shortened until a link exactly at the
   threshold meets the target recall, so per-link recall is independent of the rest of the corpus.
4. Candidates are compared exactly, in tiles of bounded size. A tile returns a link count and one
   edge per text, so the pairs of a large near-duplicate cluster are never materialised as rows.

A skewed bucket that would fill many tiles is first split using the exact bounds in ``crowds``:
each candidate group gets its own branch, and texts in a clique are not compared with each other.

Counting links requires every tile. Clustering alone needs far fewer: in a large bucket each block
is paired only with adjacent blocks, which connects most of the bucket into one *core* component.
Only the texts left outside the core are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.corpus import (
    documents,
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    exclude_doc_ids,
)
from musterbook.llm.crowds import find_candidate_groups, find_cliques, extract_shingles
from musterbook.llm.shingles import (
    DIGIT_BITS,
    DIGITS,
    get_label_prefixes,
    compute_shingle_sets,
    compute_jaccard_similarities,
    compute_minhash_labels,
)
from musterbook.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_partitions,
    map_slices,
    matrix_to_list_array,
    iter_slices,
    decode_texts,
)
from musterbook.operators.components import connected_components
from musterbook.operators.skew import skew_join
from musterbook.workspace import ScratchSpace, materialise

_TILE_KEYS = ("anchor", "low", "high")
_ALL_BLOCKS_EXPR = "sequence(0, blocks - 1)"
_ADJACENT_BLOCKS_EXPR = (
    "array_distinct(array(pmod(block - 1, blocks), block, pmod(block + 1, blocks)))"
)
_ALL_TREES = -1


@dataclass(frozen=True)
class LshForestConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    ``recall`` is the minimum probability of finding each link between distinct texts.
    ``block_texts`` and ``block_shingles`` bound one side of a tile, and a bucket of more than
    ``crowd_blocks`` blocks is split first. These three partition the work without losing links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    block_texts: int = 1_000
    block_shingles: int = 250_000
    crowd_blocks: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees < 64):
            raise ValueError(
                "the threshold must be in (0, 1], and the trees from 1 to 63"
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def chance(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two texts share a ``depth``-digit prefix in some tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def depth(self) -> int:
        """Return the longest prefix length that meets the recall at and above the threshold."""
        depths = range(1, DIGITS + 1)
        return max(
            depth
            for depth in depths
            if self.chance(self.threshold, depth) >= self.recall
        )


def _compute_signatures(docs: DataFrame, config: LshForestConfig) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = compute_shingle_sets(decode_texts(batch), config.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            "size": [len(shingles) for shingles in shingle_sets],
            "labels": matrix_to_list_array(
                compute_minhash_labels(shingle_sets, config.trees)
            ),
        }

    return map_slices(
        docs,
        compute_batch_signatures,
        "doc_id long, digest binary, size long, labels array<long>",
    )


def _build_prefix_trees(texts: DataFrame, depth: int) -> DataFrame:
    """Build the sorted prefix trees, pruning texts whose ``depth``-digit prefix is unique."""

    def prune_singletons(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            prefixes = get_label_prefixes(batch["label"].to_numpy(), depth)
            # Keep the first and last rows, since their neighbours are in another batch.
            same_prefix = np.concatenate(
                [[True], prefixes[1:] == prefixes[:-1], [True]]
            )
            pruned_batch = batch.filter(same_prefix[1:] | same_prefix[:-1])
            yield dict(zip(pruned_batch.column_names, pruned_batch.columns))

    sort_keys = ("tree", "label", "doc_id")
    leaves = texts.select(
        "doc_id", "size", F.posexplode("labels").alias("tree", "label")
    )
    sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_partitions(
        sorted_leaves, prune_singletons, "doc_id long, size long, tree int, label long"
    )


def _label_prefix(depth: int) -> Column:
    return F.shiftright("label", (DIGITS - depth) * DIGIT_BITS)


def _find_neighbourhoods(prefix_trees: DataFrame, depth: int) -> DataFrame:
    """Return the members of the buckets at ``depth`` that contain more than one text.

    Near duplicates collide in many trees. Buckets with the same lowest id, their ``anchor``, are
    merged so that a text is shuffled once for all of them; ``trees`` is a bitmask of their trees.
    """
    entries = prefix_trees.withColumn("node", _label_prefix(depth))
    shared_buckets = (
        entries.groupBy("tree", "node")
        .agg(
            F.min("doc_id").alias("anchor"),
            (F.min("doc_id") != F.max("doc_id")).alias("forks"),
        )
        .filter("forks")
    )
    return (
        skew_join(entries, shared_buckets, ["tree", "node"], spread_by="doc_id")
        .groupBy("anchor", "doc_id", "size")
        .agg(F.expr("bit_or(shiftleft(1L, tree)) AS trees"))
    )


def _compute_num_blocks(
    num_texts: Column, num_shingles: Column, config: LshForestConfig
) -> Column:
    fill_ratio = F.greatest(
        num_texts / config.block_texts, num_shingles / config.block_shingles
    )
    return F.least(F.ceil(fill_ratio), num_texts)


def _split_skewed_buckets(
    prefix_trees: DataFrame,
    candidates: DataFrame,
    config: LshForestConfig,
    count_links: bool,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed buckets by candidate group, returning the new trees and the groups' cliques.

    Ungrouped texts are dropped from skewed buckets. Cliques are needed only to count links.
    """
    cliques = candidates.selectExpr("doc_id", "doc_id AS root", "0L AS links").limit(0)
    entries = prefix_trees.withColumn("node", _label_prefix(config.depth()))
    bucket_keys = ["tree", "node"]
    is_skewed = (
        _compute_num_blocks(F.count("*"), F.sum("size"), config) > config.crowd_blocks
    )
    skewed_buckets = (
        entries.groupBy(bucket_keys).agg(is_skewed.alias("crowded")).filter("crowded")
    )
    skewed_buckets = scratch.materialise(skewed_buckets)
    if skewed_buckets.isEmpty():
        return prefix_trees, cliques

    entries = scratch.materialise(
        skew_join(entries, skewed_buckets, bucket_keys, spread_by="doc_id", how="left")
    )
    texts = filter_by_doc_ids(
        candidates, entries.filter("crowded").select("doc_id").distinct()
    )
    shingle_sets = scratch.materialise(extract_shingles(texts, config.shingle_words))
    candidate_groups = find_candidate_groups(shingle_sets, config.threshold)
    if count_links:
        cliques = find_cliques(
            shingle_sets, candidate_groups, config.threshold, scratch
        )
    # XORing every label in a group with the same hash preserves their shared prefixes.
    label_expr = "IF(crowded, label ^ xxhash64(clan), label) AS label"
    split_trees = scratch.materialise(
        entries.join(candidate_groups, "doc_id", "left")
        .filter("crowded IS NULL OR clan IS NOT NULL")
        .selectExpr("doc_id", "size", "tree", label_expr)
    )
    scratch.release(prefix_trees, entries, shingle_sets)
    return split_trees, cliques


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "anchor"), num_blocks_col)


def _assign_blocks(members: DataFrame, config: LshForestConfig) -> DataFrame:
    """Hash each text to a ``block`` of its neighbourhood, to compare with the first ``blocks``.

    Texts flagged ``in_core`` need not be compared with each other. They are assigned the last
    blocks, and are dropped if the neighbourhood has no other texts.
    """

    def count_blocks(condition: Column) -> Column:
        return _compute_num_blocks(
            F.count_if(condition), F.sum(F.col("size") * condition.cast("int")), config
        )

    in_core = F.col("in_core")
    non_core_blocks = F.col("rest")
    block_counts = (
        members.groupBy("anchor")
        .agg(
            count_blocks(in_core).alias("inside"), count_blocks(~in_core).alias("rest")
        )
        .filter("inside > 0 OR rest > 1")
    )
    block_columns = {
        "block": F.when(in_core, non_core_blocks + _hash_to_block("inside")).otherwise(
            _hash_to_block("rest")
        ),
        "blocks": F.when(in_core, non_core_blocks).otherwise(
            non_core_blocks + F.col("inside")
        ),
    }
    return (
        skew_join(members, block_counts, "anchor", spread_by="doc_id", how="left")
        .fillna({"inside": 0, "rest": 1})
        .filter(non_core_blocks > 0)
        .withColumns(block_columns)
    )


def _replicate_to_tiles(blocked_texts: DataFrame, target_blocks_expr: str) -> DataFrame:
    """Replicate each text to one tile per target block. A tile holds one block or a pair."""
    return (
        blocked_texts.withColumn("other", F.explode(F.expr(target_blocks_expr)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "copies", "trees", "labels", "text")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )


def _build_non_core_tiles(
    member_components: DataFrame, candidates: DataFrame, config: LshForestConfig
) -> DataFrame:
    """Build tiles for all pairs in each neighbourhood, except within its largest ``component``.

    Texts outside that core get the first blocks, and the core is compared only with those. Each
    ``doc_id`` is replaced by its component id, so the resulting links connect components.
    """
    cores = (
        member_components.groupBy("anchor", "component")
        .count()
        .groupBy("anchor")
        .agg(F.max(F.struct("count", "component"))["component"].alias("core"))
    )
    members = skew_join(member_components, cores, "anchor", spread_by="doc_id")
    blocked_texts = _assign_blocks(
        members.withColumn("in_core", F.expr("component = core")), config
    )
    overrides = {"doc_id": F.col("component"), "trees": F.lit(_ALL_TREES).cast("long")}
    return _replicate_to_tiles(
        blocked_texts.join(candidates, "doc_id").withColumns(overrides),
        _ALL_BLOCKS_EXPR,
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_first_shared_tree(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray, depth: int
) -> np.ndarray:
    """Return each pair's first tree with a shared ``depth``-digit prefix, else the tree count."""
    prefixes = np.pad(get_label_prefixes(labels, depth), ((0, 0), (0, 1)))
    first_tree = np.empty(len(src), np.int64)
    for start in range(0, len(src), 8_192):
        chunk = slice(start, start + 8_192)
        first_tree[chunk] = (prefixes[src[chunk]] == prefixes[dst[chunk]]).argmax(
            axis=1
        )
    return first_tree


def _verify_tile_pairs(
    tile: pa.RecordBatch, config: LshForestConfig, depth: int
) -> Columns:
    """Find the new links in a tile, counting each only in the first bucket its texts share."""
    doc_ids, copy_counts, blocks, tree_masks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block", "trees")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    shingle_sets = [
        shingles
        for batch in iter_slices([tile])
        for shingles in compute_shingle_sets(decode_texts(batch), config.shingle_words)
    ]
    similarity = compute_jaccard_similarities(shingle_sets, left, right)
    rows, columns = np.nonzero(similarity >= config.threshold)
    src, dst = left[rows], right[columns]

    labels = tile["labels"].flatten().to_numpy().reshape(len(doc_ids), -1)
    is_new = (
        tree_masks[src] >> _find_first_shared_tree(labels, src, dst, depth)
    ) & 1 == 1
    is_new &= (src < dst) | (low != high)
    src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copy_counts[dst], len(doc_ids)) + np.bincount(
        dst, copy_counts[src], len(doc_ids)
    )
    linked_indices = np.flatnonzero(link_counts)
    return {
        "doc_id": doc_ids[linked_indices],
        "root": doc_ids[_find_component_roots(len(doc_ids), src, dst)[linked_indices]],
        "links": link_counts[linked_indices].astype(np.int64),
    }


def _find_new_links(tiles: DataFrame, config: LshForestConfig, depth: int) -> DataFrame:
    def verify_partition(batches: Batches) -> Iterator[Columns]:
        return (
            _verify_tile_pairs(tile, config, depth)
            for tile in iter_groups(batches, _TILE_KEYS)
        )

    return map_partitions(tiles, verify_partition, "doc_id long, root long, links long")


def _search_forest(
    prefix_trees: DataFrame,
    cliques: DataFrame,
    candidates: DataFrame,
    target_blocks_expr: str,
    config: LshForestConfig,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the links found and the members of neighbourhoods with uncompared block pairs.

    Each link row has a text's ``doc_id``, a partial count of its ``links``, and a ``root`` that
    those links connect it to.
    """
    clique_members = cliques.selectExpr("doc_id", "true AS in_core")
    members = _find_neighbourhoods(prefix_trees, config.depth()).join(
        clique_members, "doc_id", "left"
    )
    members = _assign_blocks(
        scratch.materialise(members.fillna({"in_core": False})), config
    )
    tiles = _replicate_to_tiles(members.join(candidates, "doc_id"), target_blocks_expr)
    links = scratch.materialise(_find_new_links(tiles, config, config.depth()))
    pending_members = members.filter(f"size({target_blocks_expr}) < blocks").select(
        "anchor", "doc_id", "size"
    )
    return cliques.unionByName(links), pending_members


def _compute_components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("doc_id AS a", "root AS b")
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _merge_remaining_components(
    components: DataFrame,
    crowds: DataFrame,
    candidates: DataFrame,
    config: LshForestConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge ``components`` connected by links that the initial search skipped.

    ``crowds`` holds the members of neighbourhoods with uncompared block pairs.
    """
    component_id = F.coalesce("component", "doc_id")
    member_components = crowds.join(components, "doc_id", "left").withColumn(
        "component", component_id
    )
    member_components = scratch.materialise(member_components)
    if member_components.isEmpty():
        return components
    tiles = _build_non_core_tiles(member_components, candidates, config)
    merges = _compute_components(_find_new_links(tiles, config, DIGITS))
    component_mapping = merges.selectExpr("doc_id AS component", "component AS merged")
    return (
        skew_join(
            components, component_mapping, "component", spread_by="doc_id", how="left"
        )
        .selectExpr("doc_id", "coalesce(merged, component) AS component")
        .unionByName(merges)
        .distinct()
    )


def _propagate_to_documents(
    signatures: DataFrame, texts: DataFrame, components: DataFrame, links: DataFrame
) -> DataFrame:
    """Propagate each text's cluster id and link count to all documents with the same digest."""
    degrees = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    cluster_ids = components.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    clusters_by_digest = (
        texts.join(degrees, "doc_id", "left")
        .join(
            skew_join(components, cluster_ids, "component", spread_by="doc_id"),
            "doc_id",
            "left",
        )
        .filter("copies > 1 OR class_id IS NOT NULL")
        .selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    doc_digests = signatures.select("doc_id", "digest")
    return skew_join(
        doc_digests, clusters_by_digest, "digest", spread_by="doc_id", how="left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    config: LshForestConfig = LshForestConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` and, with ``count_links``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingles reaches the threshold.
    ``n_links`` counts linked documents, including exact duplicates. A cluster is a connected
    component of the link graph, and ``class_id`` is its lowest ``doc_id``. Words are split on
    whitespace and compared case-insensitively. A text shorter than a shingle matches only texts
    with the same words. A null or blank text forms a singleton cluster. Irregular input rows are
    handled by ``documents``, as elsewhere in this package.
    """
    docs = documents(docs)
    with ScratchSpace() as scratch:
        signatures = scratch.materialise(_compute_signatures(docs, config))
        texts = scratch.materialise(
            signatures.filter("size > 0")
            .groupBy("digest", "size", "labels")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        prefix_trees = scratch.materialise(_build_prefix_trees(texts, config.depth()))
        candidate_docs = filter_by_doc_ids(
            docs, prefix_trees.select("doc_id").distinct()
        )
        candidates = scratch.materialise(
            candidate_docs.join(texts.drop("digest", "size"), "doc_id")
        )
        prefix_trees, cliques = _split_skewed_buckets(
            prefix_trees, candidates, config, count_links, scratch
        )
        target_blocks_expr = _ALL_BLOCKS_EXPR if count_links else _ADJACENT_BLOCKS_EXPR
        links, pending_members = _search_forest(
            prefix_trees, cliques, candidates, target_blocks_expr, config, scratch
        )
        components = _compute_components(links)
        if not count_links:
            components = _merge_remaining_components(
                components, pending_members, candidates, config, scratch
            )
        scratch.release(prefix_trees, candidates)

        clusters = _propagate_to_documents(signatures, texts, components, links)
        return materialise(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, config: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """All columns of the document with the lowest id in each class of near copies."""
    docs = deduplicate_by_doc_id(docs)
    clusters = cluster_near_duplicates(docs, config, count_links=False)
    return exclude_doc_ids(docs, clusters.filter("doc_id != class_id"))
