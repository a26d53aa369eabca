"""Tests for the Jaccard join against a brute-force reference. All texts and edits are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from musterbook.llm import jobs, jobs_sql, near_copies
from musterbook.llm.crowds import find_candidate_groups, find_cliques, extract_shingles
from musterbook.llm.near_copies import LshForestConfig, cluster_near_duplicates
from musterbook.llm.shingles import (
    DIGITS,
    get_label_prefixes,
    compute_shingle_sets,
    compute_minhash_labels,
)
from musterbook.llm.words import mix64
from musterbook.workspace import ScratchSpace
from tests.llm.support import corpus, words
from tests.support import assert_matches_sql


def cluster_by_brute_force(texts):
    token_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in token_lists
    ]
    cluster_ids, link_counts = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if token_lists[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts.update((a, b))
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, link_counts[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.mark.parametrize(
    "forest",
    [
        LshForestConfig(),
        LshForestConfig(block_texts=16),
        LshForestConfig(block_shingles=2_000),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, forest):
    rng = random.Random(1)
    chain_words = words(400, 1)
    threshold_words = words(104, 2)
    dense_group = [
        apply_random_edits(words(150, 3), rng.randint(0, 4), rng) for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    threshold_texts = [" ".join(threshold_words[:length]) for length in (104, 84, 67)]
    short_texts = ["Two words", "two  WORDS", "two", "words two", "", ""]
    unrelated = [" ".join(words(50, n)) for n in range(9, 40)]
    texts = dense_group + chain + threshold_texts + short_texts + unrelated
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(corpus(spark, texts), forest)
    assert sorted(clusters_df.collect()) == cluster_by_brute_force(texts)


def test_clustering_without_link_counts_connects_non_adjacent_blocks(spark):
    rng, template = random.Random(2), words(150, 4)
    core = [apply_random_edits(template, 1, rng) for _ in range(60)]
    # Similar enough to share LSH nodes with the core, but linked only to their own near-duplicate
    # or to a few core texts.
    outliers = [apply_random_edits(template, rng.randint(3, 4), rng) for _ in range(60)]
    texts = [
        *core,
        *outliers,
        *(f"{text} twin" for text in outliers[:40]),
        *outliers[:5],
        "",
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        corpus(spark, texts), LshForestConfig(block_texts=4), count_links=False
    )
    assert sorted(clusters_df.collect()) == [
        row[:2] for row in cluster_by_brute_force(texts)
    ]


def test_core_texts_are_paired_only_with_non_core_texts(spark):
    def count_tile_rows(num_non_core):
        ids_df = spark.range(1_000).selectExpr("id AS doc_id")
        component_expr = f"IF(doc_id < {num_non_core}, doc_id, 999) AS component"
        assignments_df = ids_df.selectExpr(
            "doc_id", "0L AS anchor", "1L AS size", component_expr
        )
        candidates_df = ids_df.selectExpr(
            "doc_id", "1L AS copies", "array(0L) AS labels", "'' AS text"
        )
        return near_copies._build_non_core_tiles(
            assignments_df, candidates_df, LshForestConfig(block_texts=10)
        ).count()

    assert count_tile_rows(num_non_core=0) == 0
    assert count_tile_rows(num_non_core=10) == 990 + 10 * 100


@pytest.mark.parametrize("count_links", [True, False])
def test_splitting_oversized_groups_does_not_drop_or_double_count_links(
    spark, count_links
):
    rng = random.Random(3)
    template = words(150, 5)
    threshold_words = words(104, 6)
    pages = [" ".join(template + words(rng.randint(5, 60), n)) for n in range(100, 220)]
    near_duplicates = [
        apply_random_edits(words(200, 7 + n % 2), rng.randint(0, 5), rng)
        for n in range(200)
    ]
    threshold_texts = [" ".join(threshold_words[:length]) for length in range(60, 105)]
    texts = [
        *pages,
        *(f"{page} twin" for page in pages[:30]),
        *near_duplicates,
        *near_duplicates[:20],
    ]
    texts += [*threshold_texts, "Two words", "two words", ""]
    rng.shuffle(texts)
    forest = LshForestConfig(block_texts=8, crowd_blocks=1)
    clusters_df = cluster_near_duplicates(corpus(spark, texts), forest, count_links)
    assert sorted(clusters_df.collect()) == [
        row[: 2 + count_links] for row in cluster_by_brute_force(texts)
    ]


def test_ignores_shared_template_and_groups_near_duplicates_into_cliques(spark):
    pages = [" ".join(words(140, 1) + words(60, n)) for n in range(100, 150)]
    near_duplicates = [" ".join([*words(200, 2), f"visit{n}"]) for n in range(40)]
    docs = corpus(spark, [*pages, *near_duplicates, f"{pages[7]} twin"]).selectExpr(
        "*", "2L AS copies"
    )
    with ScratchSpace() as scratch:
        shingles_df = scratch.materialise(extract_shingles(docs, 5))
        groups_df = find_candidate_groups(shingles_df, 0.8)
        assert sorted(row.doc_id for row in groups_df.collect()) == [7, *range(50, 91)]
        assert sorted(find_cliques(shingles_df, groups_df, 0.8, scratch).collect()) == [
            (7, 7, 2),
            *((doc_id, 50, 78) for doc_id in range(50, 90)),
            (90, 7, 2),
        ]


def test_jaccard_join_matches_reference_sql(spark, typical_dir):
    assert_matches_sql(
        jobs.jaccard_join(spark, typical_dir), jobs_sql.JACCARD_JOIN_SQL, typical_dir
    )


def test_prefix_collision_rate_matches_theoretical_probability():
    shingle_hashes = mix64(np.arange(400 * 100)).reshape(400, 100)
    left = compute_minhash_labels(shingle_hashes[:, :90], 32)
    right = compute_minhash_labels(shingle_hashes[:, 10:], 32)
    for depth in (1, 5, 8):
        collision_rate = (
            get_label_prefixes(left, depth) == get_label_prefixes(right, depth)
        ).mean()
        assert collision_rate == pytest.approx(0.8**depth, abs=0.015)


@pytest.mark.parametrize(
    ("threshold", "depth"), [(0.7, 3), (0.8, 5), (0.83, 6), (0.99, DIGITS)]
)
def test_selects_longest_prefix_that_meets_recall_at_threshold(threshold, depth):
    forest = LshForestConfig(threshold=threshold)
    assert forest.depth() == depth
    assert forest.chance(np.linspace(threshold, 1), depth).min() >= forest.recall
    assert depth == DIGITS or forest.chance(threshold, depth + 1) < forest.recall


@pytest.mark.parametrize("count_links", [True, False])
def test_finds_isolated_pair_alongside_dense_cluster(spark, count_links):
    def collides_only_on_short_prefix(pair):
        left, right = get_label_prefixes(
            compute_minhash_labels(compute_shingle_sets(pair, 5), 32), DIGITS - 1
        )
        return not (left == right).any()

    pairs = (
        [" ".join(words(length, n)) for length in (104, 84)] for n in range(10, 50_000)
    )
    texts = next(filter(collides_only_on_short_prefix, pairs))
    texts += [" ".join([*words(200, 2), f"visit{n}"]) for n in range(150)]
    clusters_df = cluster_near_duplicates(corpus(spark, texts), count_links=count_links)
    assert sorted(clusters_df.collect()) == [
        row[: 2 + count_links] for row in cluster_by_brute_force(texts)
    ]


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(trees=2)
