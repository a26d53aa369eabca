"""Tests comparing hierarchy traversal, connected components and fuzzy matching with brute-force results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from musterbook.operators import hierarchy
from musterbook.operators import similarity
from musterbook.operators.components import cluster_by_keys, connected_components
from musterbook.operators.similarity import find_similar_pairs
from musterbook.operators.skew import BROADCAST_ROWS
from tests.support import collect_multiset, table

parametrize_join_strategies = pytest.mark.parametrize(
    "limit", [BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)

# Covers a chain of power-of-two length, a path leading into a cycle, short cycles, and a missing parent.
PARENTS = {
    **{node: node + 1 for node in range(64)},
    64: None,
    **{node: node + 1 for node in range(100, 140)},
    140: 117,
    **{200: 200, 201: 202, 202: 201, 203: 201, 204: 999, 205: 204},
    **dict.fromkeys(range(-60, 0), 30),
}


def line_above(node):
    """Return the node followed by its ancestors, and whether that path ends at a root rather than a cycle."""
    path = [node]
    while PARENTS[path[-1]] in PARENTS:
        if PARENTS[path[-1]] in path:
            return path, False
        path.append(PARENTS[path[-1]])
    return path, True


@pytest.fixture(scope="module")
def links(spark):
    rows = [(node, parent, node, Decimal(node)) for node, parent in PARENTS.items()]
    schema = "node bigint, parent bigint, label bigint, amount decimal(10,2)"
    return table(spark, rows, schema).coalesce(2)


@parametrize_join_strategies
def test_find_roots_returns_root_and_depth_per_node(links, limit):
    assert collect_multiset(hierarchy.find_roots(links, limit)) == Counter(
        (path[0], path[-1], len(path) - 1) if has_root else (path[0], None, None)
        for path, has_root in map(line_above, PARENTS)
    )


@parametrize_join_strategies
def test_aggregate_subtrees_counts_each_descendant_once(links, limit):
    paths = [path for path, has_root in map(line_above, PARENTS) if has_root]

    def summarise_subtree(node):
        depths = {path[0]: path.index(node) for path in paths if node in path}
        return node, len(depths), max(depths.values()), sum(depths)

    assert collect_multiset(hierarchy.aggregate_subtrees(links, limit)) == Counter(
        summarise_subtree(path[0]) for path in paths
    )


@parametrize_join_strategies
def test_find_cycles_excludes_nodes_leading_into_cycles(links, limit):
    paths = (path for path, _ in map(line_above, PARENTS))
    assert collect_multiset(hierarchy.find_cycles(links, limit)) == Counter(
        (path[0], min(path), len(path))
        for path in paths
        if PARENTS[path[-1]] == path[0]
    )


@parametrize_join_strategies
def test_long_chains_and_stars_are_one_component_each(spark, limit):
    chain = random.Random(5).sample(range(100), 100)
    star = [(500, node) for node in range(501, 550)]
    edges = [*zip(chain, chain[1:]), *star, (7, 7), (-1, -2), (-2, -1)]
    members = {}
    for row in connected_components(
        table(spark, edges, "a bigint, b bigint"), limit
    ).collect():
        members.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, members.values())) == [
        [-2, -1],
        [*range(100)],
        [*range(500, 550)],
    ]


def test_cluster_by_keys_compares_composite_keys_per_column(spark):
    rows = [
        (1, "ab", "c"),
        (2, "a", "bc"),
        (3, "ab", "c"),
        (4, None, "c"),
        (5, None, "c"),
    ]
    df = table(spark, rows, "n bigint, x string, y string")
    clusters_df = cluster_by_keys(df, "n", [["x", "y"]])
    assert sorted(clusters_df.collect()) == [
        (1, 1, 2),
        (2, 2, 1),
        (3, 1, 2),
        (4, 4, 1),
        (5, 5, 1),
    ]


def inject_typos(text, rng):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        replacement = rng.choice(["", "a", "é", "\N{GRINNING FACE}"])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("crowded_block", [0, 10_000])
def test_find_similar_pairs_matches_brute_force(spark, crowded_block):
    rng = random.Random(7)
    # Synthetic names with typos, plus every string of up to five characters drawn from "ab".
    texts = [
        inject_typos(name, rng)
        for name in ("ines halvort", "annabel van der marrowick") * 120
    ]
    long_names = ("annabel rosamund van der marwick", "ines halvort " * 5)
    texts += [inject_typos(name, rng) for name in long_names * 120]
    texts += [
        "".join(letters) for size in range(6) for letters in product("ab", repeat=size)
    ]
    rows = [
        (n, text, rng.choice([1, 1, 1, 2, None]))
        for n, text in enumerate([*texts, None])
    ]
    df = table(spark, rows, "n int, text string, block int")
    pairs_df = df.join(df.toDF("m", "other", "block"), "block").filter("n < m")
    expected_df = pairs_df.selectExpr(
        "n", "m", "levenshtein(text, other) AS edits"
    ).filter("edits <= 2")
    assert collect_multiset(
        find_similar_pairs(df, "n", "text", ["block"], crowded_block)
    ) == collect_multiset(expected_df)


def test_find_similar_pairs_prunes_candidates_with_long_common_prefix(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_join = similarity._join
    candidate_dfs = []
    suffixes = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(600)]
    rows = [
        (n, f"annabel rosamund van der {suffix}", 1)
        for n, suffix in enumerate(suffixes)
    ]
    df = table(spark, rows, "n int, text string, block int")

    def spy_on_join(*args, **kwargs):
        candidate_dfs.append(original_join(*args, **kwargs))
        return candidate_dfs[-1]

    monkeypatch.setattr(similarity, "_join", spy_on_join)
    pairs_df = df.join(df.toDF("m", "other", "block"), "block").filter("n < m")
    expected_df = pairs_df.selectExpr(
        "n", "m", "levenshtein(text, other) AS edits"
    ).filter("edits <= 2")
    assert collect_multiset(
        find_similar_pairs(df, "n", "text", ["block"])
    ) == collect_multiset(expected_df)
    assert candidate_dfs[0].filter("text != other_text").count() < len(rows) ** 2 / 5
