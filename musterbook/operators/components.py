"""Connected components for clustering rows that are transitively linked by shared keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.skew import BROADCAST_ROWS, look_up, skew_join
from musterbook.workspace import ScratchSpace, materialise


def connected_components(
    edges_df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return each ``node`` and its ``component`` for the edges ``(a, b)``, ignoring self-loops.

    Each component is labeled with one of its nodes. Uses randomized contraction (Bögeholz,
    Brand and Todor, 2020): each node is relabeled with the lowest-hashing node among itself and
    its neighbors, and nodes with the same label are merged. The graph shrinks by a constant
    factor per iteration, even if it is one long chain.
    """
    iterations = []

    def relabel(
        df: DataFrame,
        column: str,
        salt_col: str,
        lookup_df: DataFrame,
        lookup_rows: int,
    ) -> DataFrame:
        joined_df = look_up(
            df,
            lookup_df.selectExpr(f"node AS {column}", "component AS _name"),
            column,
            right_rows=lookup_rows,
            spread_by=salt_col,
            broadcast_rows=broadcast_rows,
        )
        return joined_df.withColumn(column, F.coalesce("_name", column)).select(
            df.columns
        )

    with ScratchSpace() as scratch:
        current_df = None
        while True:
            canonical_df = edges_df.filter("a != b").selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            previous_df, current_df = current_df, scratch.materialise(
                canonical_df.distinct()
            )
            scratch.release(previous_df)
            max_nodes = 2 * current_df.count()
            if max_nodes == 0:
                break
            seed = len(iterations)
            label_expr = f"IF(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS name"
            mapping_df = scratch.materialise(
                current_df.selectExpr("explode(array(a, b)) AS node", label_expr)
                .groupBy("node")
                .agg(F.expr(f"min_by(name, xxhash64({seed}, name)) AS component"))
            )
            iterations.append((mapping_df, max_nodes))
            edges_df = relabel(current_df, "a", "b", mapping_df, max_nodes)
            edges_df = relabel(edges_df, "b", "a", mapping_df, max_nodes)

        if not iterations:
            return materialise(current_df.selectExpr("a AS node", "b AS component"))
        # Compose the mappings in reverse order so that each table is joined to a smaller one.
        labels_df, max_label_rows = iterations.pop()
        for mapping_df, max_nodes in reversed(iterations):
            labels_df, max_label_rows = (
                relabel(mapping_df, "component", "node", labels_df, max_label_rows),
                max_nodes,
            )
        return materialise(labels_df)


def _encode_composite_key(columns: Sequence[str]) -> Column:
    """Concatenate string columns into one key, which is null if any input is null.

    The lengths are appended to distinguish ``ab, c`` from ``a, bc``.
    """
    lengths = (
        F.concat(F.lit(":"), F.octet_length(name).cast("string")) for name in columns
    )
    return F.concat(*columns, *lengths)


def cluster_by_keys(
    df: DataFrame, position_col: str, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each row's ``cluster_id`` (its cluster's lowest ``position_col``) and cluster size.

    Rows are linked if they have equal, non-null values in all string columns of any one of
    ``keys``. The first row with a shared key value is that value's anchor. Rows are linked to
    anchors rather than pairwise, and the graph contains only anchors connected by a common row.
    """
    key_values = F.array(*map(_encode_composite_key, keys))
    keyed_df = df.select(
        position_col, F.posexplode(key_values).alias("key", "value")
    ).dropna()
    shared_keys_df = (
        keyed_df.groupBy("value", "key")
        .agg(F.min(position_col).alias("anchor"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    anchors_df = materialise(
        skew_join(keyed_df, shared_keys_df, ["value", "key"], spread_by=position_col)
        .groupBy(position_col)
        .agg(F.min("anchor").alias("node"), F.collect_set("anchor").alias("anchors"))
    )
    components_df = connected_components(
        anchors_df.selectExpr("node AS a", "explode(anchors) AS b")
    )
    membership_df = materialise(
        skew_join(
            anchors_df, components_df, "node", spread_by=position_col, how="left"
        ).selectExpr(position_col, "coalesce(component, node) AS component")
    )
    clusters_df = membership_df.groupBy("component").agg(
        F.min(position_col).alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments_df = skew_join(
        membership_df, clusters_df, "component", spread_by=position_col
    )
    return (
        df.select(position_col)
        .join(assignments_df, position_col, "left")
        .selectExpr(
            position_col,
            f"coalesce(cluster_id, {position_col}) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
