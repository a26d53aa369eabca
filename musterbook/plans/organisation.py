"""Jobs over the stored roster's reporting hierarchy, which is not guaranteed to be a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators import hierarchy
from musterbook.operators.skew import skew_join
from musterbook.operators.workforce import summarise_direct_reports, is_active
from musterbook.schemas import PAYROLL_TYPE
from musterbook.sources.tables import read_stored


def _build_manager_edges(roster: DataFrame, **extra_columns: Column) -> DataFrame:
    columns = {
        "node": F.col("employee_id"),
        "parent": F.col("manager_id"),
        **extra_columns,
    }
    return roster.withColumns(columns).select(*columns)


def manager_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each manager's direct reports: count, payroll and number out-earning them."""
    return summarise_direct_reports(read_stored(spark, data_dir))


def org_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's root manager and depth; both are null if the chain hits a cycle."""
    roots = hierarchy.find_roots(
        _build_manager_edges(read_stored(spark, data_dir), label=F.col("employee_id"))
    )
    return roots.selectExpr(
        "node AS employee_id", "label AS top_id", "int(steps) AS org_level"
    )


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up report count, levels and payroll for each employee whose chain reaches a root."""
    edges = _build_manager_edges(
        read_stored(spark, data_dir), amount=F.coalesce("salary", F.lit(0))
    )
    return hierarchy.aggregate_subtrees(edges).selectExpr(
        "node AS employee_id",
        "nodes - 1 AS total_reports",
        "int(height) AS levels_below",
        f"CAST(total AS {PAYROLL_TYPE}) AS org_payroll",
    )


def manager_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees who directly or indirectly manage themselves, labelled by cycle."""
    cycle_members = hierarchy.find_cycles(
        _build_manager_edges(read_stored(spark, data_dir))
    )
    return cycle_members.withColumnRenamed("node", "employee_id")


def nearest_active_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active employee's nearest active manager (never themselves) and the distance."""
    roster = read_stored(spark, data_dir)
    # Make active employees roots, so inactive ones resolve to their nearest active ancestor.
    edges = _build_manager_edges(
        roster,
        parent=F.when(~is_active(), F.col("manager_id")),
        label=F.when(is_active(), F.col("employee_id")),
    )
    acting_managers = hierarchy.find_roots(edges).withColumnRenamed(
        "node", "manager_id"
    )
    active_df = roster.filter(is_active()).select("employee_id", "manager_id")
    joined_df = skew_join(
        active_df, acting_managers, "manager_id", spread_by="employee_id", how="left"
    )
    return joined_df.selectExpr(
        "employee_id",
        "IF(label != employee_id, label, NULL) AS acting_manager_id",
        "IF(label != employee_id, int(steps + 1), NULL) AS steps_up",
    )
