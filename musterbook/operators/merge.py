"""Comparison of a cleaned export with the stored table, and upserts into that table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.dates import timestamp_ntz_literal
from musterbook.functions.text import normalize_join_key
from musterbook.operators.cleaning import ROW_ORIGIN
from musterbook.operators.dedup import keep_first
from musterbook.operators.reshape import unpivot_measures
from musterbook.schemas import DETAIL_COLUMNS, ID_COLUMNS, RAW_COLUMNS


def prepare_incoming_rows(
    clean: DataFrame, origin_columns: Sequence[str] = ROW_ORIGIN
) -> DataFrame:
    """Cast loadable clean rows to the stored table's types and keep the first row per cast id."""
    loadable = clean.dropna(subset=["employee_id", "hire_date"]).select(
        *origin_columns, *RAW_COLUMNS
    )
    id_casts = {name: F.col(name).cast("bigint") for name in ID_COLUMNS}
    return keep_first(
        loadable.withColumns(id_casts), ["employee_id"], origin_columns
    ).drop(*origin_columns)


def _join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, how: str
) -> DataFrame:
    details = F.struct(*DETAIL_COLUMNS)
    existing = stored.select(
        "employee_id", details.alias("old"), "created_at", "updated_at"
    )
    return existing.join(
        incoming.select("employee_id", details.alias("new")), "employee_id", how
    )


def upsert(stored: DataFrame, incoming: DataFrame, merged_at: datetime) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and return every employee with their merge ``outcome``.

    ``updated_at`` changes only when a value does, so merging an export is idempotent.
    """
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "absent")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )

    def set_audit_timestamp(name: str, *outcomes: str) -> Column:
        should_update = F.col("outcome").isin(*outcomes)
        return (
            F.when(should_update, timestamp_ntz_literal(merged_at))
            .otherwise(F.col(name))
            .alias(name)
        )

    return (
        _join_stored_and_incoming(stored, incoming, "full")
        .withColumns({"outcome": outcome, "merged": F.coalesce("new", "old")})
        .select(
            "employee_id",
            "merged.*",
            set_audit_timestamp("created_at", "inserted"),
            set_audit_timestamp("updated_at", "inserted", "updated"),
            "outcome",
        )
    )


def diff_fields(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per field that ``incoming`` would change, with both values as strings."""

    def old_and_new_values(name: str) -> dict[str, Column]:
        return {
            f"{side}_value": F.expr(f"string({side}.{name})") for side in ("old", "new")
        }

    return (
        _join_stored_and_incoming(stored, incoming, "inner")
        .filter("old != new")
        .select("employee_id", unpivot_measures(DETAIL_COLUMNS, old_and_new_values))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def reconcile_by_email(main_roster: DataFrame, brief_roster: DataFrame) -> DataFrame:
    """Return each email's row count and minimum id per roster, and which rosters contain it.

    Aggregates over a union instead of joining, because a shared mailbox would cause a
    many-to-many join explosion.
    """

    def project_roster(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            normalize_join_key(F.col("email")).alias("email"),
            F.lit(1).alias(f"{source}_rows"),
            F.col("employee_id").alias(f"{source}_id"),
        )

    found_in = (
        F.when(F.col("brief_rows") == 0, "main")
        .when(F.col("main_rows") == 0, "brief")
        .otherwise("both")
    )
    return (
        project_roster(main_roster, "main")
        .unionByName(project_roster(brief_roster, "brief"), allowMissingColumns=True)
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            *(F.count(name).alias(name) for name in ("main_rows", "brief_rows")),
            *(F.min(name).alias(name) for name in ("main_id", "brief_id")),
        )
        .withColumn("found_in", found_in)
    )
