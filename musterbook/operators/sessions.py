"""Sessionisation of each employee's change events by inactivity gap.

A span is an interval of one employee's changes known to fall within a single session, so a
session is also a span. Spans can be merged without rereading their events, even for late data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("employee_id", "started_at")


def build_activity_spans(changes: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate already deduplicated changes into one span per employee and tumbling window.

    Windows are ``gap`` long, so all changes in a window belong to the same session. An employee's
    span count is therefore bounded by the time range, regardless of the number of changes.
    """
    tumbling_window = F.window(
        "changed_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    spans = changes.groupBy("employee_id", tumbling_window).agg(
        F.min("changed_at").alias("started_at"),
        F.max("changed_at").alias("ended_at"),
        F.count("*").alias("change_count"),
        F.count_if(F.col("change_kind") == "delete").alias("delete_count"),
    )
    return spans.drop("window")


def _with_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("employee_id").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("started_at") <= max_prior_end + gap
    with_starts = spans.withColumn(
        "opens_at", F.when(is_within_gap, None).otherwise(F.col("started_at"))
    )
    return with_starts.withColumn("session_start", F.max("opens_at").over(window))


def _aggregate_sessions(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    return spans.groupBy("employee_id", F.col("session_start").alias("started_at")).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("change_count").alias("change_count"),
        F.sum("delete_count").alias("delete_count"),
        *extra_aggs,
    )


def merge_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions created, extended or absorbed by merging in new ``spans``.

    An existing session is flagged ``is_absorbed`` when it merges into one that starts earlier.
    """
    old = sessions.withColumn("is_new", F.lit(False))
    new = spans.withColumn("is_new", F.lit(True))
    sessionised = _with_session_start(old.unionByName(new), gap)
    upserts = _aggregate_sessions(sessionised, F.max("is_new").alias("is_new")).filter(
        "is_new"
    )
    absorbed = sessionised.filter("NOT is_new AND started_at != session_start").select(
        upserts.columns
    )
    return (
        upserts.union(absorbed)
        .withColumn("is_absorbed", ~F.col("is_new"))
        .drop("is_new")
    )
