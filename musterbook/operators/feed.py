"""Change feed (CDC) processing: current job fields, job history and metrics over time.

Messages may be redelivered or arrive out of order, and one employee stuck in a sync loop may
account for most of them. No function here shuffles all of an employee's messages to one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.dates import truncate_to_month
from musterbook.functions.numbers import exact_quotient_sql, to_money, sum_amounts
from musterbook.functions.text import empty_to_null, normalize_join_key, proper_case
from musterbook.operators.dedup import keep_last
from musterbook.operators.ordered import (
    RunningAggregate,
    with_next,
    with_previous,
    with_running_aggregates,
)
from musterbook.operators.skew import skew_join
from musterbook.schemas import ACTIVE, ID_COLUMNS, JOB_COLUMNS
from musterbook.workspace import materialise

EMPLOYEE_KEY = ("employee_id",)
FEED_ORDER = ("changed_at", "change_id")
JOB_TABLE_COLUMNS = (*EMPLOYEE_KEY, *JOB_COLUMNS, "updated_at")


def parse_changes(changes: DataFrame) -> DataFrame:
    """Clean the salary and status of raw messages and add ``is_delete``."""
    return changes.withColumns(
        {
            "salary": to_money(F.col("salary")),
            "status": proper_case(F.col("status")),
            "is_delete": F.col("change_kind") == "delete",
        }
    )


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    return messages.select(*EMPLOYEE_KEY, *FEED_ORDER, *columns).distinct()


def _get_salary_messages(changes: DataFrame) -> DataFrame:
    return _deduplicate_messages(
        parse_changes(changes).filter("NOT is_delete AND salary IS NOT NULL"), "salary"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest message for each employee, parsed. Also supports streaming."""
    projected = changes.select(*EMPLOYEE_KEY, *FEED_ORDER, "change_kind", *JOB_COLUMNS)
    return parse_changes(keep_last(projected, EMPLOYEE_KEY, FEED_ORDER))


def drop_stale_changes(latest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the ``latest`` changes not yet applied to ``jobs``, as job rows with ``is_delete``."""
    return (
        latest.join(
            jobs.select(*EMPLOYEE_KEY, "updated_at"), list(EMPLOYEE_KEY), "left"
        )
        .filter("updated_at IS NULL OR updated_at < changed_at")
        .withColumn("updated_at", F.col("changed_at"))
        .select(*JOB_TABLE_COLUMNS, "is_delete")
    )


def apply_feed(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each employee's latest change to ``jobs``, unless the stored row is at least as recent."""
    stored = jobs.select(
        *EMPLOYEE_KEY, F.struct(*JOB_COLUMNS, "updated_at").alias("stored")
    )
    incoming_job = F.struct(
        *JOB_COLUMNS, F.col("changed_at").alias("updated_at")
    ).alias("sent")
    latest = get_latest_changes(changes).select(
        *EMPLOYEE_KEY, "is_delete", incoming_job
    )
    should_apply = F.expr(
        "sent IS NOT NULL AND (stored.updated_at >= sent.updated_at) IS NOT TRUE"
    )
    return (
        stored.join(latest, list(EMPLOYEE_KEY), "full")
        .filter(~(should_apply & F.col("is_delete")))
        .withColumn(
            "job", F.when(should_apply, F.col("sent")).otherwise(F.col("stored"))
        )
        .select(*EMPLOYEE_KEY, "job.*")
    )


def build_job_history(changes: DataFrame) -> DataFrame:
    """Build each employee's SCD Type 2 job history, with ``valid_from`` and ``valid_to``.

    A message that repeats the previous state creates no version, and a delete only closes one.
    """
    job = F.when(~F.col("is_delete"), F.struct(*JOB_COLUMNS))
    states = _deduplicate_messages(parse_changes(changes).withColumn("job", job), "job")
    transitions = (
        with_previous(states, EMPLOYEE_KEY, FEED_ORDER, job_before="job")
        .filter("job IS DISTINCT FROM job_before")
        .drop("job_before")
    )
    return (
        with_next(
            materialise(transitions), EMPLOYEE_KEY, FEED_ORDER, valid_to="changed_at"
        )
        .filter("job IS NOT NULL")
        .selectExpr(
            "change_id", *EMPLOYEE_KEY, "job.*", "changed_at AS valid_from", "valid_to"
        )
    )


def find_salary_changes(changes: DataFrame) -> DataFrame:
    """Return messages whose parsed salary differs from the employee's previous parseable salary."""
    return (
        with_previous(
            _get_salary_messages(changes), EMPLOYEE_KEY, FEED_ORDER, old_salary="salary"
        )
        .filter("salary != old_salary")
        .selectExpr(
            "change_id",
            *EMPLOYEE_KEY,
            "changed_at",
            "old_salary",
            "salary AS new_salary",
            "try_divide(double(salary), double(old_salary)) AS pay_ratio",
        )
    )


def count_monthly_transfers(changes: DataFrame) -> DataFrame:
    """Count transfers, and transfers with a raise, per month and pair of departments.

    A transfer is a message whose department differs from that of the employee's previous message.
    Deletes, rehires and changes only in case or padding do not count.
    """
    job = F.when(~F.col("is_delete"), F.struct("department", "salary"))
    states = _deduplicate_messages(
        parse_changes(changes).withColumn("post", job), "post"
    )
    return (
        with_previous(states, EMPLOYEE_KEY, FEED_ORDER, before="post")
        .filter(
            normalize_join_key(F.col("post.department"))
            != normalize_join_key(F.col("before.department"))
        )
        .groupBy(
            truncate_to_month(F.col("changed_at")).alias("month_start"),
            F.col("before.department").alias("from_department"),
            F.col("post.department").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.expr("count_if(post.salary > before.salary) AS with_raise"),
        )
    )


def compute_month_end_headcount(changes: DataFrame) -> DataFrame:
    """Compute month-end active headcount and payroll per department, for months with changes.

    An employee's last state in a month is valid until their next month with a change. Identical
    month ranges are aggregated before the explode, which avoids a row per employee per month.
    """
    with_month = changes.withColumn("month", truncate_to_month(F.col("changed_at")))
    months = with_month.select("month").distinct().agg(F.collect_list("month"))
    projected = with_month.select(
        *EMPLOYEE_KEY,
        "month",
        *FEED_ORDER,
        "change_kind",
        "department",
        "salary",
        "status",
    )
    month_ranges = (
        parse_changes(keep_last(projected, [*EMPLOYEE_KEY, "month"], FEED_ORDER))
        .withColumn(
            "until",
            F.lead("month").over(Window.partitionBy(*EMPLOYEE_KEY).orderBy("month")),
        )
        .filter(~F.col("is_delete") & (F.col("status") == ACTIVE))
        .groupBy("department", "month", "until")
        .agg(F.count("*").alias("headcount"), F.sum("salary").alias("payroll"))
    )
    months_in_range = F.expr(
        "filter(months, each -> each >= month AND (until IS NULL OR each < until))"
    )
    return (
        month_ranges.withColumn("months", months.scalar())
        .withColumn("month_start", F.explode(months_in_range))
        .groupBy("month_start", "department")
        .agg(
            F.sum("headcount").alias("headcount"),
            sum_amounts("payroll").alias("payroll"),
        )
    )


def compute_salary_subtotals(jobs: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate salaries by department and ``keys`` for ``summarise_salary_by_department``."""
    return jobs.groupBy(*keys, "department").agg(
        F.count("*").alias("headcount"),
        F.count("salary").alias("paid"),
        sum_amounts("salary").alias("payroll"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def summarise_salary_by_department(subtotals: DataFrame) -> DataFrame:
    """Return the headcount and the average, minimum and maximum salary per department."""
    return subtotals.groupBy("department").agg(
        F.sum("headcount").alias("headcount"),
        F.expr(exact_quotient_sql("sum(payroll)", "sum(paid)")).alias("avg_salary"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )


def find_salary_alerts(
    changes: DataFrame, stored: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return distinct messages whose relative deviation from the stored salary exceeds ``tolerance``."""
    stored_salaries = stored.filter("salary > 0").selectExpr(
        *EMPLOYEE_KEY, "salary AS stored_salary"
    )
    abs_diff = F.abs(F.col("salary") - F.col("stored_salary"))
    return (
        skew_join(
            _get_salary_messages(changes),
            stored_salaries,
            EMPLOYEE_KEY,
            spread_by="change_id",
        )
        .filter(abs_diff > F.col("stored_salary") * F.lit(tolerance))
        .selectExpr(
            "change_id",
            *EMPLOYEE_KEY,
            "changed_at",
            "stored_salary",
            "salary AS new_salary",
        )
    )


def audit_export(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each clean row with its employee's latest message at or before ``exported_at``.

    This as-of join unions rows and messages into one timeline per employee, then forward-fills the
    latest message with a sliced running maximum. No row is joined to all of an employee's messages.
    """
    text_columns = {
        name: empty_to_null(F.col(name))
        for name in ("job_title", "department", "status")
    }
    job = F.struct(*JOB_COLUMNS).alias("job")
    parsed_changes = parse_changes(changes.withColumns(text_columns)).select("*", job)
    messages = _deduplicate_messages(parsed_changes, "is_delete", "job")
    id_casts = {name: F.col(name).cast("bigint") for name in ID_COLUMNS}
    exports = clean.dropna(subset=[*EMPLOYEE_KEY, "exported_at"]).withColumns(id_casts)
    timeline = materialise(
        exports.select(
            *EMPLOYEE_KEY, F.col("exported_at").alias("changed_at"), "row_seq", job
        )
        .unionByName(messages, allowMissingColumns=True)
        .withColumn("is_message", F.isnull("row_seq"))
    )
    message = F.when(F.col("is_message"), F.struct(*FEED_ORDER, "is_delete", "job"))
    aggregates = {
        "seen": RunningAggregate.max(message),
        "sent": RunningAggregate.sum(F.col("is_message").cast("int")),
    }
    differing_columns = (
        F.expr(f"IF(job.{name} <=> seen.job.{name}, NULL, '{name}')")
        for name in JOB_COLUMNS
    )
    audit_status = (
        F.when(F.isnull("seen"), "no_change_yet")
        .when(F.col("seen.is_delete"), "deleted")
        .when(F.col("job") == F.col("seen.job"), "agrees")
        .otherwise("differs")
    )
    # A null ``row_seq`` sorts first, so a message precedes an export row with the same timestamp.
    return (
        with_running_aggregates(
            timeline, EMPLOYEE_KEY, ["changed_at", "row_seq", "change_id"], **aggregates
        )
        .filter("NOT is_message AND sent_overall > 0")
        .withColumns(
            {"verdict": audit_status, "differing": F.concat_ws(",", *differing_columns)}
        )
        .selectExpr(
            "row_seq",
            *EMPLOYEE_KEY,
            "seen.change_id",
            "verdict",
            "IF(verdict = 'differs', differing, '') AS differing_columns",
            "sent_overall - sent AS later_changes",
        )
    )
