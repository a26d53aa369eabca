"""Employee data erasure and k-anonymisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.json_text import record_from_json
from musterbook.functions.numbers import to_id
from musterbook.functions.text import normalize_join_key
from musterbook.operators.dedup import keep_last
from musterbook.operators.feed import EMPLOYEE_KEY, FEED_ORDER
from musterbook.operators.skew import SLICE_ROWS, look_up, skew_join
from musterbook.workspace import ScratchSpace

RECEIPT_COUNTS = ("stored_rows", "feed_rows", "log_rows", "cleared_links")


def _mailbox(email: Column) -> Column:
    """Hash the normalised email with SHA-256 so that lookup rows have a fixed size."""
    return F.unhex(F.sha2(normalize_join_key(email), 256))


@dataclass(frozen=True)
class Erasure:
    """A batch of employees to erase.

    ``erased`` has ``size`` rows of ``employee_id``, ``deleted_at`` and ``_mailbox`` (email hash).
    """

    erased: DataFrame
    size: int

    @classmethod
    def of_deleted(
        cls, changes: DataFrame, stored: DataFrame, scratch: ScratchSpace
    ) -> Erasure:
        """Build an erasure for the employees whose latest change event is a delete."""
        email_hashes = stored.select(
            *EMPLOYEE_KEY, _mailbox(F.col("email")).alias("_mailbox")
        )
        erased = scratch.materialise(
            keep_last(changes, EMPLOYEE_KEY, FEED_ORDER)
            .filter("change_kind = 'delete'")
            .selectExpr(*EMPLOYEE_KEY, "changed_at AS deleted_at")
            .join(email_hashes, list(EMPLOYEE_KEY), "left")
        )
        return cls(erased, erased.count())

    def _flagged(
        self, df: DataFrame, key: str, erased_key: str, flag_col: str, spread_by: Column
    ) -> DataFrame:
        """Add ``flag_col``, true where ``key`` matches an erased employee's ``erased_key``."""
        keys = self.erased.select(
            F.col(erased_key).alias(key), F.lit(True).alias(flag_col)
        ).distinct()
        joined = look_up(df, keys, key, right_rows=self.size, spread_by=spread_by)
        return joined.fillna({flag_col: False})

    def _marked(self, df: DataFrame, spread_by: str) -> DataFrame:
        flagged = self._flagged(
            df, "employee_id", "employee_id", "_gone", F.col(spread_by)
        )
        return self._flagged(
            flagged, "manager_id", "employee_id", "_orphaned", F.col(spread_by)
        )

    def purge(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Drop erased employees' rows or change events and null out manager references to them."""
        retained = self._marked(df, spread_by).filter("NOT _gone")
        manager_id = F.when(~F.col("_orphaned"), F.col("manager_id"))
        return retained.withColumn("manager_id", manager_id).select(df.columns)

    def purge_log(self, log: DataFrame) -> DataFrame:
        """Drop erased employees' reject log entries, matching by id, or by email if it has none."""
        row_hash = F.xxhash64(*log.columns)
        id_flagged = self._flagged(
            _with_employee_keys(log), "employee_id", "employee_id", "_by_id", row_hash
        )
        flagged = self._flagged(
            id_flagged, "_mailbox", "_mailbox", "_by_email", row_hash
        )
        return flagged.filter("NOT (_by_id OR _by_email)").select(log.columns)

    def receipts(
        self, stored: DataFrame, changes: DataFrame, log: DataFrame
    ) -> DataFrame:
        """Count the rows a purge deletes and the references it clears for each erased employee."""
        log_counts = _with_employee_keys(log).groupBy("employee_id", "_mailbox").count()
        email_counts = log_counts.select("_mailbox", "count").dropna()
        email_matches = skew_join(
            self.erased, email_counts, "_mailbox", spread_by="employee_id"
        )
        count_dfs = [
            df.selectExpr(*EMPLOYEE_KEY, "count AS log_rows")
            for df in (log_counts, email_matches)
        ]
        for df, key, name in (
            (stored, "employee_id", "stored"),
            (changes, "change_id", "feed"),
        ):
            count_dfs.append(
                self._marked(df, key)
                .filter("_gone OR _orphaned")
                .selectExpr(
                    "IF(_gone, employee_id, manager_id) AS employee_id",
                    f"int(_gone) AS {name}_rows",
                    "int(NOT _gone) AS cleared_links",
                )
            )
        totals = (
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
            )
            .groupBy(*EMPLOYEE_KEY)
            .agg(*(F.sum(name).alias(name) for name in RECEIPT_COUNTS))
        )
        return self.erased.drop("_mailbox").join(totals, list(EMPLOYEE_KEY)).fillna(0)


def _with_employee_keys(log: DataFrame) -> DataFrame:
    """Add the parsed ``employee_id``, or the email hash ``_mailbox`` if the id cannot be parsed."""
    email = record_from_json(F.col("raw_data"), ["email"])["email"]
    with_id = log.withColumn(
        "employee_id", to_id(F.col("raw_employee_id")).cast("bigint")
    )
    return with_id.withColumn(
        "_mailbox", F.when(F.isnull("employee_id"), _mailbox(email))
    )


def anonymise(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    masks: Sequence[Mapping[str, Column]],
    min_group_size: int,
) -> DataFrame:
    """Generalise rows until at least ``min_group_size`` share the same ``quasi_identifiers``.

    Adds ``mask_level``: level 0 is unmasked, and each of ``masks`` generalises the previous level.
    A group is released at the first level where it is large enough, and rows remaining after the
    last level are suppressed. Identical rows are aggregated into counts for processing, so the
    other columns should have low cardinality.
    """
    remaining = df.withColumn("_copies", F.lit(1))
    released = []
    for level, mask in enumerate([{}, *masks]):
        grouped = (
            remaining.withColumns(mask)
            .groupBy(df.columns)
            .agg(F.sum("_copies").alias("_copies"))
            .withColumn(
                "_group", F.sum("_copies").over(Window.partitionBy(*quasi_identifiers))
            )
        )
        is_k_anonymous = F.col("_group") >= min_group_size
        released.append(
            grouped.filter(is_k_anonymous).withColumn("mask_level", F.lit(level))
        )
        remaining = grouped.filter(~is_k_anonymous)
    # Explode the counts in chunks so that a very frequent row is not expanded by a single task.
    return (
        reduce(DataFrame.union, released)
        .selectExpr("*", f"explode(sequence(1, _copies, {SLICE_ROWS})) AS _first")
        .repartition("_first", *quasi_identifiers)
        .selectExpr(
            "*", f"explode(sequence(_first, least(_first + {SLICE_ROWS - 1}, _copies)))"
        )
        .select("mask_level", *df.columns)
    )
