"""Batch load of a raw export into a target's clean table and reject log.

A load has two phases. Staging scans and shuffles the export once, and writes each deduplicated
record once, partitioned by destination table. Publishing passes each partition folder to the
target. Both phases are idempotent per run, so an interrupted run can be resumed by executing it
again. Until then, the tables are left unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import timestamp_ntz_literal
from musterbook.operators import cleaning
from musterbook.operators.constraints import (
    row_level_violation,
    find_constraint_violations,
)
from musterbook.operators.dedup import keep_first
from musterbook.operators.lines import unpack_columns, pack_columns
from musterbook.operators.validation import (
    REASON,
    ValidationRule,
    filter_valid,
    validate_records,
    with_validation_flags,
    empty_strings_to_null,
)
from musterbook.reporting import report
from musterbook.run import Run
from musterbook.schemas import (
    CLEAN_COLUMNS,
    CLEAN_TABLE,
    HELD_TABLE,
    RAW_COLUMNS,
    REJECT_TABLE,
    Field,
    Table,
    quoted,
)
from musterbook.sources.versioned import find_committed_attempt, write_attempt
from musterbook.workspace import Folder, ScratchSpace

PREVIEW_ROWS = 5


class Target(Protocol):
    """Interface for a load destination, such as a ``Warehouse`` or a ``Database``."""

    def declared(self, table: Table) -> Table:
        """Return ``table`` with this target's columns and types."""

    def create(self, table: Table) -> None:
        """Create ``table`` if it does not exist."""

    def staging_folder(self, run: Run) -> Folder:
        """Return the staging folder for ``run``."""

    def publish(self, table: Table, folder: str, run: Run) -> None:
        """Publish the Parquet data in ``folder`` to ``table``, unless ``run`` already has."""

    def read(self, table: Table) -> DataFrame: ...

    def count(self, table: Table) -> int: ...


@dataclass(frozen=True)
class StageCounts:
    """Row counts for each load stage. ``final_rows`` is counted in the target."""

    raw_rows: int
    deduplicated_rows: int
    accepted_rows: int
    rejected_rows: int
    final_rows: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        count_exprs = (f"{count}L AS {name}" for name, count in asdict(self).items())
        return spark.sql(f"SELECT {', '.join(count_exprs)}")


class TooManyRejectsError(RuntimeError):
    """Raised when an export's reject rate is too high for it to replace the clean table."""


@dataclass(frozen=True)
class LoadPipeline:
    """A single batch load of ``raw`` into ``target``.

    ``origin`` lists the lineage columns that order the records. ``more_rules`` are applied after
    the standard validation rules. With ``enforce_constraints``, clean rows that violate the
    table's constraints are quarantined in ``HELD_TABLE``, or sent to the reject log if
    ``reject_violations`` is set. Nothing is published if the reject rate of the deduplicated
    records exceeds ``max_reject_share``.
    """

    raw: DataFrame
    target: Target
    run: Run
    origin: Sequence[str] = cleaning.ROW_ORIGIN
    more_rules: Sequence[ValidationRule] = ()
    enforce_constraints: bool = False
    reject_violations: bool = False
    max_reject_share: float = 1.0

    @property
    def tables(self) -> list[Table]:
        uses_quarantine = self.enforce_constraints and not self.reject_violations
        return [CLEAN_TABLE, REJECT_TABLE, *([HELD_TABLE] if uses_quarantine else [])]

    def execute(self, only: Collection[Table] | None = None) -> StageCounts:
        """Stage the export, publish all tables (or those in ``only``), and return the row counts.

        A report with the counts, the clean schema and sample rows is written to the run's folder.
        """
        audit_counts = self._audit(self._staged())
        for table in self.tables:
            if only is None or table in only:
                self.target.publish(table, self._staged_for(table), self.run)
            else:
                self.target.create(table)

        counts = StageCounts(**audit_counts, final_rows=self.target.count(CLEAN_TABLE))
        self._report(counts)
        return counts

    def staged_rows(self, table: Table) -> DataFrame:
        """Stage the export and return the staged rows for ``table``, without publishing."""
        schema = self.target.declared(table).schema
        return self.raw.sparkSession.read.schema(schema).parquet(
            self._staged_for(table)
        )

    def _staged(self) -> str:
        folder = self.target.staging_folder(self.run)
        if committed_path := find_committed_attempt(folder):
            return committed_path
        with ScratchSpace() as scratch:
            return write_attempt(self._routed(scratch), folder, "destination")

    def _staged_for(self, table: Table) -> str:
        partition_path = f"{self._staged()}/destination={table.name}"
        return Folder(self.raw.sparkSession, partition_path).make().path

    def _survivors(self) -> DataFrame:
        """Keep the first record per id and add its occurrence count, preserving column order.

        Columns not needed for deduplication are packed into a single string for the shuffle.
        """
        normalized_df = empty_strings_to_null(self.raw)
        payload_cols = [name for name in RAW_COLUMNS if name != "employee_id"]
        deduped_df = cleaning.deduplicate_with_counts(
            pack_columns(normalized_df, payload_cols), self.origin
        )
        return unpack_columns(deduped_df, payload_cols).select(
            *map(quoted, normalized_df.columns), cleaning.COPY_COUNT_COLUMN
        )

    def _routed(self, scratch: ScratchSpace) -> DataFrame:
        """Return the deduplicated records with the columns of all tables and a ``destination``."""
        validated_df = with_validation_flags(
            self._survivors(), self.run.as_of, self.more_rules
        )
        destination = F.when(F.isnotnull("rejection_reason"), REJECT_TABLE.name)
        passthrough_cols = list(self.origin)
        if self.enforce_constraints:
            violations_df = self._violations(scratch)
            validated_df = validated_df.join(
                violations_df, F.expr("employee_id = _id_text"), "left"
            ).drop("_id_text")
            if self.reject_violations:
                validated_df = validated_df.withColumn(
                    REASON, F.coalesce(REASON, "violation")
                )
            destination = destination.when(F.isnotnull("violation"), HELD_TABLE.name)
            passthrough_cols.append("violation")

        timestamp_cols = (name for table in self.tables for name in table.stamp_columns)
        output_exprs = {
            **{
                field.name: F.col(field.name).cast(field.type)
                for field in self._widened_fields()
            },
            **cleaning.build_origin_columns(self.origin),
            **dict.fromkeys(timestamp_cols, timestamp_ntz_literal(self.run.started_at)),
            "destination": destination.otherwise(CLEAN_TABLE.name),
        }
        return cleaning.clean_and_flag_rejects(
            validated_df, self.run.as_of, passthrough_cols
        ).withColumns(output_exprs)

    def _widened_fields(self) -> list[Field]:
        target_fields = self.target.declared(CLEAN_TABLE).fields
        return [
            f
            for f in target_fields
            if f.name in CLEAN_COLUMNS and f not in CLEAN_TABLE.fields
        ]

    def _violations(self, scratch: ScratchSpace) -> DataFrame:
        """Return the raw ``_id_text`` and ``violation`` of clean rows that violate a constraint.

        This requires a second scan, which shuffles only a few columns. The wide rows are already
        partitioned by that id, so they are still shuffled and written only once.
        """
        validated_df = validate_records(self.raw, self.run.as_of, self.more_rules)
        typed_df = cleaning.convert_raw_columns(
            validated_df.withColumn("_id_text", F.col("employee_id"))
        )
        projected_df = cleaning.with_derived_columns(typed_df, self.run.as_of).select(
            *(*self.origin, "_id_text", REASON, *CLEAN_TABLE.contested_columns),
            row_level_violation(CLEAN_TABLE).alias("violation"),
        )
        valid_df = filter_valid(keep_first(projected_df, ["_id_text"], self.origin))
        violations_df = find_constraint_violations(
            valid_df, CLEAN_TABLE, self.origin, scratch
        )
        return violations_df.select("_id_text", "violation")

    def _audit(self, staged_path: str) -> dict[str, int]:
        """Compute the row counts per stage and enforce the reject threshold.

        Counts come from the staged files, so task retries cannot cause double counting.
        """
        schema = f"{cleaning.COPY_COUNT_COLUMN} bigint, rejection_reason string"
        staged_df = self.raw.sparkSession.read.schema(schema).parquet(staged_path)
        counts = cleaning.count_stages(staged_df, "rejection_reason").first()
        if counts.rejected_rows > self.max_reject_share * counts.deduplicated_rows:
            raise TooManyRejectsError(
                f"{counts.rejected_rows} of {counts.deduplicated_rows} records are rejected, so"
                f" nothing was published; the staged rows are in {staged_path}. Load a corrected"
                " export under a new run id."
            )
        return counts.asDict()

    def _report(self, counts: StageCounts) -> None:
        clean_df = self.staged_rows(CLEAN_TABLE).select(*CLEAN_COLUMNS)
        summary = {
            **asdict(self.run),
            **asdict(counts),
            "clean_schema": dict(clean_df.dtypes),
            "clean_rows": [row.asDict() for row in clean_df.take(PREVIEW_ROWS)],
        }
        report(
            self.raw.sparkSession,
            self.target.staging_folder(self.run).path,
            "load",
            summary,
        )
