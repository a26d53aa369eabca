"""Export schemas and target table definitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Columns of the main export, in file order. All are read as strings.
RAW_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "hire_date",
    "job_title",
    "department",
    "salary",
    "manager_id",
    "address",
    "city",
    "state",
    "zip_code",
    "birth_date",
    "status",
)
DETAIL_COLUMNS = RAW_COLUMNS[1:]
ID_COLUMNS = ("employee_id", "manager_id")
REQUIRED_COLUMNS = ("employee_id", "first_name", "last_name", "email", "hire_date")

# Columns of the nine-column export, in file order.
BRIEF_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "email",
    "department",
    "salary",
    "hire_date",
    "manager_id",
    "status",
)

# Fields included in full in every change feed event.
JOB_COLUMNS = ("job_title", "department", "salary", "manager_id", "status")

# Source schemas for the streaming jobs.
EXPORT_SCHEMA = ", ".join(
    ["row_seq bigint", *(f"{name} string" for name in RAW_COLUMNS)]
)
DROPPED_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string"
)
CHANGE_SCHEMA = (
    "change_id bigint, employee_id bigint, change_kind string, changed_at timestamp_ntz,"
    " logged_at timestamp_ntz, job_title string, department string, salary string,"
    " manager_id bigint, status string"
)

ACTIVE = "Active"
TERMINATED = "Terminated"

MONEY_TYPE = "decimal(10,2)"
PAYROLL_TYPE = "decimal(20,2)"
TENURE_TYPE = "decimal(3,1)"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with an error listing every required column missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks the columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, since file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Field:
    """A column definition. ``stamp`` columns default to the run timestamp on insert."""

    name: str
    type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    default: str | None = None
    stamp: bool = False
    indexed: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. Each run appends to log tables and overwrites all other tables."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    is_log: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.stamp]

    @property
    def stamp_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.stamp]

    @property
    def date_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "date"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{quoted(field.name)} {field.type}" for field in self.fields)

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def contested_columns(self) -> list[str]:
        """Columns with a uniqueness constraint, starting with the primary key."""
        return [self.primary_key, *self.unique_columns]

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    @property
    def defaults(self) -> dict[str, str]:
        return {field.name: field.default for field in self.fields if field.default}


# Lineage schema shared by all sources. Exports with a single sequence number populate only
# ``row_seq``; incoming files populate ``source_file`` and ``row_seq``.
LINEAGE_FIELDS = (
    Field("source_file"),
    Field("source_split", "bigint"),
    Field("row_seq", "bigint"),
)

_AUDIT_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp_ntz", stamp=True),
    Field("updated_at", "timestamp_ntz", stamp=True),
)

# Column names, types, constraints and defaults for the two tables that every load writes.
CLEAN_TABLE = Table(
    "employees_clean",
    (
        Field("employee_id", "int"),
        Field("first_name", required=True, max_length=50),
        Field("last_name", required=True, max_length=50),
        Field("full_name", required=True, max_length=100),
        Field("email", required=True, unique=True, max_length=100),
        Field("email_domain", max_length=50),
        Field("hire_date", "date", required=True, indexed=True),
        Field("job_title", max_length=100),
        Field("department", max_length=50, indexed=True),
        Field("salary", MONEY_TYPE),
        Field("salary_band", max_length=20, indexed=True),
        Field("manager_id", "int"),
        Field("address"),
        Field("city", max_length=50),
        Field("state", max_length=2),
        Field("zip_code", max_length=10),
        Field("birth_date", "date"),
        Field("age", "int"),
        Field("tenure_years", TENURE_TYPE),
        Field("status", max_length=20, default=ACTIVE, indexed=True),
        *_AUDIT_TIMESTAMP_FIELDS,
    ),
    primary_key="employee_id",
)
REJECT_TABLE = Table(
    "employees_rejected",
    (
        Field("raw_employee_id", max_length=50),
        Field("rejection_reason"),
        Field("raw_data"),
        Field("rejected_at", "timestamp_ntz", stamp=True),
    ),
    is_log=True,
)

CLEAN_COLUMNS = tuple(CLEAN_TABLE.data_columns)

# Quarantine table for cleaned rows that violate a constraint of the clean table.
HELD_TABLE = Table(
    "employees_held",
    (
        *(
            Field(field.name, field.type)
            for field in CLEAN_TABLE.fields
            if not field.stamp
        ),
        Field("violation"),
        Field("held_at", "timestamp_ntz", stamp=True),
    ),
    is_log=True,
)

# Staging table for raw file records, before any cleaning.
STAGING_TABLE = Table(
    "employees_staged",
    (
        *(
            Field(name, default=ACTIVE if name == "status" else None)
            for name in RAW_COLUMNS
        ),
        *_AUDIT_TIMESTAMP_FIELDS,
    ),
    is_log=True,
)
