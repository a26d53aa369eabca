"""Run ID and timestamps. No other part of the library reads the system clock."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime

# A fixed default timestamp keeps results reproducible when a job is called without one.
DEFAULT_RUN_AT = datetime(2026, 3, 24, 10, 0, 0)
DEFAULT_AS_OF = DEFAULT_RUN_AT.date()


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Run:
    """Metadata for a job run. A restart reuses the ``run_id``; a rerun gets a new one.

    ``as_of`` is the reference date for future-date checks and age calculations.
    ``started_at`` is the audit timestamp written to rows.
    """

    as_of: date
    started_at: datetime
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", self.run_id):
            raise ValueError(
                f"a run id has only letters, digits, _ . and -, got {self.run_id!r}"
            )

    @classmethod
    def at(cls, started_at: datetime) -> Run:
        """Create a run starting at ``started_at``, using its date as ``as_of``."""
        return cls(started_at.date(), started_at)
