"""Tests for load reruns, restarts and failures against both target types."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from musterbook.loader import LoadPipeline
from musterbook.operators import merge
from musterbook.operators.cleaning import ROW_ORIGIN
from musterbook.plans.changes import upsert_roster
from musterbook.plans.migration import create_tables
from musterbook.run import Run
from musterbook.schemas import CLEAN_TABLE, REJECT_TABLE
from tests.support import export, record

RUN_AT = datetime(2026, 3, 24, 10)


@pytest.fixture
def raw(spark):
    """Return synthetic records: ID 7 is duplicated, 8 shares its email, and 9 has no email."""
    return export(
        spark,
        record(),
        record(),
        record(employee_id="8"),
        record(employee_id="9", email=None),
    )


@pytest.mark.parametrize("run_id", ["", "../up", "a'b", "_hidden"])
def test_rejects_run_ids_unsafe_in_paths_or_quoted_strings(run_id):
    with pytest.raises(ValueError, match="run id"):
        Run(RUN_AT.date(), RUN_AT, run_id)
