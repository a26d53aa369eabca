"""Tests that each job with a reference SQL query returns exactly the same result as DuckDB."""

import importlib
import importlib.util

import pytest

from musterbook.jobs import discover_jobs
from tests.support import assert_matches_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    job = JOBS_WITH_SQL[name]
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)
