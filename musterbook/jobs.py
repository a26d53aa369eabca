"""Job discovery. A job is a public function whose first parameters are ``spark, data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from musterbook import learning, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(module_info.name)
    return jobs


def get_module_jobs(module_name: str) -> dict[str, Job]:
    members = vars(importlib.import_module(module_name)).items()
    return {name: member for name, member in members if _is_job(member, module_name)}


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
