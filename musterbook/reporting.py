"""Run metrics reporting for operational monitoring."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession

from musterbook.run import new_run_id
from musterbook.workspace import Folder, make_unique_path

log = logging.getLogger(__name__)


def report(
    spark: SparkSession, out_dir: str | None, report_name: str, metrics: object
) -> None:
    """Log ``metrics`` and write them to a new JSON file in ``out_dir`` or on shared storage."""
    metrics_json = json.dumps(metrics, indent=2, ensure_ascii=False, default=str)
    folder = Folder(spark, out_dir or make_unique_path(spark, "report"))
    path = folder.write(f"{report_name}-{new_run_id()}.json", metrics_json.encode())
    log.info("%s (kept in %s): %s", report_name, path, metrics_json)
