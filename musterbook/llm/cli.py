"""Run one corpus job on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from musterbook.jobs import get_module_jobs, get_job_summary


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_module_jobs("musterbook.llm.jobs")
    parser = argparse.ArgumentParser(
        prog="musterbook.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:19} {get_job_summary(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("result_dir", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).getOrCreate()
    jobs[args.job](spark, args.data_dir).write.parquet(args.result_dir)
