"""Command-line interface to load an export, query the result, generate test data, or run a job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.draws import DEFAULT_SEED
from musterbook.jobs import discover_jobs, get_job_summary
from musterbook.loader import LoadPipeline, TooManyRejectsError
from musterbook.operators.cleaning import ROW_ORIGIN
from musterbook.operators.validation import strict_rules
from musterbook.operators.views import register_temp_views
from musterbook.plans.repairs import repair_files
from musterbook.run import Run, new_run_id
from musterbook.schemas import (
    CLEAN_TABLE,
    RAW_COLUMNS,
    REJECT_TABLE,
    MissingColumnsError,
)
from musterbook.sources import drops
from musterbook.sources.csv_files import CSV_LINEAGE_COLUMNS, read_export_csv, write_csv
from musterbook.sources.database import Database
from musterbook.sources.synthetic import generate_roster
from musterbook.sources.tables import select_as_strings
from musterbook.sources.warehouse import Warehouse

# Read the password from the environment to keep it out of process lists and shell history.
PASSWORD_ENV_VAR = "MUSTERBOOK_JDBC_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingColumnsError, TooManyRejectsError, FileNotFoundError) as exc:
        raise SystemExit(f"musterbook: {exc}") from exc


def _run_load(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    target = _create_target(spark, options)
    if isinstance(target, Database):
        target = replace(target, constrained=options.enforce_constraints)
    run = Run(options.as_of, datetime.now(), options.run_id or new_run_id())
    logging.getLogger(__name__).info("starting run %s", run.run_id)

    if options.format == "csv":
        raw_df = read_export_csv(
            spark, options.source, line_breaks=not options.single_line
        )
        lineage_columns = CSV_LINEAGE_COLUMNS
    elif options.format == "drop":
        files = drops.read_drop_folder(spark, options.source)
        raw_df = drops.admit(
            files, aside=target.staging_folder(run).child("unreadable_files")
        )
        lineage_columns = drops.FILE_ORIGIN
    else:
        raw_df = select_as_strings(
            spark.read.parquet(options.source), RAW_COLUMNS, *ROW_ORIGIN
        )
        lineage_columns = ROW_ORIGIN

    pipeline = LoadPipeline(
        raw_df,
        target,
        run,
        lineage_columns,
        more_rules=strict_rules() if options.strict else (),
        enforce_constraints=options.enforce_constraints,
        max_reject_share=options.max_reject_share,
    )
    counts = pipeline.execute()
    target.publish_views()
    print(json.dumps({"run_id": run.run_id, **asdict(counts)}))


def _run_repair(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    run = Run(options.as_of, datetime.now())
    repair_files(drops.read_drop_folder(spark, options.source), options.out_dir, run)


def _sql(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    target = _create_target(spark, options)
    if isinstance(target, Warehouse):
        target.open(CLEAN_TABLE, REJECT_TABLE)
    register_temp_views(target.read(CLEAN_TABLE))
    target.read(REJECT_TABLE).createOrReplaceTempView(REJECT_TABLE.name)
    _save_or_show(spark.sql(options.query), options)


def _run_generate(options: argparse.Namespace) -> None:
    roster_df = generate_roster(
        _get_spark_session(), options.rows, options.as_of, options.seed
    )
    write_csv(roster_df.select(*RAW_COLUMNS), options.out_dir)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:26} {get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job = discover_jobs()[options.job]
    available = {
        "out_dir": options.out_dir,
        "drop_dir": options.drop_dir,
        "database": options.jdbc_url and _create_database(spark, options),
        "as_of": options.as_of,
        "run_at": datetime.combine(options.as_of, datetime.now().time()),
    }
    kwargs = {
        name: available[name]
        for name in inspect.signature(job).parameters
        if name in available
    }
    _save_or_show(job(spark, options.data_dir, **kwargs), options)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("musterbook").getOrCreate()


def _create_target(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse | Database:
    if options.warehouse:
        return Warehouse(spark, options.warehouse, options.database)
    return _create_database(spark, options)


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    properties = {
        "driver": options.jdbc_class,
        "user": options.jdbc_user,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    non_empty_properties = {name: value for name, value in properties.items() if value}
    return Database(spark, options.jdbc_url, non_empty_properties, options.connections)


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )

    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--jdbc-user", help=f"the password is in {PASSWORD_ENV_VAR}"
    )
    jdbc_parser.add_argument(
        "--jdbc-class", help="connector class, needed if it comes from --jars"
    )
    jdbc_parser.add_argument(
        "--connections", type=int, default=8, help="most JDBC connections at once"
    )

    target_parser = argparse.ArgumentParser(add_help=False, parents=[jdbc_parser])
    target_group = target_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--warehouse", help="folder that holds the tables as Parquet"
    )
    target_group.add_argument("--jdbc-url", help="database that holds the tables")
    target_parser.add_argument(
        "--database", help="name of the warehouse in Spark's catalog"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the whole result to this new folder as Parquet"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )

    parser = argparse.ArgumentParser(prog="musterbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", parents=[target_parser, as_of_parser], help="clean and load an export"
    )
    load.set_defaults(command=_run_load)
    load.add_argument("source", help="file or folder of the export")
    load.add_argument(
        "--format",
        choices=("csv", "drop", "parquet"),
        default="csv",
        help="CSV with one header, CSV files with headers of their own, or Parquet with row_seq",
    )
    load.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so large CSV files can be split among tasks",
    )
    load.add_argument("--run-id", help="id of a stopped run, to finish it")
    load.add_argument(
        "--strict", action="store_true", help="also reject unreadable ids and dates"
    )
    load.add_argument(
        "--enforce-constraints",
        action="store_true",
        help="hold back rows that break the clean table's key, uniqueness or lengths; a database"
        " that lacks the tables gets them with these constraints",
    )
    load.add_argument(
        "--max-reject-share",
        type=float,
        default=1.0,
        help="publish nothing above this share",
    )

    repair = commands.add_parser(
        "repair", parents=[as_of_parser], help="repair a nine-column export"
    )
    repair.set_defaults(command=_run_repair)
    repair.add_argument("source", help="CSV file or folder of the export")
    repair.add_argument("out_dir")

    sql = commands.add_parser(
        "sql", parents=[target_parser, output_parser], help="query the loaded tables"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("query")

    generate = commands.add_parser(
        "generate", parents=[as_of_parser], help="write a dirty CSV export"
    )
    generate.set_defaults(command=_run_generate)
    generate.add_argument("out_dir")
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[as_of_parser, jdbc_parser, output_parser], help="run one job"
    )
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("--out-dir", help="where a job that writes tables keeps them")
    run.add_argument(
        "--drop-dir", help="folder of CSV files, for a job that reads dropped files"
    )
    run.add_argument("--jdbc-url", help="where a job that loads a database finds it")
    return parser
