"""End-to-end CLI tests, from generating an export to querying the loaded tables."""

import json

import pytest

from musterbook.cli import main
from musterbook.jobs import discover_jobs
from musterbook.schemas import BRIEF_COLUMNS
from tests.support import read_parquet_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "layout", [["--format", "csv"], ["--single-line"], ["--format", "drop"]]
)
def test_generate_load_and_query(spark, tmp_path, capsys, layout):
    source_path = tmp_path / "export"
    target_args = ["--warehouse", tmp_path / "warehouse"]
    run("generate", source_path, "--rows", 1100, "--as-of", "2026-03-24")
    run("load", source_path, *layout, *target_args, "--as-of", "2026-03-24")
    counts = json.loads(capsys.readouterr().out)
    assert counts["raw_rows"] == 1100
    assert (
        counts["deduplicated_rows"] == counts["accepted_rows"] + counts["rejected_rows"]
    )
    assert counts["final_rows"] == pytest.approx(1100 * 0.97 * 2 / 3 * 0.95, rel=0.1)

    run(
        "sql",
        *target_args,
        "SELECT sum(headcount) AS n FROM dept_summary",
        "--save",
        tmp_path / "n",
    )
    assert spark.read.parquet(str(tmp_path / "n")).first().n == counts["final_rows"]


def test_jdbc_load_is_idempotent_for_same_run_id(small_dir, tmp_path, capsys):
    target_args = ["--jdbc-url", f"jdbc:derby:{tmp_path}/db;create=true"]
    source_args = [f"{small_dir}/roster_raw.parquet", "--format", "parquet"]
    for _ in range(2):
        run("load", *source_args, *target_args, "--strict", "--run-id", "week-12")
    first_counts, second_counts = map(json.loads, capsys.readouterr().out.splitlines())
    assert first_counts == second_counts
    run("sql", *target_args, "SELECT count(*) FROM employees_rejected")
    assert f"|{first_counts['rejected_rows']} " in capsys.readouterr().out


def test_repairs_nine_column_csv(spark, tmp_path):
    # Synthetic employees: one with no email, one with no salary, and one inactive.
    lines = [
        ",".join(BRIEF_COLUMNS),
        "E71,Bram,Ito,,Stores,64000,2021-06-01,M1,active",
        "E72,Odile,Lund,odile@firm.example,Stores,NULL,2024-03-25,M1,Active",
        "E73,Ann,Lind,ann@firm.example,Stores,91000,2015-01-01,M1,inactive",
    ]
    (tmp_path / "brief.csv").write_text("\n".join(lines))
    run("repair", tmp_path / "brief.csv", tmp_path / "out", "--as-of", "2026-03-24")
    repaired_df = spark.read.csv(str(tmp_path / "out" / "repaired"), header=True)
    actual_df = repaired_df.select(
        "employee_id", "email", "salary", "salary_band", "experience_years"
    )
    assert sorted(actual_df.collect()) == [
        ("E71", "unknown@company.com", "64000.00", "Mid", "4"),
        ("E72", "odile@firm.example", "50000.00", "Junior", "1"),
    ]


def test_runs_job_by_name(small_dir, capsys):
    run("run", "stored_headcount", small_dir)
    assert (
        f"|{len(read_parquet_rows(small_dir, 'roster_stored'))} "
        in capsys.readouterr().out
    )


def test_lists_all_jobs_with_descriptions(capsys):
    run("jobs")
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == discover_jobs().keys()


def test_invalid_source_or_warehouse_exits_with_error_message(tmp_path):
    source_path = tmp_path / "short.csv"
    target_args = ["--warehouse", tmp_path / "warehouse"]
    source_path.write_text("employee_id,first_name\n")
    with pytest.raises(SystemExit, match="lacks the columns: last_name, email"):
        run("load", source_path, *target_args)
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        run("sql", *target_args, "SELECT * FROM employees_clean")
    assert list(tmp_path.iterdir()) == [source_path]
