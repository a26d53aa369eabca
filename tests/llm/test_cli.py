"""Tests for the corpus jobs CLI."""

import pytest

from musterbook.llm.cli import main
from tests.llm.support import corpus


def test_job_writes_output(spark, tmp_path):
    # The password is a fake test value.
    docs = corpus(spark, ["password=made-up-word", "Nothing here"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(["secret_scan", str(tmp_path), f"{tmp_path}/found"])
    result_df = spark.read.parquet(f"{tmp_path}/found").select("doc_id", "spans")
    assert dict(result_df.collect()) == {0: "assign:0:21", 1: ""}


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "class of near copies" in capsys.readouterr().out
