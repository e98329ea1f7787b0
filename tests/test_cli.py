"""Tests for CLI settings, exit codes and an end-to-end run."""

import json
import subprocess
import sys
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.helpers import read_csv_rows, options
from tillbook.cli import main
from tillbook.named_queries import discover_queries
from tillbook.session import overriding
from tillbook.workspace import generate_unique_name


def test_module_entry_point_lists_all_queries():
    command = [sys.executable, "-m", "tillbook", "list-queries"]
    output = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    assert [line.split(":")[0] for line in output.splitlines()] == sorted(
        discover_queries()
    )


def test_missing_settings_are_reported_together_with_exit_code_1(spark, capsys):
    with overriding(spark, {"spark.tillbook.curated_path": "/from/spark/settings"}):
        assert main(["curate"]) == 1
    assert (
        "Missing required settings: raw_path, dimension_database"
        in capsys.readouterr().err
    )


@pytest.mark.usefixtures("spark")
def test_empty_output_fails_validation(tmp_path, capsys):
    assert main(["validate", *options(curated_path=tmp_path)]) == 1
    assert "holds no curated rows" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_rejects_output_path_containing_input_path(tmp_path, capsys):
    assert (
        main(
            ["analyze", *options(curated_path=tmp_path / "curated", csv_path=tmp_path)]
        )
        == 1
    )
    assert "lies within" in capsys.readouterr().err


def test_stage_failure_aborts_run_and_rerun_completes(spark, awkward_dir, tmp_path):
    (tmp_path / "raw").mkdir()
    days = ["2024-01-05", "2024-02-06", "2025-01-01"]
    sales = [
        {"transaction_id": "T", "amount": 1.1, "date": day, "category_id": 1}
        for day in days
    ]
    (tmp_path / "raw" / "a.json").write_text("\n".join(map(json.dumps, sales)))
    database = generate_unique_name("sales")
    report_path = tmp_path / "report"
    run_args = options(
        raw_path=tmp_path / "raw",
        loads_path=f"{awkward_dir}/category_loads.parquet",
        initial_dimension_path=f"{awkward_dir}/dim_category.parquet",
        dimension_database=tmp_path / "db",
        dimension_schema=generate_unique_name("public"),
        curated_path=tmp_path / "curated",
        database=database,
        report_path=report_path,
    )
    with patch(
        "tillbook.jobs.end_to_end.publish", side_effect=OSError("catalog is down")
    ):
        assert main(["run", *run_args]) == 1
    assert not report_path.exists()
    assert main(["run", *run_args]) == 0
    header = ["category_name", "total_sales", "total_transactions"]
    assert read_csv_rows(report_path) == [header, ["Herbs", "2.2", "2"]]

    daily_args = options(
        name="daily", since="2024-02-01", database=database, csv_path=report_path
    )
    assert main(["report", *daily_args]) == 0
    assert read_csv_rows(report_path)[1:] == [["2024-02-06", "1.1", "1"]]

    statement = "SELECT count(*) AS days FROM curated_transactions"
    assert (
        main(
            [
                "sql",
                *options(statement=statement, database=database, csv_path=report_path),
            ]
        )
        == 0
    )
    assert read_csv_rows(report_path) == [["days"], ["2"]]
