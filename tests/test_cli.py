"""Tests for the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_expected_sql, stored
from wardstar import cli
from wardstar.jobs import find_jobs
from wardstar.vocabulary import IMPACT


def test_all_jobs_are_listed_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(find_jobs()) <= set(cli.build_parser().format_help().split())
    assert set(find_jobs()) <= set(re.findall(r"`(\w+)`", readme))


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "build_warehouse",
            "in",
            "--output-dir",
            "out",
            "--fiscal-year",
            "2025",
            "--strict",
        ]
    )
    assert (args.fiscal_year, args.strict) == (2025, True)
    assert (
        parse_args(["load_sources", "in", "--output-dir", "out", "--no-halt"]).halt
        is False
    )
    assert parse_args(["readings_as_of", "in", "--dates", "2026-02-01"]).dates == [
        date(2026, 2, 1)
    ]


def test_job_that_writes_tables_requires_output_dir():
    with pytest.raises(SystemExit):
        cli.main(["hospital_mart", "in"])


@pytest.mark.usefixtures("spark")
def test_job_writes_tables_and_prints_result(odd_dir, tmp_path, capsys):
    options = ["--output-dir", str(tmp_path), "--base-revenue", "100"]
    assert cli.main(["fact_performance", odd_dir, *options]) == 0
    assert {row[IMPACT] for row in stored(tmp_path, "fact_performance")} == {
        -1.0,
        0.0,
        2.0,
        None,
    }
    assert IMPACT in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_result_option_writes_parquet(odd_dir, tmp_path):
    assert (
        cli.main(
            ["coverage_summary", odd_dir, "--result", f"{tmp_path}/coverage.parquet"]
        )
        == 0
    )
    assert_same_rows(
        stored(tmp_path, "coverage"), run_expected_sql(odd_dir, "coverage_summary")
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_returns_exit_code_one(tmp_path, caplog):
    assert cli.main(["coverage_summary", str(tmp_path)]) == 1
    assert "input not found" in caplog.text
