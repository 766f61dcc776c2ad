"""Tests for the stored output and idempotency of merges, reloads and refreshes."""

from datetime import date

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_expected_sql,
    file_mtimes,
    records,
    stored,
    write_inputs,
)
from wardstar.errors import QualityError
from wardstar.plans.upkeep import history, merges, restatements
from wardstar.plans.upkeep.mart_refresh import incremental_mart_refresh
from wardstar.sources.layout import PARTITION_COLUMN
from wardstar.sources.tables import read_table
from wardstar.vocabulary import BOARDING, ED_CONDITION, TOTAL_SCORE

MERGES = {
    "hospital_reference": merges.merge_hospitals,
    "ed_readings": merges.merge_readings,
    "hospital_scores": merges.merge_scores,
}


def merged_rows(data_dir, table):
    rows = run_expected_sql(data_dir, MERGES[table].__name__)
    return [
        {name: value for name, value in row.items() if name != "merge_action"}
        for row in rows
    ]


@pytest.mark.parametrize("table", MERGES)
def test_merge_is_idempotent_and_does_not_modify_input(spark, odd_dir, tmp_path, table):
    input_mtimes = file_mtimes(odd_dir)
    MERGES[table](spark, odd_dir, str(tmp_path))
    rerun_rows = records(MERGES[table](spark, odd_dir, str(tmp_path)))
    assert {row["merge_action"] for row in rerun_rows} == {"kept", "unchanged"}
    assert_same_rows(stored(tmp_path, table), merged_rows(odd_dir, table))
    assert file_mtimes(odd_dir) == input_mtimes


def test_merge_rewrites_only_exported_years_and_output_is_readable(
    spark, odd_dir, tmp_path
):
    merges.working_copy(spark, odd_dir, str(tmp_path), "ed_readings")
    mtimes_2021 = {
        file: mtime
        for file, mtime in file_mtimes(tmp_path).items()
        if f"{PARTITION_COLUMN}=2021" in str(file)
    }
    merges.merge_readings(spark, odd_dir, str(tmp_path))
    assert mtimes_2021 and mtimes_2021.items() <= file_mtimes(tmp_path).items()
    assert_same_rows(
        read_table(spark, str(tmp_path), "ed_readings"),
        merged_rows(odd_dir, "ed_readings"),
    )


def test_merge_populates_empty_table(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, score_export=generate_edge_case_tables()["score_export"]
    )
    assert_same_rows(
        merges.merge_scores(spark, data_dir), run_expected_sql(data_dir, "merge_scores")
    )


def test_merge_rejects_target_with_duplicate_keys(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, hospital_reference=[{"facility_id": "007001"}] * 2
    )
    with pytest.raises(QualityError, match="unique"):
        merges.merge_hospitals(spark, data_dir)


def test_incremental_mart_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    merged = {table: merged_rows(odd_dir, table) for table in MERGES}
    expected = run_expected_sql(
        write_inputs(tmp_path / "merged", **generate_edge_case_tables() | merged),
        "hospital_mart",
    )
    incremental_mart_refresh(spark, odd_dir, str(tmp_path))
    assert_same_rows(stored(tmp_path, "hospital_mart"), expected)

    rerun_rows = records(incremental_mart_refresh(spark, odd_dir, str(tmp_path)))
    assert {row["change_kind"] for row in rerun_rows} == {"same"}
    assert_same_rows(stored(tmp_path, "hospital_mart"), expected)


def write_batch(data_dir, year, minutes, facility_id="7001", **tables):
    window = {"start_date": f"01/01/{year}", "end_date": f"12/31/{year}"}
    row = {
        "facility_id": facility_id,
        "condition_name": ED_CONDITION,
        "measure_id": "OP_18d",
        **window,
    }
    return write_inputs(data_dir, care_export=[{**row, "score": minutes}], **tables)


def test_correction_rewrites_one_bucket_and_rerun_rewrites_none(
    spark, odd_dir, tmp_path
):
    def merge_and_get_rewritten_partitions():
        mtimes_before = file_mtimes(tmp_path / "ed_readings.parquet")
        merges.merge_readings(
            spark, write_batch(tmp_path / "in", 2024, "1"), str(tmp_path)
        )
        changed_files = (
            file_mtimes(tmp_path / "ed_readings.parquet").items()
            ^ mtimes_before.items()
        )
        return {
            file.parent.name for file, _ in changed_files if file.suffix == ".parquet"
        }

    merges.working_copy(spark, odd_dir, str(tmp_path), "ed_readings")
    assert (
        len(list((tmp_path / "ed_readings.parquet").glob(f"{PARTITION_COLUMN}=2024*")))
        > 1
    )
    assert len(merge_and_get_rewritten_partitions()) == 1
    assert merge_and_get_rewritten_partitions() == set()


def test_refresh_includes_prior_refreshes_and_intervening_merges(spark, tmp_path):
    def refresh(data_dir):
        mart_df = incremental_mart_refresh(spark, data_dir, str(tmp_path))
        return sorted(
            mart_df.select("ccn", BOARDING, TOTAL_SCORE, "change_kind").collect()
        )

    score_row = {"facility_id": "7001", "fiscal_year": "2026", TOTAL_SCORE: "40"}
    refresh(write_batch(tmp_path / "first", 2024, "300", score_export=[score_row]))
    second_batch_dir = write_batch(tmp_path / "second", 2025, "200")
    assert refresh(second_batch_dir) == [("007001", 300.0, 40.0, "same")]
    merges.merge_readings(
        spark, write_batch(tmp_path / "third", 2023, "500"), str(tmp_path)
    )
    assert refresh(second_batch_dir) == [("007001", 500.0, 40.0, "changed")]


def test_reload_writes_only_requested_fiscal_year(spark, odd_dir, tmp_path):
    def reload(year):
        report_df = restatements.replace_fiscal_year(
            spark, odd_dir, str(tmp_path), fiscal_year=year
        )
        return {
            row.fiscal_year for row in report_df.collect() if row.added or row.removed
        }

    assert reload(2026) == {2026}
    mtimes_before = file_mtimes(tmp_path / "hospital_scores.parquet")
    assert reload(2025) == set()
    assert reload(2027) == {2027}
    assert reload(2027) == set()
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        restatements.backfill_payment_factors(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            stored(tmp_path, "fact_performance"),
            run_expected_sql(odd_dir, "backfill_payment_factors"),
        )


def test_readings_as_of_returns_snapshots_for_given_dates(spark, odd_dir):
    date_before_history = date(2020, 1, 1)
    as_of_date = date(2026, 4, 1)
    expected = [
        row
        for row in run_expected_sql(odd_dir, "readings_as_of")
        if row["as_of"] == as_of_date
    ]
    assert_same_rows(
        history.readings_as_of(spark, odd_dir, dates=[date_before_history, as_of_date]),
        expected,
    )
