"""Tests for the warehouse build: stored tables, strict mode, restarts and readiness."""

import shutil
from datetime import date

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_same_rows,
    run_expected_sql,
    file_mtimes,
    stored,
    write_inputs,
)
from wardstar.errors import ConfigError, MissingInputError, QualityError
from wardstar.jobs import find_jobs
from wardstar.plans.upkeep.restatements import replace_fiscal_year
from wardstar.plans.warehouse import publish
from wardstar.plans.warehouse.build import (
    WarehouseBuild,
    build_warehouse,
    warehouse_status,
)
from wardstar.plans.warehouse.refresh import (
    STAGES,
    LayerPaths,
    RefreshPipeline,
    refresh_from_exports,
)
from wardstar.plans.warehouse.star import MART, TABLES, VIEWS, StarSchema, is_ready
from wardstar.sources.layout import PARTITION_COLUMN
from wardstar.vocabulary import BOARDING, IMPACT, TIER, TOTAL_SCORE


def reading(facility_id, score, measure_id="OP_18d", year=2024):
    return {
        "facility_id": facility_id,
        "measure_id": measure_id,
        "start_date": date(year, 1, 1),
        "end_date": date(year, 12, 31),
        "score_raw": score,
        "score_available": True,
    }


def make_score_record(facility_id, fiscal_year, total_score, state="TX"):
    return {
        "facility_id": facility_id,
        "fiscal_year": fiscal_year,
        TOTAL_SCORE: total_score,
        "state": state,
    }


@pytest.fixture
def sound_tables():
    """Three synthetic hospitals that pass all data tests: one in both sources and one unique to each."""
    return {
        "hospital_reference": [
            {"facility_id": "007001"},
            {"facility_id": "007002", "state": "TX"},
        ],
        "ed_readings": [
            reading("007001", "310", year=2023),
            reading("007001", "90"),
            reading("007002", "270"),
        ],
        "hospital_scores": [
            make_score_record("007001", 2025, 48.0, state="OH"),
            make_score_record("007001", 2026, 23.4),
            make_score_record("007003", 2026, 5.9),
        ],
        "adjustment_tier_reference": generate_edge_case_tables()[
            "adjustment_tier_reference"
        ],
    }


def test_mart_matches_hand_computed_rows(spark, tmp_path, sound_tables):
    mart_df = publish.hospital_mart(spark, write_inputs(tmp_path, **sound_tables))
    columns = ("ccn", "state", "present_in_ed", BOARDING, TOTAL_SCORE, TIER, IMPACT)
    assert sorted(
        mart_df.select(*columns, "boarding_time_percentile_in_state").collect()
    ) == [
        ("007001", "TX", True, 310.0, 23.4, "Lagging", -100_000.0, 0.5),
        ("007002", "TX", True, 270.0, None, None, None, 0.0),
        ("007003", "TX", False, None, 5.9, None, None, 1.0),
    ]


def test_strict_build_applies_fiscal_year_and_base_revenue(
    spark, tmp_path, sound_tables
):
    data_dir = write_inputs(tmp_path, **sound_tables)
    build_warehouse(
        spark, data_dir, data_dir, fiscal_year=2025, base_revenue=1_000, strict=True
    )
    impacts = {row["ccn"]: row[IMPACT] for row in stored(data_dir, MART)}
    assert impacts == {"007001": 20.0, "007002": None, "007003": None}
    assert is_ready(spark, data_dir)
    assert not StarSchema.open(spark, data_dir).given
    for name in (*VIEWS, "dim_hospital"):
        assert_same_rows(spark.table(name), run_expected_sql(data_dir, name))


def test_strict_build_skips_tables_downstream_of_failed_model(
    spark, tmp_path, sound_tables
):
    sound_tables["ed_readings"].append(reading("007001", "1", measure_id="RETIRED"))
    data_dir = write_inputs(tmp_path, **sound_tables)
    with pytest.raises(QualityError, match="stage_readings.accepted_values"):
        build_warehouse(spark, data_dir, data_dir, strict=True)
    skipped_tables = [
        name for name in TABLES if not (tmp_path / f"{name}.parquet").exists()
    ]
    assert skipped_tables == ["fact_ed_measure", MART]
    with pytest.raises(MissingInputError):
        warehouse_status(spark, data_dir)


@pytest.mark.parametrize("name", [*TABLES, "warehouse_tests"])
def test_build_writes_all_tables_and_test_report(odd_dir, odd_warehouse, name):
    assert_same_rows(stored(odd_warehouse, name), run_expected_sql(odd_dir, name))


def test_warehouse_status_reports_table_counts(spark, odd_dir, odd_warehouse):
    assert_same_rows(
        warehouse_status(spark, odd_warehouse),
        run_expected_sql(odd_dir, "build_warehouse"),
    )


def test_warehouse_is_not_ready_when_mart_is_missing_or_corrupt(
    spark, odd_warehouse, tmp_path
):
    shutil.copytree(f"{odd_warehouse}/_progress", tmp_path / "_progress")
    assert not is_ready(spark, str(tmp_path))
    (tmp_path / f"{MART}.parquet").write_text("made-up bytes in place of a table")
    assert not is_ready(spark, str(tmp_path))


def test_restart_reuses_completed_tables_only_if_input_is_unchanged(
    spark, tmp_path, sound_tables
):
    data_dir = write_inputs(tmp_path / "in", **sound_tables)
    warehouse_dir = tmp_path / "out"

    def run_build():
        WarehouseBuild(StarSchema(spark, data_dir), str(warehouse_dir)).complete(
            ["dim_hospital"]
        )
        return file_mtimes(warehouse_dir / "dim_hospital.parquet")

    assert run_build() == run_build()
    assert not is_ready(spark, str(warehouse_dir))
    write_inputs(tmp_path / "in", hospital_reference=[{"facility_id": "007009"}])
    run_build()
    assert [row["ccn"] for row in stored(warehouse_dir, "dim_hospital")] == ["007009"]


def test_dim_hospital_reports_ids_with_unexpected_length(spark, odd_dir, tmp_path):
    publish.dim_hospital(spark, odd_dir, str(tmp_path))
    assert stored(tmp_path, "odd_length_ids") == [{"ccn": "0070011"}]


def test_refresh_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_stage(_pipeline):
        raise Stop

    assert refresh_from_exports(spark, odd_dir, str(tmp_path), stage="ingest") is None
    completed_mtimes = file_mtimes(tmp_path / "extracts")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RefreshPipeline, "load", fail_stage)
        refresh_from_exports(spark, odd_dir, str(tmp_path))
    completed_mtimes |= file_mtimes(tmp_path / "standardized")

    mart_df = refresh_from_exports(spark, odd_dir, str(tmp_path))
    assert_same_rows(mart_df, run_expected_sql(odd_dir, "refresh_from_exports"))
    assert completed_mtimes.items() <= file_mtimes(tmp_path).items()

    landed_files = file_mtimes(tmp_path / "landed" / "hospital_scores.parquet")
    replace_fiscal_year(spark, odd_dir, str(tmp_path / "landed"))
    replaced_partitions = {
        file.parent.name
        for file in landed_files
        if file.suffix == ".parquet" and not file.exists()
    }
    assert (
        replaced_partitions
        == {f"{PARTITION_COLUMN}=2026"}
        != {file.parent.name for file in landed_files}
    )


def test_downstream_stages_rerun_after_stage_runs_or_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], set()

    def record_stage(name, _pipeline):
        executed_stages.append(name)
        if name in failing_stages:
            raise Stop

    def run(*stages):
        for stage in stages:
            executed_stages.clear()
            RefreshPipeline(spark, LayerPaths.under(odd_dir, str(tmp_path))).run(stage)
        return tuple(executed_stages)

    for name in STAGES:
        monkeypatch.setattr(
            RefreshPipeline,
            name,
            lambda pipeline, name=name: record_stage(name, pipeline),
        )
    assert run("load", None) == STAGES
    assert run("ingest", "standardize", "load", "standardize", None) == STAGES[2:]
    run("ingest", "standardize")
    failing_stages.add("ingest")
    with pytest.raises(Stop):
        run("ingest")
    failing_stages.clear()
    assert run(None) == STAGES


def test_build_in_input_dir_is_reused_only_if_input_is_unchanged(
    spark, tmp_path, sound_tables
):
    data_dir = write_inputs(tmp_path, **sound_tables)
    build_warehouse(spark, data_dir, data_dir)
    assert MART in StarSchema.open(spark, data_dir).given
    sound_tables["hospital_reference"].append({"facility_id": "007004"})
    assert (
        StarSchema.open(
            spark, write_inputs(tmp_path, **sound_tables)
        ).dim_hospital.count()
        == 4
    )


@pytest.mark.parametrize("name", ["warehouse_tests", "measure_percentiles"])
def test_jobs_reading_landed_tables_accept_separate_warehouse_dir(
    spark, odd_dir, odd_warehouse, name
):
    assert_same_rows(
        find_jobs()[name](spark, odd_dir, warehouse_dir=odd_warehouse),
        run_expected_sql(odd_dir, name),
    )


def test_unknown_stage_raises_config_error(spark, odd_dir):
    with pytest.raises(ConfigError):
        refresh_from_exports(spark, odd_dir, stage="polish")
