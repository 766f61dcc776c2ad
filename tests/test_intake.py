"""Test what the ingestion jobs write, quarantine and reject. All hospitals here are fictional."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    run_expected_sql,
    create_df,
    records,
    stored,
    write_inputs,
)
from wardstar.errors import ConfigError, MissingInputError, QualityError
from wardstar.plans.intake import (
    bulk_load,
    extracts,
    loader,
    published,
    scores,
    standardize,
)
from wardstar.plans.intake.bulk_load import TypedColumn
from wardstar.sources.schemas import CARE_HEADERS
from wardstar.vocabulary import ED_CONDITION

CARE_CSV = f"""{",".join(CARE_HEADERS)}
007001,Alder,1 Elm St,Ashby,TX,00501,,,{ED_CONDITION},OP_18d,Boarding,200,9,,01/01/2024,12/31/2024
007001,"Alder ""North""\","1 Elm St,
Wing B",Ashby,TX,00501,,,{ED_CONDITION},OP_18d,Boarding,210,9,,01/01/2024,12/31/2024
007002,Birch,2 Oak St,Byron,OH,44001,,,Sepsis,SEP_1,Sepsis,70,9,,01/01/2024,12/31/2024
"""

BEDS_CONFIG = """
[[tables]]
name = "{name}"
input = "beds.csv"
format = "csv"
id_column = "facility_id"
headers = {{ "Facility ID" = "facility_id", "Beds" = "beds", "Opened" = "opened" }}
columns = {{ facility_id = "string", beds = "int", opened = "date", absent = "double" }}
rules = [
    {{ kind = "range", columns = ["beds"], maximum = {most_beds} }},
    {{ kind = "row_count_min", minimum = {least_rows} }},
]
"""


def make_care_row(**overrides):
    return {
        "line_id": 1,
        "submitted_at": datetime(2026, 1, 1, tzinfo=UTC),
        "facility_id": "7001",
        "condition_name": ED_CONDITION,
        "measure_id": "OP_18d",
        **overrides,
    }


def test_ingest_and_standardize_outputs_reconcile_with_source(spark, odd_dir, tmp_path):
    outcome_counts = Counter()
    for row in run_expected_sql(odd_dir, "export_reconciliation"):
        outcome_counts[row["outcome"]] += row["row_count"]

    for _ in range(2):
        hospitals = records(extracts.ingest_care_export(spark, odd_dir, str(tmp_path)))
    n_extracted = sum(row["measure_rows"] for row in hospitals)
    missing_key_rows = stored(tmp_path, "keyless_care_lines")
    assert (
        n_extracted + len(missing_key_rows)
        == outcome_counts.total() - outcome_counts["other_condition"]
    )

    standardize.standardize_readings(
        spark, "unused", str(tmp_path), extract_dir=str(tmp_path)
    )
    assert len(stored(tmp_path, "ed_readings")) == outcome_counts["kept"]
    quarantined_ids = {
        row["line_id"]
        for row in missing_key_rows + stored(tmp_path, "unusable_care_lines")
    }
    valid_ids = {
        row["line_id"] for row in run_expected_sql(odd_dir, "stream_ingest_readings")
    }
    ed_rows = [
        row
        for row in stored(odd_dir, "care_export")
        if row["condition_name"] == ED_CONDITION
    ]
    assert quarantined_ids == {row["line_id"] for row in ed_rows} - valid_ids


def test_export_without_emergency_rows_raises_and_writes_nothing(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", care_export=[make_care_row(condition_name="Sepsis")]
    )
    with pytest.raises(QualityError):
        extracts.ingest_care_export(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_readings_are_not_written_when_all_rows_are_invalid(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", care_export=[make_care_row(start_date="02/30/2024")]
    )
    with pytest.raises(QualityError):
        standardize.standardize_readings(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "ed_readings.parquet").exists()
    assert [row["defect"] for row in stored(tmp_path, "unusable_care_lines")] == [
        "bad_date"
    ]


@pytest.mark.parametrize(
    "job", [standardize.standardize_hospitals, standardize.standardize_readings]
)
def test_standardize_raises_on_missing_extracts(spark, odd_dir, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(spark, odd_dir, extract_dir=str(tmp_path))


def test_csv_ingest_preserves_leading_zeros_and_line_breaks(spark, tmp_path):
    (tmp_path / "care.csv").write_text(CARE_CSV)
    (hospital,) = extracts.ingest_care_export(
        spark, "unused", csv_path=str(tmp_path / "care.csv")
    ).collect()
    assert hospital == (
        "007001",
        'Alder "North"',
        "1 Elm St,\nWing B",
        "Ashby",
        "TX",
        "00501",
        None,
        None,
        2,
    )


def test_csv_tables_are_imported_with_declared_types(spark, tmp_path):
    score_headers = ",".join(published.get_export_headers()["score_export"])
    (tmp_path / "care_export.csv").write_text(CARE_CSV)
    (tmp_path / "score_export.csv").write_text(
        f"{score_headers}\n2026,007001,Alder,,Ashby,TX,,,1,2,3,4,10\n"
    )
    tiers_csv = "tier_label,min_score,adjustment_rate\nTop,48,.02"
    (tmp_path / "adjustment_tier_reference.csv").write_text(tiers_csv)
    counts = published.import_csv_tables(spark, str(tmp_path), str(tmp_path))

    assert dict(counts.collect()) == {
        "care_export": 3,
        "score_export": 1,
        "adjustment_tier_reference": 1,
    }
    expected_tier = {"min_score": 48.0, "tier_label": "Top", "adjustment_rate": 0.02}
    assert stored(tmp_path, "adjustment_tier_reference") == [expected_tier]
    (score_row,) = scores.load_score_export(spark, str(tmp_path)).collect()
    assert (score_row.facility_id, score_row.city, score_row.safety_score) == (
        "007001",
        "Ashby",
        2.0,
    )


def test_line_ids_increase_within_import_and_are_unique_across_imports(spark, tmp_path):
    all_ids = []
    for i in range(6):
        path = tmp_path / f"{i}.csv"
        path.write_text(CARE_CSV)
        line_ids = [
            row.line_id
            for row in published.read_published_csv(
                spark, str(path), "care_export"
            ).collect()
        ]
        assert line_ids == sorted(line_ids)
        all_ids += line_ids
    assert len(set(all_ids)) == 6 * 3


def test_load_all_sources_rejects_output_dir_of_previous_load(spark, odd_dir, tmp_path):
    (tmp_path / "halt" / "ed_readings.parquet").mkdir(parents=True)
    with pytest.raises(ConfigError, match="earlier load"):
        loader.load_all_sources(spark, odd_dir, str(tmp_path))


def test_import_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "adjustment_tier_reference.csv").write_text(
        "tier_label,min_score\nTop,48"
    )
    with pytest.raises(MissingInputError, match="adjustment_rate"):
        published.import_csv_tables(spark, str(tmp_path))


@pytest.fixture
def beds_dir(tmp_path):
    """Create three sources defined only in config. The second violates both of its quality rules."""
    (tmp_path / "beds.csv").write_text(
        "Facility ID,Beds,Opened\n007001,120,1999-05-01\n7002,N/A,soon\n"
    )
    for name, max_beds, min_rows in (
        ("first", 500, 1),
        ("second", 100, 3),
        ("third", 500, 1),
    ):
        config = BEDS_CONFIG.format(name=name, most_beds=max_beds, least_rows=min_rows)
        (tmp_path / f"{name}.toml").write_text(config)
    return str(tmp_path)


def test_halt_mode_reports_all_failed_checks_and_stops_writing(
    spark, beds_dir, tmp_path
):
    with pytest.raises(QualityError) as exc_info:
        loader.load_sources(spark, beds_dir, str(tmp_path / "out"), config_dir=beds_dir)
    failed_checks = [
        (failure.table, failure.rule.name) for failure in exc_info.value.failures
    ]
    assert failed_checks == [("second", "range[beds]"), ("second", "row_count_min[3]")]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["first.parquet"]


def test_new_source_requires_only_config(spark, beds_dir):
    report = loader.load_sources(
        spark, beds_dir, beds_dir, source="second", halt=False, config_dir=beds_dir
    )
    assert [(row.failure_count, row.landed_rows) for row in report.collect()] == [
        (1, 2),
        (1, 2),
    ]
    assert stored(beds_dir, "second") == [
        {"facility_id": "007001", "beds": 120, "opened": date(1999, 5, 1)},
        {"facility_id": "007002", "beds": None, "opened": None},
    ]


def test_score_load_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError):
        scores.load_score_export(spark, str(tmp_path))


def test_score_load_writes_quality_check_results(spark, odd_dir, tmp_path):
    scores.load_score_export(spark, odd_dir, str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/score_export_checks.parquet").drop(
        "table_name"
    )
    assert_same_rows(report, run_expected_sql(odd_dir, "score_rule_report"))


def test_every_score_row_is_either_accepted_or_rejected(spark, odd_dir, tmp_path):
    scores.quarantine_score_rows(spark, odd_dir, str(tmp_path))
    output_rows = stored(tmp_path, "accepted_score_lines") + stored(
        tmp_path, "rejected_score_lines"
    )
    source_by_id = {row["line_id"]: row for row in stored(odd_dir, "score_export")}
    assert sorted(row["line_id"] for row in output_rows) == sorted(source_by_id)
    assert all(
        row["raw"] == source_by_id[row["line_id"]]
        for row in output_rows
        if "raw" in row
    )


def test_bulk_load_leaves_target_empty_if_any_row_is_invalid(spark, tmp_path):
    columns = [
        TypedColumn("id", "string", 2, required=True),
        TypedColumn("beds", "int"),
    ]

    def load(*rows):
        return bulk_load.bulk_load(
            create_df(spark, "id string, beds string", rows),
            "t",
            columns,
            str(tmp_path),
        )

    valid_rows = [("01", "7"), ("é\N{HOSPITAL}", "NULL")]
    assert load(*valid_rows) == ("t", 2, 0, 2)
    assert load(
        *valid_rows, ("", "1"), ("NULL", "1"), ("01 ", "1"), ("02", "many")
    ) == ("t", 6, 4, 0)
    assert spark.read.parquet(f"{tmp_path}/t.parquet").dtypes == [
        ("id", "string"),
        ("beds", "int"),
    ]
