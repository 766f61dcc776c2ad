"""Test the CSV ingestion jobs against Python's csv module."""

import csv
import gzip
import io
from datetime import UTC, datetime

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_expected_sql,
    sample_dir,
    stored,
    write_inputs,
)
from wardstar.errors import MissingInputError
from wardstar.plans.audits.files import file_header_drift
from wardstar.plans.intake.extracts import FILE_EXTRACT_COLUMNS, ingest_care_files
from wardstar.plans.intake.published import get_export_headers
from wardstar.plans.intake.scores import load_score_files
from wardstar.plans.warehouse.from_files import EXPORT_BY_SOURCE, refresh_from_files
from wardstar.plans.warehouse.star import REFERENCE_TABLES
from wardstar.streaming.intake import REQUIRED_HEADERS, stream_care_files
from wardstar.vocabulary import BOARDING, ED_CONDITION, TIER, TOTAL_SCORE

HEADERS = {
    "care": get_export_headers()["care_export"],
    "scores": get_export_headers()["score_export"],
}


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def day(day_of_month):
    return datetime(2026, 1, day_of_month, tzinfo=UTC)


def parse_export_files(data_dir, source_name):
    for file in stored(data_dir, "export_files"):
        if file["source_name"] == source_name:
            buffer = io.StringIO(
                (file["content"] or "").removeprefix("\N{BOM}"), newline=""
            )
            header, *lines = [fields for fields in csv.reader(buffer) if fields] or [[]]
            yield file["file_id"], header, lines


def map_fields_to_columns(header, fields, source_name):
    first_value_by_header = dict(reversed(list(zip(header, fields, strict=False))))
    return {
        column: first_value_by_header.get(name) or None
        for name, column in HEADERS[source_name].items()
    }


def emergency_rows(file_id, header, lines):
    rows = [map_fields_to_columns(header, fields, "care") for fields in lines]
    return [
        {"file_id": file_id, **{column: row[column] for column in FILE_EXTRACT_COLUMNS}}
        for row in rows
        if row["condition_name"] == ED_CONDITION
    ]


def test_ingest_care_files_returns_emergency_records(spark, data_dir):
    expected = [
        row
        for file in parse_export_files(data_dir, "care")
        for row in emergency_rows(*file)
    ]
    assert_same_rows(ingest_care_files(spark, data_dir), expected)


def test_long_fields_and_wide_records_are_not_truncated(spark, tmp_path):
    name = 'a "made-up",\r\nname ' * 20_000
    buffer = io.StringIO()
    filler = ["x"] * 20_000
    csv.writer(buffer).writerows(
        [[*filler, "Facility Name", "Condition"], [*filler, name, ED_CONDITION]]
    )
    file = {"file_id": 1, "source_name": "care", "content": buffer.getvalue()}
    (record,) = ingest_care_files(
        spark, write_inputs(tmp_path, export_files=[file])
    ).collect()
    assert record.facility_name == name


def test_load_score_files_matches_load_score_export(spark, data_dir, tmp_path):
    export_rows = [
        {"line_id": file_id, **map_fields_to_columns(header, fields, "scores")}
        for file_id, header, lines in parse_export_files(data_dir, "scores")
        for fields in lines
    ]
    expected = run_expected_sql(
        write_inputs(tmp_path, score_export=export_rows), "load_score_export"
    )
    assert_same_rows(
        load_score_files(spark, data_dir).withColumnRenamed("file_id", "line_id"),
        expected,
    )


def test_header_drift_is_reported_per_file(spark, data_dir):
    def build_report(declared, file_id, header, lines):
        missing = sorted(set(declared) - set(header))
        extra = sorted(set(header) - {"", *declared})
        ragged_count = sum(len(fields) != len(header) for fields in lines)
        return {
            "file_id": file_id,
            "missing_headers": missing,
            "extra_headers": extra,
            "record_count": len(lines),
            "ragged_records": ragged_count,
            "conforms": bool(lines) and not (missing or extra or ragged_count),
        }

    expected = [
        build_report(HEADERS[name], *file)
        for name in HEADERS
        for file in parse_export_files(data_dir, name)
    ]
    assert_same_rows(file_header_drift(spark, data_dir), expected)


def test_stream_loads_files_exactly_once_and_records_status(spark, data_dir, tmp_path):
    expected_statuses, expected_rows = [], []
    for file_id, header, lines in parse_export_files(data_dir, "care"):
        status = (
            "empty"
            if not lines
            else "loaded" if set(REQUIRED_HEADERS) <= set(header) else "rejected"
        )
        rows = emergency_rows(file_id, header, lines) if status == "loaded" else []
        expected_statuses.append(
            {"file_id": file_id, "file_status": status, "landed_rows": len(rows)}
        )
        expected_rows += rows

    stream_care_files(spark, data_dir, str(tmp_path))
    assert_same_rows(
        stream_care_files(spark, data_dir, str(tmp_path)), expected_statuses
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/emergency_records.parquet").drop("batch"),
        expected_rows,
    )


@pytest.mark.parametrize(
    ("job", "source_name"), [(ingest_care_files, "care"), (load_score_files, "scores")]
)
def test_csv_dir_input_matches_table_input(spark, odd_dir, tmp_path, job, source_name):
    with pytest.raises(MissingInputError):
        job(spark, odd_dir, csv_dir=str(tmp_path / "absent"))

    for file in stored(odd_dir, "export_files"):
        if file["source_name"] == source_name:
            (tmp_path / f"{file['file_id']}.csv").write_bytes(
                (file["content"] or "").encode()
            )
    csv_dir_df = job(spark, odd_dir, csv_dir=str(tmp_path))
    assert_same_rows(csv_dir_df.drop("file_id"), job(spark, odd_dir).drop("file_id"))


def test_ingest_reads_only_csv_files_and_logs_skipped_files(spark, tmp_path, caplog):
    for name in ("a.csv", "a.csv.bak", "b.Csv", "c [1].csv.gz", "notes.txt"):
        content = (
            f'"Two\nLines",Condition,Facility ID\nx,{ED_CONDITION},{name}\n'.encode()
        )
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    actual = ingest_care_files(spark, "unused", csv_dir=str(tmp_path)).select(
        "file_id", "facility_id"
    )
    assert sorted(actual.collect()) == [(0, "a.csv"), (1, "b.Csv"), (2, "c [1].csv.gz")]
    assert [message.rpartition("/")[2] for message in caplog.messages] == [
        "a.csv.bak",
        "notes.txt",
    ]


def test_refresh_from_files_matches_refresh_from_exports(spark, tmp_path):
    source_dir = sample_dir("sf0.01")
    ref_tables = {name: stored(source_dir, name) for name in REFERENCE_TABLES}
    # Cover ties on received_at and file IDs of any magnitude and sign.
    files = [
        {**file, "file_id": (-3) ** (i % 39) + i, "received_at": day(i % 3 + 1)}
        for i, file in enumerate(stored(source_dir, "export_files"))
    ]
    data_dir = write_inputs(tmp_path / "files", export_files=files, **ref_tables)

    received_at_by_file = {file["file_id"]: file["received_at"] for file in files}
    exports = {name: [] for name in EXPORT_BY_SOURCE.values()}
    for source_name, name in EXPORT_BY_SOURCE.items():
        for file_id, header, lines in sorted(parse_export_files(data_dir, source_name)):
            for fields in lines:
                metadata = {
                    "line_id": len(exports[name]),
                    "submitted_at": received_at_by_file[file_id],
                }
                exports[name].append(
                    metadata | map_fields_to_columns(header, fields, source_name)
                )
    expected = run_expected_sql(
        write_inputs(tmp_path / "exports", **exports, **ref_tables),
        "refresh_from_exports",
    )
    assert_same_rows(refresh_from_files(spark, data_dir), expected)


def test_refresh_from_csv_dirs_matches_hand_computed_mart(spark, tmp_path):
    reading = f"{ED_CONDITION},OP_18d,01/01/2024,12/31/2024"
    header = "Condition,Measure ID,Start Date,End Date"
    files = {
        "care/1.csv": f"Facility ID,Score,{header}\n007001,999,{reading}\n",
        "care/2.csv": f"{header},ZIP Code,Score,Facility ID\r\n{reading},1,4,7001\r\n{reading},501,310,7001",
        "scores/1.csv": "\N{BOM}Fiscal Year,Facility ID,Total Performance Score\n2026,007001,48\n2026,7001,x",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode())
    data_dir = write_inputs(
        tmp_path,
        adjustment_tier_reference=generate_edge_case_tables()[
            "adjustment_tier_reference"
        ],
    )
    mart = refresh_from_files(
        spark, data_dir, care_dir=f"{tmp_path}/care", score_dir=f"{tmp_path}/scores"
    )
    actual = mart.select("ccn", "zip_code", BOARDING, TOTAL_SCORE, TIER)
    assert actual.collect() == [("007001", "00501", 310.0, 48.0, "Leading")]
