"""Small edge cases for each job, with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    new_session,
    records,
    started_together,
    write_inputs,
)
from wardstar.jobs import find_jobs
from wardstar.sources.scratch import temporary_scratch
from wardstar.vocabulary import ED_CONDITION, TOTAL_SCORE

A, B, C, D, E, F = (f"00700{number}" for number in range(1, 7))
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
PAUSE = timedelta(minutes=30)
DAY = timedelta(days=1)
FIRST, LAST = date(2024, 1, 1), date(2024, 12, 31)

SCORE_HEADER = (
    "Fiscal Year,Facility ID,Facility Name,Address,City/Town,State,ZIP Code,County/Parish,"
    "Weighted Normalized Clinical Outcomes Domain Score,Weighted Safety Domain Score,"
    "Weighted Person And Community Engagement Domain Score,"
    "Weighted Efficiency And Cost Reduction Domain Score,Total Performance Score"
)

REFERENCE_TABLES = {
    "adjustment_tier_reference": [
        {"min_score": 10.0, "tier_label": "Low", "adjustment_rate": -0.01},
        {"min_score": 30.0, "tier_label": "High", "adjustment_rate": 0.02},
    ],
    "measure_reference": [
        {"measure_id": "OP_18d", "direction": "lower_is_better"},
        {"measure_id": "OP_23", "direction": "higher_is_better"},
        {"measure_id": "HVBP_SAFETY"},
    ],
    "fiscal_period_reference": [
        {"fiscal_year": 2026, "domain": "hvbp_safety", "lag_years": 2}
    ],
}


def hospitals(**ccns_by_state):
    return [
        {"facility_id": ccn, "state": state}
        for state, ccns in ccns_by_state.items()
        for ccn in ccns
    ]


def reading(ccn, score, start=FIRST, end=LAST, measure_id="OP_18d", **overrides):
    key = {
        "facility_id": ccn,
        "measure_id": measure_id,
        "start_date": start,
        "end_date": end,
    }
    return {
        **key,
        "score_raw": str(score),
        "score_available": score is not None,
        **overrides,
    }


def make_score_record(ccn, total_score, year=2026, **overrides):
    return {
        "facility_id": ccn,
        "fiscal_year": year,
        TOTAL_SCORE: total_score,
        **overrides,
    }


def make_care_row(line_id, submitted_at, score="100", year=2024, **overrides):
    window = {"start_date": f"01/01/{year}", "end_date": f"12/31/{year}"}
    key = {
        "facility_id": "7001",
        "condition_name": ED_CONDITION,
        "measure_id": "OP_18d",
        **window,
    }
    return {
        "line_id": line_id,
        "submitted_at": submitted_at,
        "score": score,
        **key,
        **overrides,
    }


def make_score_row(line_id, submitted_at, total_score):
    return {
        "line_id": line_id,
        "submitted_at": submitted_at,
        **make_score_record("7001", total_score, "2026"),
    }


def make_care_rows(*row_overrides):
    return [
        make_care_row(line_id, NEW_YEAR) | overrides
        for line_id, overrides in enumerate(row_overrides)
    ]


def make_raw_id_rows(*raw_ids):
    return [{"facility_id": raw_id} for raw_id in raw_ids]


def place(ccn, name, zip_code, **overrides):
    return {
        "facility_id": ccn,
        "facility_name": name,
        "zip_code": zip_code,
        **overrides,
    }


def make_notice(notice_id, ccn, factor):
    key = {"facility_id": ccn, "fiscal_year": 2026}
    return {
        "notice_id": notice_id,
        "published_at": NEW_YEAR,
        "adjustment_factor": factor,
        **key,
    }


def make_score_file(file_id, content):
    return {
        "file_id": file_id,
        "received_at": NEW_YEAR,
        "source_name": "scores",
        "content": content,
    }


def march(day):
    return date(2024, 3, day)


CASES = {
    # Ties are broken by id, null times sort last, and null states do not form a peer group.
    "hospital_peers": (
        {
            "hospital_reference": [
                *hospitals(TX=[A, B, C]),
                {"facility_id": D},
                {"facility_id": E},
            ],
            "ed_readings": [reading(B, 5), reading(C, 5)],
        },
        [
            (A, "state", 1, B, 5.0, None),
            (A, "state", 2, C, 5.0, None),
            (B, "state", 1, C, 5.0, None),
            (B, "state", 2, A, None, None),
            (C, "state", 1, B, 5.0, None),
            (C, "state", 2, A, None, None),
        ],
    ),
    # The id tiebreaker follows the sort direction, and nulls sort last in both directions.
    "paged_hospital_export": (
        {
            "hospital_reference": hospitals(TX=[C]),
            "hospital_scores": [make_score_record(A, 20.0), make_score_record(B, 20.0)],
            "ed_readings": [reading(C, 5)],
        },
        [
            (f"-{TOTAL_SCORE}", B, 20.0, 1, 1, False),
            (f"-{TOTAL_SCORE}", A, 20.0, 1, 2, False),
            (f"-{TOTAL_SCORE}", C, None, 1, 3, False),
            ("ed_boarding_time_minutes", C, 5.0, 1, 1, False),
            ("ed_boarding_time_minutes", A, None, 1, 2, False),
            ("ed_boarding_time_minutes", B, None, 1, 3, False),
        ],
    ),
    # Only the last row per timestamp is used, and reverting to a previous name creates a new version.
    "hospital_history": (
        {
            "care_export": [
                make_care_row(line_id, NEW_YEAR + days * DAY, facility_name=name)
                for line_id, (days, name) in enumerate(
                    [(0, "Oak"), (0, "Elm"), (1, " Elm"), (2, "ELM"), (3, "Elm")]
                )
            ]
        },
        [
            (A, 1, "Elm", None, None, NEW_YEAR, NEW_YEAR + 2 * DAY, False),
            (A, 2, "ELM", None, None, NEW_YEAR + 2 * DAY, NEW_YEAR + 3 * DAY, False),
            (A, 3, "Elm", None, None, NEW_YEAR + 3 * DAY, None, True),
        ],
    ),
    # The midnight cutoff is exclusive, and a correction to an older window does not replace a newer one.
    "readings_as_of": (
        {
            "care_export": [
                make_care_row(1, NEW_YEAR - TICK, "1"),
                make_care_row(2, NEW_YEAR, "N/A"),
                make_care_row(3, NEW_YEAR + DAY, "3", year=2023),
            ]
        },
        [
            (date(2026, 1, 1), A, "OP_18d", FIRST, LAST, "1", True),
            *[
                (date(2026, month, 1), A, "OP_18d", FIRST, LAST, "N/A", False)
                for month in (4, 7, 10)
            ],
        ],
    ),
    # Nested and adjacent windows leave no gap; a suppressed score does not count as coverage.
    "reporting_gaps": (
        {
            "ed_readings": [
                *[
                    reading(A, 1, *map(march, days))
                    for days in [(1, 9), (2, 3), (10, 12), (14, 20)]
                ],
                reading(A, None, march(13), march(13)),
            ]
        },
        [(A, "OP_18d", march(13), march(13), 1)],
    ),
    # The quartiles are 10 and 12, so 4 is exactly on the lower IQR fence and 19 is above the upper one.
    "reading_outliers": (
        {
            "ed_readings": [
                reading(*pair) for pair in [(A, 4), (B, 10), (C, 11), (D, 12), (E, 19)]
            ]
        },
        [(E, "OP_18d", FIRST, LAST, 19.0, 4.0, 18.0)],
    ),
    # The measure's direction determines whether an increase is better or worse; suppressed scores are skipped.
    "ed_measure_trends": (
        {
            "ed_readings": [
                reading(A, score, end=march(day), measure_id=measure_id)
                for measure_id in ("OP_18d", "OP_23")
                for day, score in [(1, 5), (2, None), (3, 7)]
            ]
        },
        [
            (A, "OP_18d", FIRST, march(1), 5.0, None, None, None, None),
            (A, "OP_18d", FIRST, march(3), 7.0, 5.0, march(1), 2.0, "worse"),
            (A, "OP_23", FIRST, march(1), 5.0, None, None, None, None),
            (A, "OP_23", FIRST, march(3), 7.0, 5.0, march(1), 2.0, "better"),
        ],
    ),
    # Only the latest value is used, ties share a percentile, and the only hospital in a group gets 0.
    "measure_percentiles": (
        {
            "hospital_reference": hospitals(TX=[A, C], OH=[B]),
            "ed_readings": [
                reading(A, 99, end=march(1)),
                reading(A, 5),
                reading(B, 5),
                reading(C, 9),
            ],
        },
        [
            (A, "OP_18d", "TX", LAST, 5.0, 0.5, 1.0),
            (B, "OP_18d", "OH", LAST, 5.0, 0.5, 0.0),
            (C, "OP_18d", "TX", LAST, 9.0, 0.0, 0.0),
        ],
    ),
    # A sample size of 0 has no weight, and hospitals missing from the dimension are excluded.
    "state_measure_benchmarks": (
        {
            "hospital_reference": hospitals(TX=[A, B]),
            "ed_readings": [
                reading(A, 10, end=march(1), sample_size="3"),
                reading(A, 20, sample_size="1"),
                reading(B, 60, sample_size="0"),
                reading(F, 1_000),
            ],
        },
        [("TX", "OP_18d", 2024, 3, 2, 30.0, 12.5, 20.0, 52.0)],
    ),
    # The 2024 readings rank 1, 3, 2 and the scores rank 1, 2, 3; the 2025 reading is excluded.
    "lagged_correlation": (
        {
            "hospital_scores": [
                make_score_record(ccn, 20.0, safety_score=float(n))
                for n, ccn in enumerate([A, B, C])
            ],
            "ed_readings": [
                reading(A, 1),
                reading(B, 9),
                reading(C, 5),
                reading(A, 99, end=LAST + DAY),
            ],
        },
        [(2026, "hvbp_safety", 2024, 3, 0.5)],
    ),
    # A score equal to a threshold falls in the higher tier, so a tier between equal thresholds is empty.
    "calibrate_tiers": (
        {
            "hospital_scores": [
                make_score_record(*row)
                for row in [(A, 1.0), (B, 20.0), (C, 20.0), (D, 30.0), (E, 50.0)]
            ]
        },
        [
            (2026, 1, 0.0, 1, 1.0),
            (2026, 2, 20.0, 0, None),
            (2026, 3, 20.0, 2, 20.0),
            (2026, 4, 30.0, 2, 40.0),
        ],
    ),
    # A null tier is its own category, and only consecutive years are paired.
    "tier_migration": (
        {
            "hospital_scores": [
                *[
                    make_score_record(A, 10.0, 2025),
                    make_score_record(A, 30.0),
                    make_score_record(B, 29.0, 2025),
                    make_score_record(B, 9.0),
                ],
                *[make_score_record(C, 10.0, 2024), make_score_record(C, 30.0)],
            ]
        },
        [
            (2026, "Low", "High", 1, 0.5, 10.0, 30.0),
            (2026, "Low", None, 1, 0.5, 29.0, 9.0),
        ],
    ),
    # The grouping level distinguishes a null state or tier from a subtotal.
    "impact_rollup": (
        {
            "hospital_scores": [
                make_score_record(A, 30.0, state="TX"),
                make_score_record(B, 2.0),
            ]
        },
        [
            ("year", 2026, None, None, 2, 16.0, 200_000.0),
            ("year_state", 2026, "TX", None, 1, 30.0, 200_000.0),
            ("year_state", 2026, None, None, 1, 2.0, 0.0),
            ("year_tier", 2026, None, "High", 1, 30.0, 200_000.0),
            ("year_tier", 2026, None, None, 1, 2.0, 0.0),
            ("year_state_tier", 2026, "TX", "High", 1, 30.0, 200_000.0),
            ("year_state_tier", 2026, None, None, 1, 2.0, 0.0),
        ],
    ),
    # The 999 is superseded, two windows tie at 300, duplicates count once, and the last score row is rejected.
    "mart_lineage": (
        {
            "care_export": [
                make_care_row(1, NEW_YEAR, "300", year=2023),
                *[make_care_row(2, NEW_YEAR, "999")] * 2,
                make_care_row(3, NEW_YEAR, " 3e2", facility_id="07001"),
            ],
            "score_export": [
                make_score_row(n, NEW_YEAR, total)
                for n, total in enumerate(["20", "25.0", "101"])
            ],
        },
        [
            (
                A,
                "ed_boarding_time_minutes",
                "care_export",
                3,
                NEW_YEAR,
                "07001",
                " 3e2",
                1,
            ),
            (A, TOTAL_SCORE, "score_export", 1, NEW_YEAR, "7001", "25.0", 1),
        ],
    ),
    # Duplicates are removed, corrections are kept, and rows with invalid dates are dropped.
    "stream_ingest_readings": (
        {
            "care_export": [
                make_care_row(1, NEW_YEAR),
                make_care_row(2, NEW_YEAR, "N/A"),
                make_care_row(3, NEW_YEAR, end_date="02/30/2024"),
                make_care_row(1, NEW_YEAR),
            ]
        },
        [
            (1, NEW_YEAR, A, "OP_18d", FIRST, LAST, 100.0, "100", True),
            (2, NEW_YEAR, A, "OP_18d", FIRST, LAST, None, "N/A", False),
        ],
    ),
    # A correction lowers the value, and an older row that arrives out of order is ignored.
    "stream_ed_summary": (
        {
            "care_export": [
                make_care_row(n, NEW_YEAR, score)
                for n, score in [(2, "300"), (3, "200"), (1, "900")]
            ]
        },
        [(A, None, None, None, None, 200.0, None, None)],
    ),
    # Days end at midnight UTC, duplicates are counted, and a single row can fail every check.
    "stream_daily_quality": (
        {
            "care_export": [
                *[make_care_row(1, NEW_YEAR - TICK)] * 2,
                make_care_row(
                    2,
                    NEW_YEAR,
                    "",
                    facility_id=" ",
                    measure_id="",
                    start_date="1/1/2024",
                ),
            ]
        },
        [
            (date(2025, 12, 31), ED_CONDITION, 2, 0, 0, 0, 0),
            (date(2026, 1, 1), ED_CONDITION, 1, 1, 1, 1, 1),
        ],
    ),
    # With one tier per point, the alert is attributed to late-arriving line 2 instead of line 3.
    "stream_tier_changes": (
        {
            "adjustment_tier_reference": [
                {"min_score": n, "tier_label": f"T{n}"} for n in range(100)
            ],
            "score_export": [
                make_score_row(n, NEW_YEAR, score)
                for n, score in [(1, "7"), (3, "80.5"), (2, "80")]
            ],
        },
        [(2, NEW_YEAR, A, 2026, 7.0, 80.0, "T7", "T80")],
    ),
    # The late row merges two sessions with gaps of exactly 30 minutes; one microsecond more starts a new one.
    "stream_submission_sessions": (
        {
            "care_export": [
                make_care_row(0, NEW_YEAR + t)
                for t in (0 * DAY, 2 * PAUSE, 3 * PAUSE + TICK, PAUSE)
            ]
        },
        [
            (A, NEW_YEAR, NEW_YEAR + 2 * PAUSE, 3, 3),
            (A, *[NEW_YEAR + 3 * PAUSE + TICK] * 2, 1, 1),
        ],
    ),
    # Both bounds of the 90-day join window are inclusive.
    "stream_scores_with_boarding": (
        {
            "care_export": [
                make_care_row(line_id, NEW_YEAR - age)
                for line_id, age in enumerate(
                    [90 * DAY + TICK, 90 * DAY, 0 * DAY, -TICK]
                )
            ],
            "score_export": [make_score_row(9, NEW_YEAR, "20")],
        },
        [(9, 1, A, 2026, 20.0, 100.0), (9, 2, A, 2026, 20.0, 100.0)],
    ),
    # The latest notice is used, withdrawn factors are excluded, and positive and negative gaps don't cancel.
    "tier_rate_gaps": (
        {
            "hospital_scores": [
                make_score_record(A, 30.0),
                make_score_record(B, 40.0),
                make_score_record(C, 20.0),
                make_score_record(D, 9.0),
            ],
            "payment_factors": [
                make_notice(notice_id, *args)
                for notice_id, args in enumerate(
                    [(A, 1.5), (A, 1.01), (B, 1.05), (C, 1.0), (C, None), (D, 1.0)]
                )
            ],
        },
        [(2026, "High", 0.02, 2, 0.03, 0.02)],
    ),
    # The first failed check determines a row's outcome, and only one of two duplicates is kept.
    "export_reconciliation": (
        {
            "care_export": [
                *make_care_rows(
                    {"condition_name": None, "facility_id": None},
                    {"facility_id": " ", "measure_id": ""},
                    {"measure_id": "", "start_date": None},
                    {"end_date": "02/30/2024"},
                ),
                *[make_care_row(8, NEW_YEAR)] * 2,
                make_care_row(9, NEW_YEAR - TICK),
            ]
        },
        [
            (date(2025, 12, 1), "superseded", 1),
            *[
                (date(2026, 1, 1), outcome, 1)
                for outcome in (
                    "other_condition",
                    "no_id",
                    "no_measure",
                    "bad_date",
                    "kept",
                    "superseded",
                )
            ],
        ],
    ),
    # Rows are ordered by timestamp, then line id; null and empty scores are equal; unique keys are omitted.
    "duplicate_reading_keys": (
        {
            "care_export": [
                make_care_row(1, NEW_YEAR, None, facility_id=f" {A}"),
                *[make_care_row(2, NEW_YEAR, "5")] * 2,
                make_care_row(3, NEW_YEAR - TICK, ""),
                make_care_row(4, NEW_YEAR, year=2023),
            ]
        },
        [(A, "OP_18d", FIRST, LAST, 4, 3, 2, None, "5")],
    ),
    # Checks are case-sensitive, scores of non-ED measures are skipped, and null ids don't count as hospitals.
    "unaccepted_values": (
        {
            "measure_reference": [
                {"measure_id": "EDV", "source": "ed_throughput"},
                {"measure_id": "OP_18d", "source": "ed_throughput"},
                {"measure_id": "HVBP_SAFETY", "source": "hvbp"},
            ],
            "care_export": make_care_rows(
                *[{"score": score} for score in (" 1e2 ", "N/A", "", "inf")],
                {"score": "inf", "facility_id": None},
                {"score": "Low", "measure_id": "EDV"},
                {"score": "inf", "measure_id": "HVBP_SAFETY"},
            ),
        },
        [
            ("numeric_score", "inf", 2, 1),
            ("volume_class", "Low", 1, 1),
            ("measure_id", "HVBP_SAFETY", 1, 1),
        ],
    ),
    # Only the 2026 safety score matches a hospital, measure and period; the first failed lookup is reported.
    "dropped_fact_rows": (
        {
            "hospital_scores": [
                make_score_record(A, 20.0),
                make_score_record(A, 20.0, 2025),
            ],
            "ed_readings": [
                reading(A, 1),
                reading(A, 1, measure_id="OLD"),
                reading(B, 1, measure_id="OLD"),
            ],
        },
        [
            ("fact_ed_measure", A, "no_period", 1),
            ("fact_ed_measure", A, "no_measure", 1),
            ("fact_ed_measure", B, "no_hospital", 1),
            ("fact_domain_score", A, "no_measure", 6),
            ("fact_domain_score", A, "no_period", 1),
        ],
    ),
    # Only the latest year is compared, ignoring case, surrounding spaces and nulls. A lost leading zero is a conflict.
    "source_attribute_conflicts": (
        {
            "hospital_reference": [place(A, " General ", "01234", state="UNKNOWN")],
            "hospital_scores": [
                place(A, "Former", "01234", fiscal_year=2025),
                place(
                    A, "GENERAL", "1234", fiscal_year=2026, state="TX", county="Bell"
                ),
            ],
        },
        [(A, "state", 2026, "UNKNOWN", "TX"), (A, "zip_code", 2026, "01234", "1234")],
    ),
    # The null-state group is distinct from the grand total, and its rate is null because it has no scores.
    "coverage_summary": (
        {
            "hospital_reference": [*hospitals(TX=[A, B]), *make_raw_id_rows(C)],
            "hospital_scores": [
                make_score_record(A, 20.0, state="TX"),
                make_score_record(D, 20.0, state="TX"),
            ],
        },
        [
            ("state", "TX", 3, 1, 1, 1, 0.5),
            ("state", None, 1, 0, 1, 0, None),
            ("all", None, 4, 1, 2, 1, 0.5),
        ],
    ),
    # Only numeric ids can lose their leading zeros.
    "id_repair_impact": (
        {
            "care_export": make_care_rows(*make_raw_id_rows(A, B, "00A1", "7003")),
            "score_export": make_raw_id_rows("7001", " 7001", "7002", "A1", " "),
        },
        [
            ("as_written", 4, 4, 0, 4, 4),
            ("padded", 4, 3, 3, 1, 0),
            ("zeros_lost", 4, 3, 1, 3, 2),
        ],
    ),
    # A has two raw id variants, truncation would merge B with its annex, and C's repeated id is not a collision.
    "id_collisions": (
        {
            "care_export": make_raw_id_rows("7001", B, C),
            "score_export": make_raw_id_rows(" 7001", f"{B}X", C),
        },
        [(A, [" 7001", "7001"], [A], False), (B, [B, f"{B}X"], [B, f"{B}X"], True)],
    ),
    # ZIP codes are padded or truncated, ambiguous matches stay unresolved, and blank names never match.
    "recover_missing_ids": (
        {
            "hospital_reference": [
                place(A, "Mercy", "1234"),
                place(B, "Twin", "55555"),
                place(C, "TWIN", "55555-0001"),
                place(D, " ", "55555"),
            ],
            "care_export": make_care_rows(
                place(None, " mercy ", "012345678"),
                place("", "Twin", "55555"),
                place(" ", " ", "55555"),
            ),
        },
        [(0, 1, A), (1, 2, None), (2, 0, None)],
    ),
    # Phone and address matches link ids transitively; placeholders and the same street in another ZIP code don't.
    "link_facility_ids": (
        {
            "hospital_reference": [
                place(A, None, None, telephone_number="1"),
                place(B, None, "9", telephone_number=" 1", address="Elm"),
                place(C, None, "9", telephone_number="unknown", address="ELM "),
                place(D, None, "8", telephone_number="UNKNOWN", address="Elm"),
            ]
        },
        [(A, A, 3), (B, A, 3), (C, A, 3), (D, D, 1)],
    ),
    # Quoted line breaks and empty lines don't add records, and headers are case-sensitive.
    "file_header_drift": (
        {
            "export_files": [
                make_score_file(1, f'{SCORE_HEADER}\r\n\r\n"two\nlines"{"," * 12}'),
                make_score_file(
                    2, SCORE_HEADER.replace("State", "state") + "\nshort\n"
                ),
                make_score_file(3, None),
            ]
        },
        [
            (1, [], [], 1, 0, True),
            (2, ["State"], ["state"], 1, 1, False),
            (3, sorted(SCORE_HEADER.split(",")), [], 0, 0, False),
        ],
    ),
    # A reading is counted once per distinct footnote code, or under null if it has none.
    "suppression_by_footnote": (
        {
            "ed_readings": [
                reading(A, None, footnote="2, 3,3,"),
                reading(B, 1, footnote="3"),
                reading(C, 1, footnote=" ,"),
            ]
        },
        [
            ("OP_18d", "2", 1, 1, 1.0, 1),
            ("OP_18d", "3", 2, 1, 0.5, 2),
            ("OP_18d", None, 1, 0, 0.0, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def case_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")

    def run_case(name):
        session = new_session(spark, {})
        data_dir = write_inputs(root / name, **REFERENCE_TABLES | CASES[name][0])
        with temporary_scratch(session):
            return records(find_jobs()[name](session, data_dir))

    with started_together(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(request, case_runs, name):
    actual = case_runs.pop(request.node.nodeid).result()
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in CASES[name][1]]
    )
