"""Generators for small input tables of edge-case values. All rows, names and malformed text are synthetic."""

import csv
import io
from datetime import UTC, date, datetime, timedelta
from itertools import product
from random import Random

from wardstar.plans.intake.published import get_export_headers
from wardstar.vocabulary import ED_CONDITION, MEASURE_COLUMNS, SCORE_DOMAINS

TEXTS = (
    *("Alder Clinic", "alder clinic", " Alder Clinic ", "Birch House", "x" * 250),
    *("Ünïon", "\N{HOSPITAL}", "\N{HALFWIDTH WHITE CIRCLE}"),
    *(
        'St. "Elm", Inc.',
        '"',
        '""',
        '"quoted"',
        "back\\slash\\",
        '\\"',
        "#1",
        "\x01\x7f\b\f",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\ttabbed\t",
        "",
        "  ",
        "NULL",
        "N/A",
        "UNKNOWN",
        None,
    ),
)
NUMERIC_EDGE_CASES = (
    *(
        " 187 ",
        "1e2",
        ".5",
        "5.",
        "+7",
        "-3",
        "-0",
        "41.5",
        "-2.5",
        "3e9",
        "1e999",
        "\t12",
        "12\n",
        "１２",
    ),
    *(
        "12d",
        "1,204",
        "<11",
        "NaN",
        "inf",
        "0x10",
        "1_000",
        "Not Available",
        "N/A",
        "NA",
        "",
        " ",
        None,
    ),
)

_IDS = (
    *(f"{7000 + number:06d}" for number in range(60)),
    "0070011",
    "00a12B",
    "00A12B",
    "000000",
)
_RAW_IDS = ("7001", " 7001 ", "07002", "\t007003", "0", "a12B", "NULL", "", "  ", None)
_STATES = ("TX", "TX", "TX", "TX", "OH", "OH", "VT", "tx", " OH", "", None)
_ZIP_CODES = ("01234", "1234", " 1234 ", "123456789", "75001", "", " ", None)
_VOLUMES = ("low", "low", "high", "very high", "High", "Not Available", None)
_MEASURES = ("EDV", *MEASURE_COLUMNS)
_WINDOWS = (
    ("01/01/2024", "12/31/2024"),
    ("04/01/2024", "03/31/2025"),
    ("07/01/2024", "03/31/2025"),
)
_BAD_DATES = (
    "02/30/2024",
    "2024-01-01",
    "1/1/2024",
    " 01/01/2024",
    "01/01/2024\n",
    "13/01/2024",
    "",
    None,
)
_TIERS = ((48.0, "Leading", 0.02), (6.0, "Lagging", -0.01), (23.5, "Steady", 0.0))
_SORT_COLUMNS = (
    "ccn",
    "hospital_name",
    "state",
    "total_performance_score",
    "ed_boarding_time_minutes",
)


class _RandomDataGenerator(Random):
    def mostly(self, default: object, edge_cases: tuple) -> object:
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def written_id(self) -> str | None:
        """Return a raw facility ID, skewed so that one hospital accounts for a third of all rows."""
        return (
            "007001"
            if self.random() < 1 / 3
            else self.mostly(self.choice(_IDS[::2]), _RAW_IDS)
        )

    def instant(self) -> datetime:
        """Return a timestamp on or next to a day, session gap or lookback boundary, with frequent ties."""
        return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(
            days=self.choice((0, 2, 90, 92, 182, 273, 364)),
            minutes=self.choice((0, 0, 30, 60, 75, 120)),
            microseconds=self.choice((0, 0, 0, 1, -1)),
        )

    def place(self, city: str, county: str) -> dict:
        text_fields = {
            name: self.choice(TEXTS)
            for name in ("facility_name", "address", city, county)
        }
        return {
            **text_fields,
            "state": self.choice(_STATES),
            "zip_code": self.choice(_ZIP_CODES),
        }

    def delivered(
        self, rows: list[dict], id_column: str, time_column: str
    ) -> list[dict]:
        """Simulate at-least-once delivery: add IDs and timestamps, duplicate some rows, and shuffle."""
        events = [
            {id_column: index, time_column: self.instant(), **row}
            for index, row in enumerate(rows)
        ]
        events += self.choices(events, k=len(events) // 5)
        return self.sample(events, len(events))


def _random_care_row(draw: _RandomDataGenerator) -> dict:
    measure = draw.mostly(
        draw.choice(_MEASURES), ("OP_20", "op_18d", " EDV", "NA", "", None)
    )
    score = (
        draw.choice(_VOLUMES) if measure == "EDV" else str(draw.randrange(100, 400, 10))
    )
    start, end = draw.choice(_WINDOWS)
    return {
        "facility_id": draw.written_id(),
        **draw.place("city_town", "county_parish"),
        "telephone_number": draw.choice(("555-0100", "", None)),
        "condition_name": draw.mostly(
            ED_CONDITION, ("Sepsis", "emergency department", "", None)
        ),
        "measure_id": measure,
        "measure_name": draw.choice(TEXTS),
        "score": draw.mostly(score, NUMERIC_EDGE_CASES),
        "sample_size": draw.mostly("40", NUMERIC_EDGE_CASES),
        "footnote": draw.choice(("1", "2, 3", "", None)),
        "start_date": draw.mostly(start, (start, *_BAD_DATES)),
        "end_date": draw.mostly(end, ("02/29/2024", "02/29/2025", "12/31/9999")),
    }


def _random_score_row(draw: _RandomDataGenerator) -> dict:
    domain_columns = [
        name
        for name in get_export_headers()["score_export"].values()
        if name.startswith("weighted")
    ]
    total_score = draw.choice(("0", "5.9", "6", "23.5", "30.25", "48", "100", "100.5"))
    return {
        "fiscal_year": draw.mostly(
            draw.choice(("2026", "2027")), ("2026.0", "2026.5", "FY26", "3e9", None)
        ),
        "facility_id": draw.written_id(),
        **draw.place("city_town", "county_parish"),
        **{
            name: draw.mostly(str(draw.randrange(25)), NUMERIC_EDGE_CASES)
            for name in domain_columns
        },
        "total_performance_score": draw.mostly(total_score, NUMERIC_EDGE_CASES),
    }


def _random_file_content(draw: _RandomDataGenerator, source_name: str) -> str:
    export, make_row = (
        ("care_export", _random_care_row)
        if source_name == "care"
        else ("score_export", _random_score_row)
    )
    column_by_header = get_export_headers()[export]
    header = draw.sample(
        list(column_by_header), len(column_by_header) - draw.choice((0, 0, 1, 3))
    )
    header += draw.choice(
        ([], [], ["Note, free", ""], ["Facility ID"], ["facility id", "facility id"])
    )
    buffer = io.StringIO()
    line_terminator = draw.choice(("\n", "\r\n"))
    quoting = draw.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    for _ in range(draw.choice((0, 1, 12, 12))):
        fields = [make_row(draw).get(column_by_header.get(name)) for name in header]
        writer.writerow(
            draw.mostly(fields, (fields[:-2], [*fields, "surplus"], [], [""]))
        )
    content = draw.choice(("", "", "\N{BOM}", line_terminator)) + buffer.getvalue()
    return content.removesuffix(draw.choice(("", line_terminator)))


def _random_export_files(draw: _RandomDataGenerator) -> list[dict]:
    files = [
        (name, _random_file_content(draw, name)) for name in ("care", "scores") * 20
    ]
    files += product(("care", "scores", "other"), (None, "", "\N{BOM}", "\r\n\n"))
    return [
        {
            "file_id": index,
            "received_at": draw.instant(),
            "source_name": name,
            "file_name": "export.csv",
            "content": content,
        }
        for index, (name, content) in enumerate([*files, files[0]])
    ]


def _random_readings(draw: _RandomDataGenerator) -> list[dict]:
    readings = {}
    for facility_id, measure in product([*_IDS[:56], "999999"], [*_MEASURES, "OP_20"]):
        for _ in range(40 if facility_id == "007001" else draw.choice((0, 1, 2, 3, 3))):
            end = date(draw.choice((2021, 2023, 2024, 2024)), 12, 31) + timedelta(
                draw.choice((0, 0, 1, 90))
            )
            start = end - timedelta(draw.choice((365, 364, 89, 0, -5)))
            value = draw.mostly(draw.randrange(100, 400, 10), (200, 200, 222.5, 4000))
            score = (
                draw.choice(_VOLUMES)
                if measure == "EDV"
                else draw.mostly(str(value), NUMERIC_EDGE_CASES)
            )
            readings[facility_id, measure, start, end] = {
                "facility_id": facility_id,
                "measure_id": measure,
                "measure_name": draw.choice(TEXTS),
                "start_date": start,
                "end_date": end,
                "score_raw": score,
                "score_available": draw.mostly(True, (False,)),
                "sample_size": draw.mostly(str(draw.randrange(5)), NUMERIC_EDGE_CASES),
                "footnote": draw.choice(("1", "2,3", " 3 , 3", ", ,", "1\t", "", None)),
            }
    return list(readings.values())


def _random_score_record(
    draw: _RandomDataGenerator, facility_id: str, fiscal_year: int
) -> dict:
    edge_case_scores = (None, None, -1.0, -0.0, 100.0, 1e7, 1e-5, 0.1 + 0.2)
    return {
        "facility_id": facility_id,
        "fiscal_year": fiscal_year,
        **draw.place("city", "county"),
        **{
            domain.column: draw.mostly(draw.randrange(200) / 8, edge_case_scores)
            for domain in SCORE_DOMAINS
        },
        "total_performance_score": draw.mostly(
            draw.randrange(240) / 4, (-2.0, 0.0, 6.0, 23.5, 48.0, 101.0)
        ),
    }


def _random_request(draw: _RandomDataGenerator, request_id: int) -> dict:
    sort_by = draw.mostly(
        draw.choice(("", "-")) + draw.choice(_SORT_COLUMNS),
        (None, "", "-", "--ccn", "city"),
    )
    cursor = {
        "sort_by": draw.mostly(sort_by or "ccn", (sort_by, "state", None)),
        "last_text": draw.choice((*TEXTS, *_STATES, *_IDS[:10], None, None)),
        "last_number": draw.choice((None, 23.5, 30.0, 200.0, 350.0)),
        "last_ccn": draw.mostly(draw.choice(_IDS), ("", "zzz", None)),
    }
    return {
        "request_id": request_id,
        "requested_at": draw.instant(),
        "endpoint": draw.mostly(
            draw.choice(("list", "list", "profile", "peers")), ("list", "List", None)
        ),
        "ccn": draw.mostly(draw.choice(_IDS), ("007001", "7001", "' OR 1=1 --", None)),
        "state": draw.mostly(None, ("TX", "tx", "oh", "TEX", "")),
        "ed_volume_category": draw.mostly(None, _VOLUMES),
        "synthetic_tier_label": draw.mostly(None, ("Steady", "Lagging", "steady")),
        "sort_by": sort_by,
        "row_limit": draw.mostly(
            draw.choice((None, 1, 3, 7)), (0, -1, 50, 51, 500, 501)
        ),
        "page_cursor": draw.choice((None, cursor, cursor)),
    }


def _reference_tables() -> dict[str, list[dict]]:
    directions = {
        "EDV": "not_applicable",
        "OP_23": "higher_is_better",
        "OP_22": "sideways",
    }
    measure_sources = [
        (name, "ed_throughput") for name in _MEASURES if name != "OP_18c"
    ]
    measure_sources += [(domain.measure_id, "hvbp") for domain in SCORE_DOMAINS[:3]] + [
        ("UNUSED", None)
    ]
    measures = [
        {
            "measure_id": name,
            "source": source,
            "direction": directions.get(name, "lower_is_better"),
        }
        for name, source in measure_sources
    ]
    # Include overlapping, nested and inverted date ranges, and one with a null end date.
    date_ranges = [
        (2024, "ed_annual", date(2023, 1, 1), date(2025, 12, 31)),
        (2025, "ed_annual", date(2024, 1, 1), date(2024, 12, 31)),
        (2026, "ed_annual", date(2025, 1, 1), None),
        (2025, "ed_rolling12", date(2023, 4, 1), date(2024, 12, 31)),
        (2026, "ed_rolling12", date(2024, 12, 31), date(2025, 3, 31)),
        (2027, "ed_rolling12", date(2026, 3, 31), date(2020, 4, 1)),
    ]
    columns = ("fiscal_year", "domain", "performance_start", "performance_end")
    periods = [
        dict(zip(columns, date_range, strict=True)) for date_range in date_ranges
    ] + [
        {"fiscal_year": year, "domain": score_domain.domain, "lag_years": lag}
        for year in (2025, 2026)
        for score_domain, lag in zip(SCORE_DOMAINS, (2, 1, None, 1), strict=True)
        if (year, score_domain.domain) != (2025, "hvbp_safety")
    ]
    tiers = [
        dict(zip(("min_score", "tier_label", "adjustment_rate"), tier, strict=True))
        for tier in _TIERS
    ]
    return {
        "measure_reference": measures,
        "fiscal_period_reference": periods,
        "adjustment_tier_reference": tiers,
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table. The output is deterministic for a given seed."""
    draw = _RandomDataGenerator(seed)
    phone_numbers = (
        *(f"555-01{number:02d}" for number in range(60)),
        " 555-0100",
        "unknown",
        "",
        None,
    )
    notices = [
        {
            "facility_id": draw.written_id(),
            "fiscal_year": draw.choice((2025, 2026, 2030, None)),
            "adjustment_factor": draw.choice((0.97, 0.98, 1.0, 1.02, 1.03, None)),
        }
        for _ in range(200)
    ]
    return {
        "care_export": draw.delivered(
            [_random_care_row(draw) for _ in range(1500)], "line_id", "submitted_at"
        ),
        "score_export": draw.delivered(
            [_random_score_row(draw) for _ in range(300)], "line_id", "submitted_at"
        ),
        "export_files": _random_export_files(draw),
        "payment_factors": draw.delivered(notices, "notice_id", "published_at"),
        "read_requests": [
            _random_request(draw, request_id) for request_id in range(600)
        ],
        "hospital_reference": [
            {
                "facility_id": facility_id,
                **draw.place("city", "county"),
                "telephone_number": draw.choice(phone_numbers),
            }
            for facility_id in (*_IDS[:50], *_IDS[-4:])
        ],
        "ed_readings": _random_readings(draw),
        "hospital_scores": [
            _random_score_record(draw, facility_id, year)
            for facility_id, year in product(_IDS[1:-2], (2023, 2025, 2026))
            if draw.random() < 0.8
        ],
        **_reference_tables(),
    }
