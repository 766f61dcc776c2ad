"""Test column expressions against hand-picked values and Python reference implementations."""

import hashlib
import json
import math
from datetime import UTC, date, datetime
from itertools import batched

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import TEXTS
from tests.support import create_df, new_session
from wardstar.functions import dates, hashing, means, numbers, text
from wardstar.functions.significance import correlation_p_value


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", zip(values))
    return [result for (result,) in df.select(function("value")).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, data_type), strict=True))
        == cases
    )


def test_means_of_finite_values_are_finite(spark):
    huge = 2.0**1023
    groups = {
        "huge": [(huge, 1), (huge, 1), (huge / 4, 2)],
        "opposed": [(huge, 4), (-huge, 4)],
        "plain": [(1.0, 3), (5.0, 1), (9.0, 0), (None, 7)],
        "tiny": [(5e-324, 2)],
        "unweighted": [(2.0, None), (4.0, -1)],
        "void": [(None, 1)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    grouped = create_df(spark, "name string, value double, weight int", rows).groupBy(
        "name"
    )
    assert sorted(
        grouped.agg(
            means.mean("value"), means.weighted_mean("value", "weight")
        ).collect()
    ) == [
        ("huge", 0.75 * huge, 0.625 * huge),
        ("opposed", 0.0, 0.0),
        ("plain", 5.0, 2.0),
        ("tiny", 5e-324, 5e-324),
        ("unweighted", 3.0, None),
        ("void", None, None),
    ]


def test_ids_are_zero_padded_and_never_truncated(spark):
    cases = {
        "7001": "007001",
        " 007001 ": "007001",
        "1": "000001",
        "0070011": "0070011",
        "a1B": "000a1B",
    }
    assert_maps(spark, text.padded_id, cases | dict.fromkeys(["", "  ", None]))


def test_zip_codes_are_padded_or_truncated_to_five_digits(spark):
    assert_maps(
        spark, text.five_digit_zip, {" 501 ": "00501", "123456789": "12345", None: None}
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    assert_maps(spark, text.strip, {" \t a\tb \r\n": "a\tb", "\n": "", None: None})


def test_null_if_in_matches_exactly_and_accepts_empty_token_list(spark):
    assert_maps(
        spark,
        lambda column: text.null_if_in(column, ["", "NA"]),
        {"NA": None, "": None, "na": "na"},
    )
    assert_maps(
        spark, lambda column: text.null_if_in(column, []), {"NA": "NA", None: None}
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid = {
        " 187 ": 187.0,
        "1e2": 100.0,
        ".5": 0.5,
        "5.": 5.0,
        "+7": 7.0,
        "-3": -3.0,
        "1.7e308": 1.7e308,
    }
    invalid = ["12d", "1,204", "NaN", "inf", "1e999", "-1e999", "0x1p3", "1_0"]
    invalid += ["\t1", "1\n", "\N{FULLWIDTH DIGIT ONE}", ".", "", None]
    assert_maps(spark, numbers.to_number, valid | dict.fromkeys(invalid))


def test_to_whole_number_rejects_fractions_and_int32_overflow(spark):
    cases = {"2026.0": 2026, "2.026e3": 2026, "-2147483648": -(2**31)}
    assert_maps(
        spark,
        numbers.to_whole_number,
        cases | dict.fromkeys(["2026.5", "2147483648", "FY26"]),
    )


def test_to_rounded_number_rounds_half_away_from_zero(spark):
    cases = {
        "41.5": 42,
        "-2.5": -3,
        "0.49999999999999994": 0,
        "2e3": 2000,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    assert_maps(
        spark,
        numbers.to_rounded_number,
        cases | dict.fromkeys(["2147483647.5", "1e300", "<11"]),
    )


# Each example runs a Spark query, so use a few examples with many values each.
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30, max_size=30)
)
@example([6.0, 12.083, -0.0, 1e7, 1e-5, 2e-3, 0.1 + 0.2, 2e23, 123456789.125, 5e-324])
def test_plain_decimal_uses_shortest_round_trip_representation(spark, values):
    for value, formatted in zip(
        values, evaluate(spark, numbers.plain_decimal, values, "double"), strict=True
    ):
        assert float(formatted) == value
        assert len(formatted.rstrip("0.")) == len(
            np.format_float_positional(value, trim="0").rstrip("0.")
        )


def test_plain_decimal_has_decimal_point_and_no_exponent(spark):
    cases = {
        6.0: "6.0",
        1e7: "10000000.0",
        -1.5e-5: "-0.000015",
        0.1 + 0.2: "0.30000000000000004",
    }
    assert_maps(spark, numbers.plain_decimal, cases | {None: None}, "double")


def test_to_export_date_requires_valid_date_and_exact_format(spark):
    cases = {"02/29/2024": date(2024, 2, 29), "12/31/9999": date(9999, 12, 31)}
    invalid = [
        "02/29/2025",
        "13/01/2024",
        "1/1/2024",
        "2024-01-01",
        "01/01/2024 ",
        "01/01/0000",
        "",
        None,
    ]
    assert_maps(spark, dates.to_export_date, cases | dict.fromkeys(invalid))


def test_utc_day_and_month_ignore_session_time_zone(spark):
    session = new_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    month_end = datetime(2026, 1, 31, 23, 59, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)
    assert_maps(
        session,
        dates.utc_day,
        {month_end: month_end.date(), pre_epoch: pre_epoch.date()},
        "timestamp",
    )
    assert_maps(session, dates.utc_month, {month_end: date(2026, 1, 1)}, "timestamp")


def test_surrogate_key_hashes_parts_and_distinguishes_null_from_empty(spark):
    keys = evaluate(
        spark,
        lambda part: hashing.surrogate_key(F.lit(2026), part),
        ["ed_annual", "", None],
    )
    assert keys[0] == hashlib.md5(b"2026-ed_annual").hexdigest()
    assert len(set(keys)) == 3


def test_canonical_json_matches_compact_sorted_json_dumps(spark):
    code_points = [*range(0xD800), *range(0xE000, 0x10100), 0x10FFFF]
    names = [*TEXTS, *("".join(map(chr, batch)) for batch in batched(code_points, 500))]
    df = create_df(spark, "score double, name string", [(1.5, name) for name in names])
    actual = [
        serialized
        for (serialized,) in df.select(hashing.canonical_json(df.schema)).collect()
    ]
    assert actual == [
        json.dumps({"name": name, "score": 1.5}, separators=(",", ":"))
        for name in names
    ]


def test_combined_hash_depends_on_row_content_but_not_order(spark):
    def digest(*rows):
        df = create_df(spark, "a string, b string, c double", rows)
        return df.agg(hashing.combined_hash(hashing.row_hash(df.columns))).first()[0]

    row_a, row_b = ("x", None, 0.0), (None, "x", 0.0)
    assert digest(row_a, row_b) == digest(row_b, ("x", None, -0.0))
    assert (
        len(
            {
                digest(row_a),
                digest(row_b),
                digest(row_a, row_a),
                digest(row_b, row_b),
                digest(),
            }
        )
        == 5
    )


def test_poisson_draws_have_mean_and_variance_one(spark):
    draws = spark.range(100_000).select(
        hashing.uniform_to_poisson(hashing.deterministic_uniform("id")).alias("draw")
    )
    assert draws.agg(F.avg("draw"), F.var_pop("draw")).first() == pytest.approx(
        (1, 1), abs=0.02
    )


def integrated_p_value(rho, n_pairs):
    """Compute the two-sided p-value of a correlation by numerical integration.

    Under the null hypothesis of no correlation, asin(rho) has density proportional to cos ** (n_pairs - 3).
    """

    def integrate_tail(lower_bound):
        angles = np.linspace(lower_bound, math.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n_pairs - 3), angles)

    return integrate_tail(math.asin(abs(rho))) / integrate_tail(0)


def test_p_values_match_numerical_integration(spark):
    sample_sizes = (3, 4, 5, 12, 1079, 5002, 5003, 200_000)
    cases = [
        (rho, n_pairs)
        for rho in (0.0, 0.004, -0.0254, 0.5, -0.97, 1.0)
        for n_pairs in sample_sizes
    ]
    actual = create_df(spark, "rho double, pairs bigint", cases).select(
        correlation_p_value("rho", "pairs")
    )
    expected = [integrated_p_value(*case) for case in cases]
    assert [p for (p,) in actual.collect()] == pytest.approx(expected, abs=1e-6)


def test_p_value_matches_normal_limit_for_large_samples(spark):
    df = create_df(spark, "rho double, pairs bigint", [(1.959964e-6, 10**12)])
    assert df.select(correlation_p_value("rho", "pairs")).first()[0] == pytest.approx(
        0.05, abs=1e-7
    )


def test_p_value_is_null_for_null_correlation_or_zero_degrees_of_freedom(spark):
    df = create_df(spark, "rho double, pairs bigint", [(None, 10), (1.0, 2)])
    assert df.select(correlation_p_value("rho", "pairs")).collect() == [
        (None,),
        (None,),
    ]
