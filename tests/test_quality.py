"""Test each data quality rule against rows with a known number of violations."""

import pytest

from tests.support import create_df, stored
from wardstar.errors import QualityError
from wardstar.operators import quality
from wardstar.operators.quality import (
    MISSING_COLUMN,
    AcceptedValues,
    Expression,
    NotNull,
    Range,
    Relationship,
    RowCountMin,
    UniqueRows,
    UniqueValues,
)

SCHEMA = "id string, year int, score double"
ROWS = [
    ("a", 2026, 0.0),
    ("a", 2026, 100.0),
    ("a", 2026, 150.0),
    ("b", 2025, -5.0),
    ("b", 2026, None),
    (None, None, 1.0),
    (None, None, 2.0),
]

FAILURES = [
    (UniqueRows(["id", "year"]), 3),
    (UniqueValues(["id", "year"]), 1),
    (UniqueValues(["score"]), 0),
    (NotNull(["id", "year", "score"]), 3),
    (RowCountMin(minimum=7), 0),
    (RowCountMin(minimum=10), 3),
    (Range(["score"], 0, 100), 2),
    (Range(["score"], minimum=0), 1),
    (Range(["score"], maximum=150), 0),
    (AcceptedValues(["id"], ["b"]), 1),
    (Expression(["score"], "score >= 1"), 2),
    (Expression(["score"], "score >= 1", where="year = 2025"), 1),
    (Relationship(["id"], "parents", ["key"]), 2),
    (NotNull(["id", "absent"]), MISSING_COLUMN),
    (UniqueRows(["absent"]), MISSING_COLUMN),
]


def failure_counts(spark, rows):
    tables = {
        "sheets": create_df(spark, SCHEMA, rows),
        "parents": create_df(spark, "key string", zip("aaz")),
    }
    results = quality.check_tables(tables, {"sheets": [rule for rule, _ in FAILURES]})
    return [(result.rule, result.failure_count) for result in results]


def test_each_rule_reports_expected_failure_count(spark):
    assert failure_counts(spark, ROWS) == FAILURES


def test_empty_table_fails_only_on_row_count_and_missing_columns(spark):
    nonzero_counts = [count for _, count in failure_counts(spark, []) if count]
    assert nonzero_counts == [7, 10, MISSING_COLUMN, MISSING_COLUMN]


def test_composite_keys_do_not_collide_on_delimiters_or_nulls(spark):
    df = create_df(
        spark,
        "a string, b string",
        [("x,", "y"), ("x", ",y"), ("x", None), (None, "x"), ("x", "")],
    )
    assert quality.check_table(df, "pairs", [UniqueRows(["a", "b"])])[0].passed


def test_validate_and_write_reports_all_failures_and_preserves_existing_table(
    spark, tmp_path
):
    rules = quality.build_primary_key_rules(["id"])
    quality.validate_and_write(
        create_df(spark, SCHEMA, ROWS[:1]), str(tmp_path), "sheets", rules
    )
    with pytest.raises(QualityError) as exc_info:
        quality.validate_and_write(
            create_df(spark, SCHEMA, ROWS), str(tmp_path), "sheets", rules
        )
    assert [failure.rule.name for failure in exc_info.value.failures] == [
        "not_null[id]",
        "unique[id]",
    ]
    assert len(stored(tmp_path, "sheets")) == 1
