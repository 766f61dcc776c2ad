"""Warehouse data tests, declared per model."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.functions.text import ID_WIDTH
from wardstar.operators.quality import (
    AcceptedValues,
    CheckResult,
    Expression,
    NotNull,
    Relationship,
    Rule,
    UniqueValues,
    check_tables,
)
from wardstar.plans.warehouse.star import StarSchema
from wardstar.session import run_concurrently
from wardstar.sources.tables import create_report_df
from wardstar.vocabulary import (
    HIGHER_IS_BETTER,
    LOWER_IS_BETTER,
    MEASURE_COLUMNS,
    TOTAL_SCORE,
    VOLUME_MEASURE,
)


def _not_null(*columns: str) -> list[Rule]:
    return [NotNull([column]) for column in columns]


def _primary_key(column: str) -> list[Rule]:
    return [UniqueValues([column]), NotNull([column])]


def _foreign_key(
    column: str, parent: str, parent_column: str | None = None
) -> list[Rule]:
    return [
        Relationship([column], parent, [parent_column or column]),
        NotNull([column]),
    ]


def _score_range(column: str) -> Rule:
    return Expression([column], f"{column} BETWEEN 0 AND 100")


ID_LENGTH_TEST = Expression(["ccn"], f"length(ccn) = {ID_WIDTH}")

MODEL_TESTS: dict[str, list[Rule]] = {
    "stage_hospitals": _primary_key("ccn"),
    "stage_scores": [
        UniqueValues(["ccn", "fiscal_year"]),
        *_not_null("ccn", "fiscal_year", TOTAL_SCORE),
    ],
    "stage_readings": [
        *_not_null("ccn", "measure_id"),
        AcceptedValues(["measure_id"], [VOLUME_MEASURE, *MEASURE_COLUMNS]),
    ],
    "ed_summary": _primary_key("ccn"),
    "dim_hospital": [
        *_primary_key("hospital_key"),
        *_primary_key("ccn"),
        *_not_null("present_in_ed", "present_in_hvbp"),
        ID_LENGTH_TEST,
    ],
    "dim_measure": [
        *_primary_key("measure_key"),
        AcceptedValues(["source"], ["hvbp", "ed_throughput"]),
        AcceptedValues(
            ["direction"], [HIGHER_IS_BETTER, LOWER_IS_BETTER, "not_applicable"]
        ),
    ],
    "dim_fiscal_period": _primary_key("fiscal_period_key"),
    "fact_ed_measure": [
        *_foreign_key("hospital_key", "dim_hospital"),
        *_foreign_key("measure_key", "dim_measure"),
        *_foreign_key("period_key", "dim_fiscal_period", "fiscal_period_key"),
    ],
    "fact_domain_score": [
        *_foreign_key("hospital_key", "dim_hospital"),
        _score_range("domain_score"),
    ],
    "fact_performance": [
        UniqueValues(["hospital_key", "fiscal_year"]),
        *_foreign_key("hospital_key", "dim_hospital"),
        *_not_null(TOTAL_SCORE),
        _score_range(TOTAL_SCORE),
    ],
    "hospital_mart": _primary_key("hospital_key"),
}


def check_models(
    star: StarSchema, models: Iterable[str] = MODEL_TESTS
) -> list[CheckResult]:
    """Run all tests for the given models in one job, without stopping on failures."""
    tests = {model: MODEL_TESTS[model] for model in models}
    parents = [
        rule.parent
        for rules in tests.values()
        for rule in rules
        if isinstance(rule, Relationship)
    ]
    names = list(dict.fromkeys([*tests, *parents]))
    # Constructing the mart or `fact_ed_measure` eagerly triggers Spark jobs, so build them concurrently.
    dfs = run_concurrently(star.spark, [partial(getattr, star, name) for name in names])
    return check_tables(dict(zip(names, dfs, strict=True)), tests)


def build_model_test_report(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Convert test results to a DataFrame with one row per model, test and column."""
    return create_report_df(
        spark,
        [
            (r.table, r.rule.kind, ",".join(r.rule.columns), r.failure_count, r.passed)
            for r in results
        ],
        "model_name string, test_name string, column_name string, failures bigint, passed boolean",
    )


def warehouse_tests(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared tests on the staging models and the tables, computed or read from `warehouse_dir`."""
    star = StarSchema.open(spark, data_dir, warehouse_dir).storing(
        "dim_hospital", "ed_summary"
    )
    return build_model_test_report(spark, check_models(star))
