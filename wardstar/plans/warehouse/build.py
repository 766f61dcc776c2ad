"""Resumable warehouse builds with data tests."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import MissingInputError, WardstarError
from wardstar.operators.quality import CheckResult, raise_on_failure
from wardstar.operators.relational import union_all
from wardstar.plans.warehouse.data_tests import check_models, build_model_test_report
from wardstar.plans.warehouse.publish import publish_table, publish_view
from wardstar.plans.warehouse.star import (
    BUILD_JOB,
    DIMENSIONS,
    MART,
    TABLES,
    VIEWS,
    StarSchema,
    is_ready,
)
from wardstar.session import run_concurrently
from wardstar.sources.progress import JobProgress
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table, create_report_df, write_table
from wardstar.vocabulary import DEFAULT_BASE_REVENUE, DEFAULT_FISCAL_YEAR

# Tables within a layer are written concurrently. The mart doesn't depend on `fact_ed_measure`,
# so the two largest jobs share the last layer.
LAYERS = (
    DIMENSIONS,
    ("fact_domain_score", "fact_performance"),
    ("fact_ed_measure", MART),
)

TEST_REPORT = "warehouse_tests"

# Upstream models whose tests must pass before each table is built in strict mode.
MODEL_DEPENDENCIES = {
    "dim_hospital": {"stage_hospitals", "stage_scores"},
    "dim_measure": set(),
    "dim_fiscal_period": set(),
    "fact_ed_measure": {"stage_readings", *DIMENSIONS},
    "fact_domain_score": {"stage_scores", *DIMENSIONS},
    "fact_performance": {"stage_scores", "dim_hospital"},
    MART: {
        "stage_readings",
        "ed_summary",
        "dim_hospital",
        "fact_domain_score",
        "fact_performance",
    },
}


class WarehouseBuild:
    """A single build run. Resumes an unfinished build with the same inputs, if one exists."""

    def __init__(self, star: StarSchema, warehouse_dir: str):
        self.spark = star.spark
        self.warehouse_dir = warehouse_dir
        self.progress = JobProgress(self.spark, warehouse_dir, BUILD_JOB)
        self.progress.begin(star.input_versions())
        completed = {
            name: read_table(self.spark, warehouse_dir, name)
            for name in self.progress.completed()
        }
        self.star = star.using(**completed)

    def complete(self, table_names: Iterable[str]) -> None:
        """Write a layer's pending tables and record them as complete.

        Later layers read the persisted tables instead of recomputing them.
        """

        def publish_and_record(name: str) -> tuple[str, DataFrame]:
            table = publish_table(self.star, name, self.warehouse_dir)
            self.progress.record(name)
            return name, table

        completed = self.progress.completed()
        pending = [
            partial(publish_and_record, name)
            for name in table_names
            if name not in completed
        ]
        self.star = self.star.using(**dict(run_concurrently(self.spark, pending)))

    def run(self, strict: bool = False) -> None:
        """Build all tables, write the test report, register models as views, and mark the build complete.

        In `strict` mode, a failing test blocks the tables downstream of its model, and the build
        raises `QualityError`.
        """
        results = self._complete_strictly() if strict else self._complete_all()
        write_table(
            build_model_test_report(self.spark, results),
            self.warehouse_dir,
            TEST_REPORT,
        )
        if strict:
            raise_on_failure(results)
        for name in (*VIEWS, *TABLES):
            publish_view(self.star, name)
        self.progress.finish()

    def _complete_all(self) -> list[CheckResult]:
        for layer in LAYERS:
            self.complete(layer)
        return check_models(self.star)

    def _complete_strictly(self) -> list[CheckResult]:
        results = check_models(self.star, VIEWS)
        for layer in LAYERS:
            passed_models = {r.table for r in results} - {
                r.table for r in results if not r.passed
            }
            buildable = [
                name for name in layer if MODEL_DEPENDENCIES[name] <= passed_models
            ]
            self.complete(buildable)
            results += check_models(self.star, buildable)
        return results


def count_table_rows(star: StarSchema) -> DataFrame:
    """Count rows per table, plus distinct hospitals for tables with a hospital key."""
    tables = {
        name: getattr(star, name).withColumn("table_name", F.lit(name))
        for name in TABLES
    }
    keyed_tables = [
        name for name, table in tables.items() if "hospital_key" in table.columns
    ]
    counts = (
        union_all(tables.values())
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("hospital_key").alias("hospitals"),
        )
    )
    all_tables = create_report_df(star.spark, zip(TABLES), "table_name string")
    report = all_tables.join(counts, "table_name", "left").fillna(0)
    return report.withColumn(
        "hospitals", F.when(F.col("table_name").isin(keyed_tables), F.col("hospitals"))
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    base_revenue: float = DEFAULT_BASE_REVENUE,
    strict: bool = False,
) -> DataFrame:
    """Build, write and test the star schema from the landed tables, and return its row counts."""
    star = StarSchema(
        spark, data_dir, fiscal_year=fiscal_year, base_revenue=base_revenue
    )
    build = WarehouseBuild(star, resolve_output_dir(spark, output_dir))
    build.run(strict)
    return count_table_rows(build.star)


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the warehouse in `data_dir`, or raise `MissingInputError` if it isn't ready."""
    if not is_ready(spark, data_dir):
        raise MissingInputError(f"no warehouse is ready in {data_dir}")
    return count_table_rows(StarSchema.open(spark, data_dir))


def resume_warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure after building the dimensions, resume, and report which run wrote each table.

    Use this to verify recovery on a storage backend before a real outage.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    interrupted = WarehouseBuild(StarSchema(spark, data_dir), output_dir)
    interrupted.complete(DIMENSIONS)
    # Simulate an interrupted write: the table exists but is empty.
    write_table(
        create_report_df(spark, [], "hospital_key string"),
        output_dir,
        "fact_ed_measure",
    )
    if is_ready(spark, output_dir):
        raise WardstarError(f"an unfinished warehouse reports ready: {output_dir}")

    resumed = WarehouseBuild(StarSchema(spark, data_dir), output_dir)
    resumed.run()
    runs = create_report_df(
        spark,
        resumed.progress.completed().items(),
        "table_name string, built_in_run int",
    )
    return runs.join(count_table_rows(resumed.star).drop("hospitals"), "table_name")
