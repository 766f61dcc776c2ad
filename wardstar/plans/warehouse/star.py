"""All warehouse models, exposed as DataFrames over one directory of tables."""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import cached_property, partial
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import MissingInputError
from wardstar.functions.hashing import surrogate_key
from wardstar.operators.relational import filter_without_pushdown
from wardstar.plans.warehouse import dimensions, facts, mart, staging
from wardstar.session import run_concurrently
from wardstar.sources import filesystem
from wardstar.sources.progress import JobProgress
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import read_table, table_path
from wardstar.vocabulary import (
    DEFAULT_BASE_REVENUE,
    DEFAULT_FISCAL_YEAR,
    DOMAIN_SCORES,
    TOTAL_SCORE,
)

LANDED_TABLES = ("hospital_reference", "ed_readings", "hospital_scores")
REFERENCE_TABLES = (
    "measure_reference",
    "fiscal_period_reference",
    "adjustment_tier_reference",
)

VIEWS = ("stage_hospitals", "stage_scores", "stage_readings", "ed_summary")
DIMENSIONS = ("dim_hospital", "dim_measure", "dim_fiscal_period")
FACTS = ("fact_ed_measure", "fact_domain_score", "fact_performance")
MART = "hospital_mart"
TABLES = (*DIMENSIONS, *FACTS, MART)

BUILD_JOB = "warehouse"


def is_ready(spark: SparkSession, warehouse_dir: str) -> bool:
    """Return whether the latest build in `warehouse_dir` completed and its mart can be queried."""
    if not JobProgress(spark, warehouse_dir, BUILD_JOB).is_finished():
        return False
    try:
        read_table(spark, warehouse_dir, MART).select("ccn").first()
    except (MissingInputError, PySparkException, Py4JJavaError):
        return False
    return True


def _input_table_property(name: str) -> cached_property:
    return cached_property(
        lambda star: read_table(star.spark, star.folder_of(name), name)
    )


@dataclass
class StarSchema:
    """Exposes each input table and model as an attribute, built lazily on first access.

    Reference tables are read from `lists_dir`, falling back to `data_dir`. DataFrames in
    `given` override the inputs or models of the same name.
    """

    spark: SparkSession
    data_dir: str
    _: KW_ONLY
    lists_dir: str | None = None
    fiscal_year: int = DEFAULT_FISCAL_YEAR
    base_revenue: float = DEFAULT_BASE_REVENUE
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, df in self.given.items():
            setattr(self, name, df)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> Self:
        """Read the stored tables of a completed build and derive the other models.

        A build in `warehouse_dir`, or in a `data_dir` that lacks the landed tables, is used as is. A build
        alongside the landed tables is used only if it matches the current inputs and default parameters.
        """
        star = cls(spark, data_dir)
        build_dir = warehouse_dir or data_dir
        if not is_ready(spark, build_dir):
            if warehouse_dir:
                raise MissingInputError(f"no warehouse is ready in {warehouse_dir}")
            return star
        has_inputs = all(
            filesystem.exists(spark, table_path(data_dir, name))
            for name in LANDED_TABLES
        )
        if has_inputs and not warehouse_dir:
            if not JobProgress(spark, build_dir, BUILD_JOB).finished_on(
                star.input_versions()
            ):
                return star
        return star.using(
            **{name: read_table(spark, build_dir, name) for name in TABLES}
        )

    def input_versions(self) -> list:
        """Return everything the models depend on: each input table's version and the parameters."""
        paths = [
            table_path(self.folder_of(name), name)
            for name in (*LANDED_TABLES, *REFERENCE_TABLES)
        ]
        versions = [filesystem.get_path_version(self.spark, path) for path in paths]
        return [*versions, self.fiscal_year, float(self.base_revenue)]

    def using(self, **overrides: DataFrame) -> Self:
        """Return a copy in which the given DataFrames override the inputs or models of the same name."""
        return replace(self, given={**self.given, **overrides})

    def storing(self, *names: str) -> Self:
        """Return a copy with the named models materialized, so downstream models don't recompute them."""
        models = {name: getattr(self, name) for name in names if name not in self.given}
        materialized = run_concurrently(
            self.spark, [partial(materialize, model) for model in models.values()]
        )
        return self.using(**dict(zip(models, materialized, strict=True)))

    def folder_of(self, name: str) -> str:
        """Return the directory that contains an input table."""
        return (
            self.lists_dir
            if self.lists_dir and name in REFERENCE_TABLES
            else self.data_dir
        )

    hospital_reference = _input_table_property("hospital_reference")
    ed_readings = _input_table_property("ed_readings")
    hospital_scores = _input_table_property("hospital_scores")
    measure_reference = _input_table_property("measure_reference")
    fiscal_period_reference = _input_table_property("fiscal_period_reference")
    adjustment_tier_reference = _input_table_property("adjustment_tier_reference")

    @cached_property
    def stage_hospitals(self) -> DataFrame:
        """One row per hospital in the ED source."""
        return staging.build_staged_hospitals(self.hospital_reference)

    @cached_property
    def stage_scores(self) -> DataFrame:
        """One row per hospital and fiscal year."""
        return staging.build_staged_scores(self.hospital_scores)

    @cached_property
    def stage_readings(self) -> DataFrame:
        """One row per hospital, measure and reporting window."""
        return staging.build_staged_readings(self.ed_readings)

    @cached_property
    def valued_readings(self) -> DataFrame:
        """The staged readings that have a numeric value."""
        return filter_without_pushdown(
            self.stage_readings.filter("score_available"), F.isnotnull("reported_value")
        )

    @cached_property
    def ed_summary(self) -> DataFrame:
        """One row per hospital that has readings."""
        return staging.summarize_readings(self.ed_readings)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        """One row per hospital in either source."""
        return dimensions.build_hospital_dimension(
            self.stage_hospitals, self.stage_scores
        )

    @cached_property
    def dim_measure(self) -> DataFrame:
        """One row per measure."""
        return dimensions.build_measure_dimension(self.measure_reference)

    @cached_property
    def dim_fiscal_period(self) -> DataFrame:
        """One row per fiscal year and domain."""
        return dimensions.build_period_dimension(self.fiscal_period_reference)

    @cached_property
    def matched_readings(self) -> DataFrame:
        """All staged readings, with dimension keys where they resolve."""
        return facts.resolve_reading_keys(
            self.stage_readings,
            self.dim_hospital,
            self.dim_measure,
            self.dim_fiscal_period,
        )

    @cached_property
    def matched_domain_scores(self) -> DataFrame:
        """All domain scores, with dimension keys where they resolve."""
        return facts.resolve_domain_score_keys(
            self.stage_scores, self.dim_measure, self.dim_fiscal_period
        )

    @cached_property
    def fact_ed_measure(self) -> DataFrame:
        """One row per reading whose dimension keys all resolve."""
        return facts.build_reading_facts(self.matched_readings)

    @cached_property
    def fact_domain_score(self) -> DataFrame:
        """One row per hospital, fiscal year and domain."""
        return facts.build_domain_score_facts(self.matched_domain_scores)

    @cached_property
    def fact_performance(self) -> DataFrame:
        """One row per hospital and fiscal year."""
        return facts.build_performance_facts(
            self.stage_scores, self.adjustment_tier_reference, self.base_revenue
        )

    @cached_property
    def hospital_mart(self) -> DataFrame:
        """One row per hospital, with the scores for one fiscal year."""
        return self.mart_columns(*mart.BASE_COLUMNS, *mart.PERCENTILES)

    def summary_columns(self, *measures: str) -> DataFrame:
        """Select `ccn` and the given summary measures, for hospitals with a reading for any of them."""
        filtered_star = self.using(
            ed_readings=staging.filter_readings_for_columns(self.ed_readings, measures)
        )
        return filtered_star.ed_summary.select("ccn", *measures)

    def mart_columns(self, *columns: str) -> DataFrame:
        """Select the given mart columns. If the mart is not materialized, join only the models they need."""
        if MART in self.given:
            return self.hospital_mart.select(*columns)
        if mart.PERCENTILES.keys().isdisjoint(columns):
            return self._widen(self.dim_hospital, columns)
        base_columns = [
            name
            for name in mart.BASE_COLUMNS
            if name in (*columns, *mart.PERCENTILE_INPUTS)
        ]
        return mart.with_percentiles(
            self._widen(self.dim_hospital, base_columns)
        ).select(*columns)

    def scored_columns(self, *columns: str) -> DataFrame:
        """Like `mart_columns`, but only for hospitals with a score record in the mart's fiscal year."""
        if MART in self.given or not {
            *mart.HOSPITAL_COLUMNS,
            *mart.PERCENTILES,
        }.isdisjoint(columns):
            mart_df = self.mart_columns(*dict.fromkeys([*columns, TOTAL_SCORE]))
            return mart_df.filter(F.isnotnull(TOTAL_SCORE)).select(*columns)
        # Every hospital with a score record is in the dimension, so skip building the dimension.
        return self._widen(
            self._sheets().withColumn("hospital_key", surrogate_key("ccn")), columns
        )

    def _sheets(self) -> DataFrame:
        return mart.filter_fiscal_year(self.stage_scores, self.fiscal_year).select(
            "ccn", *mart.SCORE_SHEET_COLUMNS
        )

    def _widen(self, hospitals: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select base mart `columns`, joining in missing ones. `hospitals` must have `ccn` and `hospital_key`."""
        missing_columns = set(columns) - set(hospitals.columns)
        if measures := [
            name for name in mart.EMERGENCY_COLUMNS if name in missing_columns
        ]:
            hospitals = hospitals.join(self.summary_columns(*measures), "ccn", "left")
        if missing_columns.intersection(mart.PAYMENT_COLUMNS):
            performance = mart.filter_fiscal_year(
                self.fact_performance, self.fiscal_year
            )
            hospitals = hospitals.drop(*mart.SCORE_SHEET_COLUMNS).join(
                performance, "hospital_key", "left"
            )
        elif missing_columns.intersection(mart.SCORE_SHEET_COLUMNS):
            hospitals = hospitals.join(self._sheets(), "ccn", "left")
        if missing_columns.intersection(DOMAIN_SCORES):
            hospitals = mart.with_domain_scores(
                hospitals, self.fact_domain_score, self.fiscal_year
            )
        return hospitals.select(*columns)
