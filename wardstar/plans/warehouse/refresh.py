"""End-to-end refresh pipeline, from the two raw exports to the hospital mart."""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardstar.errors import ConfigError
from wardstar.operators.quality import CheckResult, build_check_report, check_table
from wardstar.plans.intake import extracts, loader, scores, standardize
from wardstar.plans.warehouse.build import WarehouseBuild
from wardstar.plans.warehouse.star import MART, StarSchema
from wardstar.session import run_concurrently
from wardstar.sources import filesystem
from wardstar.sources.config import TableSpec
from wardstar.sources.layout import write_landing_table
from wardstar.sources.progress import JobProgress
from wardstar.sources.scratch import resolve_output_dir
from wardstar.sources.tables import read_table, table_path, write_table
from wardstar.vocabulary import DEFAULT_BASE_REVENUE, DEFAULT_FISCAL_YEAR

STAGES = ("ingest", "standardize", "load", "warehouse")
EXPORTS = ("care_export", "score_export")

_STARTED_PREFIX = "begun_"


@dataclass(frozen=True)
class LayerPaths:
    """The directory of each layer: a local path or any URI that Spark can access."""

    raw: str
    extracts: str
    standardized: str
    landed: str
    quarantine: str
    warehouse: str

    @classmethod
    def under(cls, raw_dir: str, output_dir: str) -> Self:
        """Assign each layer except the raw layer a subdirectory of `output_dir`."""
        return cls(
            raw_dir, *[f"{output_dir}/{layer.name}" for layer in fields(cls)[1:]]
        )


def _get_pending_stages(recorded_steps: dict[str, int]) -> tuple[str, ...]:
    """Return the stages to run, from the first one not completed since it or an upstream stage last started."""
    latest_start = 1
    for index, name in enumerate(STAGES):
        latest_start = max(
            latest_start, recorded_steps.get(f"{_STARTED_PREFIX}{name}", 0)
        )
        if recorded_steps.get(name, 0) < latest_start:
            return STAGES[index:]
    return ()


@dataclass(frozen=True)
class RefreshPipeline:
    """The four refresh stages. Each reads only stored upstream data, so it can also run on its own."""

    spark: SparkSession
    locations: LayerPaths
    fiscal_year: int = DEFAULT_FISCAL_YEAR
    base_revenue: float = DEFAULT_BASE_REVENUE
    lists_dir: str | None = None

    def run(self, stage: str | None = None) -> None:
        """Run the named stage, or all stages not completed by an earlier run on the same exports."""
        if stage not in (None, *STAGES):
            raise ConfigError(f"unknown stage {stage!r}; known are {', '.join(STAGES)}")
        paths = [table_path(self.locations.raw, name) for name in EXPORTS]
        progress = JobProgress(self.spark, self.locations.warehouse, "refresh")
        versions = [filesystem.get_path_version(self.spark, path) for path in paths]
        progress.begin(
            [*versions, self.locations, self.fiscal_year, float(self.base_revenue)]
        )
        for name in [stage] if stage else _get_pending_stages(progress.completed()):
            progress.record(f"{_STARTED_PREFIX}{name}")
            getattr(self, name)()
            progress.record(name)
        if stage in (None, STAGES[-1]):
            progress.finish()

    def ingest(self) -> None:
        """Split the care export into the two extracts."""
        paths = self.locations
        extracts.ingest(
            read_table(self.spark, paths.raw, "care_export"),
            paths.extracts,
            paths.quarantine,
        )

    def standardize(self) -> None:
        """Standardize the extracts to one row per hospital and one row per reading."""
        paths = self.locations
        run_concurrently(
            self.spark,
            [
                lambda: standardize.write_hospitals(
                    self.spark, paths.extracts, paths.standardized
                ),
                lambda: standardize.write_readings(
                    self.spark, paths.extracts, paths.standardized, paths.quarantine
                ),
            ],
        )

    def load(self) -> None:
        """Validate and land the standardized tables and the latest valid score records."""
        paths = self.locations
        export_df = read_table(self.spark, paths.raw, "score_export")
        spec = scores.score_spec()
        _, _, *check_results = run_concurrently(
            self.spark,
            [
                lambda: write_landing_table(
                    scores.latest_scores(export_df), paths.landed, "hospital_scores"
                ),
                lambda: scores.write_rejected_lines(export_df, paths.quarantine),
                lambda: check_table(
                    loader.conform_to_spec(export_df, spec), spec.name, spec.rules
                ),
                *[
                    partial(self._land, table_spec)
                    for table_spec in loader.get_standardized_specs().values()
                ],
            ],
        )
        report_df = build_check_report(
            self.spark, [result for results in check_results for result in results]
        )
        write_table(report_df, paths.landed, "load_checks")

    def _land(self, spec: TableSpec) -> list[CheckResult]:
        df = loader.read_input(self.spark, self.locations.standardized, spec)
        return list(
            loader.land_table(df, spec, self.locations.landed, halt=False).results
        )

    def warehouse(self) -> None:
        """Build and test the star schema from the landed tables."""
        star = StarSchema(
            self.spark,
            self.locations.landed,
            lists_dir=self.lists_dir or self.locations.raw,
            fiscal_year=self.fiscal_year,
            base_revenue=self.base_revenue,
        )
        WarehouseBuild(star, self.locations.warehouse).run()


def refresh_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
    base_revenue: float = DEFAULT_BASE_REVENUE,
) -> DataFrame | None:
    """Run ingest, standardize, load and warehouse on the raw exports, or only the named `stage`.

    Failed load checks and data tests are reported but do not stop the run. Returns the stored mart,
    or None if `stage` names an earlier stage.
    """
    locations = LayerPaths.under(data_dir, resolve_output_dir(spark, output_dir))
    RefreshPipeline(spark, locations, fiscal_year, base_revenue).run(stage)
    return (
        read_table(spark, locations.warehouse, MART)
        if stage in (None, STAGES[-1])
        else None
    )
