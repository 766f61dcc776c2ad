"""Jobs that each publish one warehouse model: staging models as views, the others as tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.operators.quality import build_primary_key_rules, validate_and_write
from wardstar.plans.warehouse.data_tests import ID_LENGTH_TEST
from wardstar.plans.warehouse.star import MART, StarSchema
from wardstar.sources.scratch import resolve_output_dir, persisted
from wardstar.sources.tables import write_table
from wardstar.vocabulary import DEFAULT_BASE_REVENUE, DEFAULT_FISCAL_YEAR


def publish_view(star: StarSchema, name: str) -> DataFrame:
    """Register a model as a temporary view of the same name."""
    model_df = getattr(star, name)
    model_df.createOrReplaceTempView(name)
    return model_df


def publish_table(star: StarSchema, name: str, output_dir: str | None) -> DataFrame:
    """Write a model, overwriting any existing table, and return the written rows."""
    return write_table(
        _sort_by_hospital(getattr(star, name)),
        resolve_output_dir(star.spark, output_dir),
        name,
    )


def _sort_by_hospital(df: DataFrame) -> DataFrame:
    """Sort each partition by hospital, so that a lookup can skip all but one Parquet page per file."""
    sort_keys = [name for name in ("ccn", "hospital_key") if name in df.columns]
    return df.sortWithinPartitions(sort_keys[0]) if sort_keys else df


def stage_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the hospital reference view, with warehouse column names and trimmed strings."""
    return publish_view(StarSchema(spark, data_dir), "stage_hospitals")


def stage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of landed payment scores: one typed row per hospital and fiscal year."""
    return publish_view(StarSchema(spark, data_dir), "stage_scores")


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ED readings view, with values and sample sizes parsed as numbers where possible."""
    return publish_view(StarSchema(spark, data_dir), "stage_readings")


def ed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view that pivots the readings to one row per hospital and one column per measure."""
    return publish_view(StarSchema(spark, data_dir), "ed_summary")


def dim_hospital(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hospital dimension and an audit table of IDs that aren't six characters long."""
    output_dir = resolve_output_dir(spark, output_dir)
    dimension_df = publish_table(
        StarSchema(spark, data_dir), "dim_hospital", output_dir
    )
    write_table(
        dimension_df.filter(ID_LENGTH_TEST.marks()).select("ccn"),
        output_dir,
        "odd_length_ids",
    )
    return dimension_df


def dim_measure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the measure dimension."""
    return publish_table(StarSchema(spark, data_dir), "dim_measure", output_dir)


def dim_fiscal_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dimension of performance periods and their lags."""
    return publish_table(StarSchema(spark, data_dir), "dim_fiscal_period", output_dir)


def fact_ed_measure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ED readings fact table, keyed by hospital, measure and period."""
    return publish_table(StarSchema(spark, data_dir), "fact_ed_measure", output_dir)


def fact_domain_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four domain scores, unpivoted to rows and keyed by hospital, measure and period."""
    return publish_table(StarSchema(spark, data_dir), "fact_domain_score", output_dir)


def fact_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_revenue: float = DEFAULT_BASE_REVENUE,
) -> DataFrame:
    """Write each total score with its tier and its synthetic impact on `base_revenue`."""
    star = StarSchema(spark, data_dir, base_revenue=base_revenue)
    return publish_table(star, "fact_performance", output_dir)


def hospital_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fiscal_year: int = DEFAULT_FISCAL_YEAR,
) -> DataFrame:
    """Write the hospital mart for one fiscal year, after validating that its key is non-null and unique."""
    with persisted(
        _sort_by_hospital(
            StarSchema(spark, data_dir, fiscal_year=fiscal_year).hospital_mart
        )
    ) as mart:
        return validate_and_write(
            mart,
            resolve_output_dir(spark, output_dir),
            MART,
            build_primary_key_rules(["hospital_key"]),
        )
