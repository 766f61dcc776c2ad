"""Audits of the facility ID, the join key between the two sources."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.functions.text import (
    ID_WIDTH,
    five_digit_zip,
    fold,
    is_blank,
    null_if_in,
    padded_id,
)
from wardstar.operators.components import connected_components
from wardstar.operators.relational import unpivot_columns, union_all
from wardstar.operators.skew import salted_join
from wardstar.plans.intake.extracts import is_emergency
from wardstar.sources.scratch import materialize, materialize_with_count
from wardstar.sources.tables import read_table, create_report_df
from wardstar.vocabulary import UNKNOWN

# Placeholder contact values, which must not be used to link hospitals.
PLACEHOLDER_IDS = ("", UNKNOWN, "NULL")


def _select_raw_ids(export: DataFrame) -> DataFrame:
    return export.select("facility_id").filter(~is_blank("facility_id"))


def compute_id_match_rates(
    care_export: DataFrame, score_export: DataFrame
) -> DataFrame:
    """Count matching IDs between the two exports under three strategies for handling leading zeros."""
    ed_ids = _select_raw_ids(care_export.filter(is_emergency())).withColumn(
        "from_ed", F.lit(True)
    )
    score_ids = _select_raw_ids(score_export).withColumn("from_ed", F.lit(False))
    padded = padded_id("facility_id")
    from_ed = F.col("from_ed")
    unpadded = F.regexp_replace(padded, r"^0+(?=[0-9]++\z)", "")
    strategies = {
        "as_written": "facility_id",
        "padded": padded,
        "zeros_lost": F.when(from_ed, padded).otherwise(unpadded),
    }
    id_presence = (
        union_all([ed_ids, score_ids])
        .distinct()
        .select("from_ed", unpivot_columns(strategies, "id_handling", "id"))
        .groupBy("id_handling", "id")
        .agg(F.bool_or(from_ed).alias("in_ed"), F.bool_or(~from_ed).alias("in_scores"))
    )
    all_strategies_df = create_report_df(
        id_presence.sparkSession, zip(strategies), "id_handling string"
    )
    in_ed = F.col("in_ed")
    in_scores = F.col("in_scores")
    return (
        union_all([id_presence, all_strategies_df])
        .groupBy("id_handling")
        .agg(
            F.count_if(in_ed).alias("ed_ids"),
            F.count_if(in_scores).alias("score_ids"),
            F.count_if(in_ed & in_scores).alias("matched"),
            F.count_if(in_ed & ~in_scores).alias("ed_only"),
            F.count_if(~in_ed & in_scores).alias("score_only"),
        )
    )


def find_id_collisions(*exports: DataFrame) -> DataFrame:
    """Find distinct raw IDs that would collide if padded and truncated to six characters."""
    raw_ids = union_all(map(_select_raw_ids, exports)).distinct()
    id_variants = raw_ids.groupBy(
        padded_id("facility_id").substr(1, ID_WIDTH).alias("short_id")
    ).agg(F.sort_array(F.collect_list("facility_id")).alias("spellings"))
    return (
        id_variants.filter(F.size("spellings") > 1)
        .withColumn(
            "padded_ids",
            F.sort_array(F.array_distinct(F.transform("spellings", padded_id))),
        )
        .withColumn("merges_hospitals", F.size("padded_ids") > 1)
    )


def suggest_missing_ids(
    care_export: DataFrame, hospital_reference: DataFrame
) -> DataFrame:
    """Suggest an ID for each line missing one, if its name and ZIP code match exactly one hospital."""
    name_and_zip = F.struct(
        fold("facility_name").alias("name"), five_digit_zip("zip_code").alias("zip")
    )
    match_key = F.when(
        ~is_blank("facility_name") & ~is_blank("zip_code"), name_and_zip
    ).alias("match_key")
    lines = (
        care_export.filter(is_blank("facility_id"))
        .select("line_id", match_key)
        .distinct()
    )
    lines, line_count = materialize_with_count(lines)
    candidates = (
        hospital_reference.groupBy(match_key)
        .agg(F.count("*").alias("candidates"), F.min("facility_id").alias("candidate"))
        .filter(F.isnotnull("match_key"))
    )
    return salted_join(
        lines, candidates, ["match_key"], "left", row_bound=line_count
    ).select(
        "line_id",
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("recovered_id"),
    )


def group_hospitals_by_site(hospital_reference: DataFrame) -> DataFrame:
    """Assign each hospital a site ID using connected components over shared phone numbers and addresses.

    Hospitals sharing a contact value are represented by their minimum facility ID. Only a hospital that
    shares both its phone number and its address links two such groups, so a switchboard number adds
    a single node to the graph regardless of how many hospitals use it.
    """

    def normalize_contact(column_name: str) -> Column:
        return null_if_in(fold(column_name), PLACEHOLDER_IDS)

    contact_keys = F.array(
        F.array(normalize_contact("telephone_number")),
        F.array(normalize_contact("address"), normalize_contact("zip_code")),
    )
    contacts = hospital_reference.select(
        "facility_id", F.explode(contact_keys).alias("contact")
    )
    contacts = contacts.filter(~F.exists("contact", F.isnull))
    contact_groups = contacts.groupBy("contact").agg(
        F.min("facility_id").alias("first_id"), F.count("*").alias("n")
    )
    skew_join = partial(salted_join, row_bound=hospital_reference.count())
    shared_contacts = skew_join(
        contacts, contact_groups.filter(F.col("n") > 1), ["contact"]
    )
    edges = materialize(
        shared_contacts.groupBy("facility_id").agg(
            F.min("first_id").alias("node"), F.max("first_id").alias("other")
        )
    )

    edges_with_roots = skew_join(
        edges, connected_components(edges, "node", "other"), ["node"], "left"
    )
    site_members = edges_with_roots.select(
        "facility_id", F.coalesce("root", "node").alias("site_id")
    )
    site_sizes = site_members.groupBy("site_id").agg(F.count("*").alias("site_size"))
    hospital_sites = hospital_reference.join(
        site_members, "facility_id", "left"
    ).select("facility_id", F.coalesce("site_id", "facility_id").alias("site_id"))
    return skew_join(
        hospital_sites, site_sizes, ["site_id"], "left", store=True
    ).fillna({"site_size": 1})


def id_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many hospitals match across the sources with and without leading zeros."""
    care_export = read_table(spark, data_dir, "care_export")
    return compute_id_match_rates(
        care_export, read_table(spark, data_dir, "score_export")
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with multiple raw formats and long IDs that would collide if truncated."""
    care_export = read_table(spark, data_dir, "care_export")
    return find_id_collisions(care_export, read_table(spark, data_dir, "score_export"))


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest facility IDs for export lines missing one, leaving ambiguous matches unresolved."""
    care_export = read_table(spark, data_dir, "care_export")
    return suggest_missing_ids(
        care_export, read_table(spark, data_dir, "hospital_reference")
    )


def link_facility_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the facility IDs that belong to the same site or system."""
    return group_hospitals_by_site(read_table(spark, data_dir, "hospital_reference"))
