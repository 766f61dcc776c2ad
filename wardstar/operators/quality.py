"""Declarative data quality rules, evaluated together with one scan per table and a single shuffle.

Each rule emits a keyed marker for every relevant row. For example, a uniqueness rule marks all rows
by their key columns, while a range rule marks only violations, with no key. Markers from all rules
are counted per key with map-side aggregation, and each rule derives its failure count from the totals.
"""

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.errors import QualityError
from wardstar.functions.logic import any_null, any_of
from wardstar.operators.relational import union_all
from wardstar.sources.tables import create_report_df, write_table

log = logging.getLogger(__name__)

# Sentinel failure count for a rule that references a column missing from its table.
MISSING_COLUMN = -1

REPORT_SCHEMA = "table_name string, check_name string, passed boolean, failure_count bigint, details string"


class RuleCounts(NamedTuple):
    """Counts over a rule's marked rows: total rows, distinct keys, duplicate keys and orphan rows."""

    rows: int = 0
    keys: int = 0
    repeated_keys: int = 0
    orphan_rows: int = 0


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on a table's columns. `counts` describes what its failure count measures."""

    columns: Sequence[str]

    kind: ClassVar[str]
    counts: ClassVar[str]
    keyed: ClassVar[bool] = False

    @property
    def name(self) -> str:
        """The rule's name in reports, such as `unique[facility_id,fiscal_year]`."""
        return f"{self.kind}[{','.join(self.columns)}]"

    @abstractmethod
    def marks(self) -> Column:
        """Return a predicate for the rows to count. A `keyed` rule groups them by its columns."""

    def failures(self, rule_counts: RuleCounts) -> int:
        """Return the number of failures, given the rule's aggregated counts."""
        return rule_counts.rows


class NotNull(Rule):
    """Require all of the columns to be non-null."""

    kind = "not_null"
    counts = "rows with a null"

    def marks(self) -> Column:
        return any_null(self.columns)


class UniqueRows(Rule):
    """Require rows to be unique on the columns, treating nulls as equal."""

    kind = "unique"
    counts = "surplus rows"
    keyed = True

    def marks(self) -> Column:
        return F.lit(True)

    def failures(self, rule_counts: RuleCounts) -> int:
        return rule_counts.rows - rule_counts.keys


class UniqueValues(Rule):
    """Require each combination of values to be unique. Rows with a null are left to `NotNull`."""

    kind = "unique"
    counts = "repeated values"
    keyed = True

    def marks(self) -> Column:
        return ~any_null(self.columns)

    def failures(self, rule_counts: RuleCounts) -> int:
        return rule_counts.repeated_keys


@dataclass(frozen=True, kw_only=True)
class RowCountMin(Rule):
    """Require the table to have at least `minimum` rows."""

    minimum: int
    columns: Sequence[str] = ()

    kind = "row_count_min"
    counts = "rows missing"

    @property
    def name(self) -> str:
        return f"{self.kind}[{self.minimum}]"

    def marks(self) -> Column:
        return F.lit(True)

    def failures(self, rule_counts: RuleCounts) -> int:
        return max(self.minimum - rule_counts.rows, 0)


@dataclass(frozen=True)
class Range(Rule):
    """Require values to be within the given inclusive bounds. Nulls pass."""

    minimum: float | None = None
    maximum: float | None = None

    kind = "range"
    counts = "values out of range"

    def marks(self) -> Column:
        values = map(F.col, self.columns)
        return any_of(
            (value < self.minimum) | (value > self.maximum) for value in values
        )


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Require values to be in the accepted list. Nulls pass."""

    values: Sequence[object]

    kind = "accepted_values"
    counts = "unaccepted values"
    keyed = True

    def marks(self) -> Column:
        return any_of(~F.col(name).isin(*self.values) for name in self.columns)

    def failures(self, rule_counts: RuleCounts) -> int:
        return rule_counts.keys


@dataclass(frozen=True)
class Expression(Rule):
    """Require a SQL condition to hold for the rows matching `where`. A null result passes."""

    condition: str
    where: str = "true"

    kind = "expression"
    counts = "rows that break the condition"

    def marks(self) -> Column:
        return F.expr(self.where) & ~F.expr(self.condition)


@dataclass(frozen=True)
class Relationship(Rule):
    """Require foreign key values to exist in the parent table. Nulls pass."""

    parent: str
    parent_columns: Sequence[str]

    kind = "relationships"
    counts = "rows without a parent"
    keyed = True

    def marks(self) -> Column:
        return ~any_null(self.columns)

    def failures(self, rule_counts: RuleCounts) -> int:
        return rule_counts.orphan_rows


@dataclass(frozen=True)
class CheckResult:
    """The result of evaluating one rule on one table."""

    table: str
    rule: Rule
    failure_count: int

    @property
    def passed(self) -> bool:
        """Whether the rule was evaluated and had no failures."""
        return self.failure_count == 0

    @property
    def details(self) -> str:
        """A human-readable description of the failure count."""
        if self.failure_count == MISSING_COLUMN:
            return "a column is missing"
        return f"{self.rule.counts}: {self.failure_count}"

    def report_line(self) -> tuple:
        """Return the result as a row matching `REPORT_SCHEMA`."""
        return self.table, self.rule.name, self.passed, self.failure_count, self.details

    def __str__(self) -> str:
        return f"{self.table}.{self.rule.name} - {self.details}"


def build_primary_key_rules(key: Sequence[str]) -> list[Rule]:
    """Return the not-null and uniqueness rules for a primary key."""
    return [NotNull(key), UniqueRows(key)]


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> list[CheckResult]:
    """Evaluate the rules for several tables in one job. `tables` must include any referenced parent tables."""
    checks = [
        (table, rule) for table, table_rules in rules.items() for rule in table_rules
    ]
    markers: dict[str, list[Column]] = defaultdict(list)
    runnable_ids = set()
    for check_id, (table, rule) in enumerate(checks):
        if not set(rule.columns) <= set(tables[table].columns):
            continue
        runnable_ids.add(check_id)
        key = rule.columns if rule.keyed else ()
        markers[table].append(
            F.when(rule.marks(), _build_rule_marker(check_id, key, is_parent=False))
        )
        if isinstance(rule, Relationship):
            markers[rule.parent].append(
                _build_rule_marker(check_id, rule.parent_columns, is_parent=True)
            )

    rule_counts = _count_rule_markers(tables, markers) if markers else {}
    results = []
    for check_id, (table, rule) in enumerate(checks):
        count = (
            rule.failures(rule_counts.get(check_id, RuleCounts()))
            if check_id in runnable_ids
            else MISSING_COLUMN
        )
        results.append(CheckResult(table, rule, count))
        log.log(logging.WARNING if count else logging.INFO, "%s", results[-1])
    return results


def _build_rule_marker(check_id: int, key: Sequence[str], is_parent: bool) -> Column:
    key_sql = ", ".join(f"string(`{name}`)" for name in key) or "string(null)"
    return F.expr(
        f"struct({check_id} AS number, array({key_sql}) AS key, {is_parent} AS is_parent)"
    )


def _count_rule_markers(
    tables: Mapping[str, DataFrame], markers: Mapping[str, list[Column]]
) -> dict[int, RuleCounts]:
    all_markers = union_all(
        tables[table].select(F.inline(F.array(*table_markers)))
        for table, table_markers in markers.items()
    ).filter(F.isnotnull("number"))
    counts_per_key = all_markers.groupBy("number", "key").agg(
        F.count_if(~F.col("is_parent")).alias("rows"),
        F.bool_or("is_parent").alias("has_parent"),
    )
    row_count = F.col("rows")
    counts_per_rule = counts_per_key.groupBy("number").agg(
        F.sum(row_count),
        F.count_if(row_count > 0),
        F.count_if(row_count > 1),
        F.sum(F.when(F.col("has_parent"), 0).otherwise(row_count)),
    )
    return {
        check_id: RuleCounts(*counts) for check_id, *counts in counts_per_rule.collect()
    }


def check_table(
    df: DataFrame, table_name: str, rules: Sequence[Rule]
) -> list[CheckResult]:
    """Evaluate all rules for one table, even if some of them fail."""
    return check_tables({table_name: df}, {table_name: rules})


def raise_on_failure(results: Iterable[CheckResult]) -> None:
    """Raise a `QualityError` listing all failed checks, if any."""
    failures = [result for result in results if not result.passed]
    if failures:
        raise QualityError(failures)


def validate_and_write(
    df: DataFrame, output_dir: str, table_name: str, rules: Sequence[Rule]
) -> DataFrame:
    """Overwrite a table only if `df` passes `rules`. `df` is read twice, so persist it if it is expensive."""
    raise_on_failure(check_table(df, table_name, rules))
    return write_table(df, output_dir, table_name)


def build_check_report(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    """Return the results as a DataFrame with one row per check."""
    return create_report_df(spark, map(CheckResult.report_line, results), REPORT_SCHEMA)
