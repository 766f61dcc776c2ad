"""Declarative source configs: each source's tables, column types and data quality rules.

Each source is defined in one TOML file. See `configs/payment_scores.toml` for every kind of entry.
"""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from wardstar.errors import ConfigError
from wardstar.operators.quality import (
    AcceptedValues,
    Expression,
    NotNull,
    Range,
    RowCountMin,
    Rule,
    UniqueRows,
)

# Strings treated as null unless a source defines its own.
DEFAULT_NULL_TOKENS = ("", "N/A", "NA", "NULL")

COLUMN_TYPES = ("string", "int", "double", "date", "boolean")
INPUT_FORMATS = ("parquet", "csv")

_RULES_BY_KIND = {
    rule.kind: rule
    for rule in (UniqueRows, NotNull, RowCountMin, Range, AcceptedValues, Expression)
}


@dataclass(frozen=True)
class TableSpec:
    """Configuration for one source table.

    `input` is a path relative to the data directory. `headers` maps CSV headers to column names,
    and `column_map` does the same for Parquet columns. `columns` declares types; unlisted columns
    pass through unchanged.
    """

    name: str
    input: str
    format: str = "parquet"
    id_column: str | None = None
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS
    headers: Mapping[str, str] = field(default_factory=dict)
    column_map: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    rules: Sequence[Rule] = ()

    def __post_init__(self) -> None:
        if self.format not in INPUT_FORMATS:
            raise ConfigError(f"table {self.name}: unknown format {self.format!r}")
        for column, type_name in self.columns.items():
            if type_name not in COLUMN_TYPES:
                raise ConfigError(
                    f"table {self.name}: {column} has unknown type {type_name!r}"
                )


@dataclass(frozen=True)
class SourceSpec:
    """Configuration for a named source. All `scheduled` sources are loaded together, by ascending `order`."""

    name: str
    tables: Sequence[TableSpec]
    order: int = 0
    scheduled: bool = True


def parse_source(name: str, config: Mapping) -> SourceSpec:
    """Build a `SourceSpec` from a parsed config. Unknown keys or rule kinds raise `ConfigError`."""
    try:
        tables = [
            TableSpec(
                **{
                    **table,
                    "rules": [_parse_rule(**rule) for rule in table.get("rules", ())],
                }
            )
            for table in config["tables"]
        ]
        return SourceSpec(name, **{**config, "tables": tables})
    except (KeyError, TypeError) as error:
        raise ConfigError(
            f"source {name}: missing or unknown entry: {error}"
        ) from error


def _parse_rule(kind: str, **settings) -> Rule:
    if kind not in _RULES_BY_KIND:
        raise ConfigError(
            f"unknown kind of rule {kind!r}; known are {', '.join(_RULES_BY_KIND)}"
        )
    return _RULES_BY_KIND[kind](**settings)


def load_source(name: str, config_dir: str | None = None) -> SourceSpec:
    """Load one source config from `config_dir`, or from the bundled configs by default."""
    config_file = _resolve_config_dir(config_dir) / f"{name}.toml"
    if not config_file.is_file():
        raise ConfigError(f"no config for source {name!r}: {config_file}")
    try:
        return parse_source(
            name, tomllib.loads(config_file.read_text(encoding="utf-8"))
        )
    except tomllib.TOMLDecodeError as error:
        raise ConfigError(f"source {name}: {error}") from error


def load_scheduled_sources(config_dir: str | None = None) -> list[SourceSpec]:
    """Return all scheduled sources in load order."""
    directory = _resolve_config_dir(config_dir)
    if not directory.is_dir():
        raise ConfigError(f"no such config folder: {directory}")
    filenames = [
        file.name for file in directory.iterdir() if file.name.endswith(".toml")
    ]
    sources = [
        load_source(name.removesuffix(".toml"), config_dir) for name in filenames
    ]
    return sorted((s for s in sources if s.scheduled), key=lambda s: (s.order, s.name))


def _resolve_config_dir(config_dir: str | None) -> Traversable:
    return Path(config_dir) if config_dir else resources.files(__package__) / "configs"
