"""Dataclasses describing tables, constraints, views and table functions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter
from string import Formatter
from typing import Any

# Default value for timestamp columns that are set to the write time.
NOW = "CURRENT_TIMESTAMP"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition.

    `type` is a SQL type, `default` is a literal, and `parent` is the table a foreign key references.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    parent: str | None = None

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"varchar\((\d+)\)", self.type)
        return int(varchar_match[1]) if varchar_match else None

    @property
    def spark_type(self) -> str:
        """The Spark storage type. Length limits are enforced on write, not by Parquet."""
        return self.type if self.max_length is None else "string"


@dataclass(frozen=True)
class RangeCheck:
    """A check constraint that a column is between `low` and `high`, inclusive. Nulls pass."""

    name: str
    column: str
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first `key_size` columns form the primary key."""

    name: str
    namespace: str
    columns: tuple[ColumnSpec, ...]
    checks: tuple[RangeCheck, ...] = ()
    unique: str | None = None
    key_size: int = 1
    partitioned_by: str | None = None

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> TableSpec:
        """Deserialize a spec from the output of `dataclasses.asdict`."""
        columns = tuple(ColumnSpec(**column) for column in fields["columns"])
        checks = tuple(RangeCheck(**check) for check in fields["checks"])
        return cls(**{**fields, "columns": columns, "checks": checks})

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> str:
        """The identity column name. Requires a single-column primary key."""
        (key,) = self.keys
        return key

    @property
    def keys(self) -> list[str]:
        return self.names[: self.key_size]

    @property
    def value_columns(self) -> tuple[ColumnSpec, ...]:
        return self.columns[self.key_size :]

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def has_row_rules(self) -> bool:
        """Whether there are check or foreign key constraints, which exported rows may violate."""
        return bool(self.checks or self.foreign_keys)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column.name}` {column.spark_type}" for column in self.columns
        )

    def column(self, name: str) -> ColumnSpec:
        for column in self.columns:
            if column.name == name:
                return column
        raise KeyError(f"{self.name} has no column {name}")

    def with_column(self, column: ColumnSpec) -> TableSpec:
        """Return a copy with `column` appended, or replaced at the same position if it exists."""
        columns_by_name = {**dict(zip(self.names, self.columns)), column.name: column}
        return replace(self, columns=tuple(columns_by_name.values()))

    def without_columns(self, *names: str) -> TableSpec:
        """Return a copy without the given columns or their constraints."""
        return replace(
            self,
            columns=tuple(
                column for column in self.columns if column.name not in names
            ),
            checks=tuple(check for check in self.checks if check.column not in names),
            unique=None if self.unique in names else self.unique,
        )

    def with_check(self, check: RangeCheck) -> TableSpec:
        return replace(self, checks=(*self.without_check(check.name).checks, check))

    def without_check(self, name: str) -> TableSpec:
        return replace(
            self, checks=tuple(check for check in self.checks if check.name != name)
        )


@dataclass(frozen=True)
class Definition:
    """The definition of a view, or of a table function if `parameters` is set.

    `query` references tables as `{name}` placeholders. `key` is a unique, non-null result column.
    """

    name: str
    namespace: str
    key: str
    query: str
    parameters: str | None = None

    @property
    def is_view(self) -> bool:
        return self.parameters is None

    @property
    def tables(self) -> list[str]:
        return sorted({name for _, name, _, _ in Formatter().parse(self.query) if name})


def group_by_dependency_level(specs: Iterable[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels, so foreign keys only reference earlier levels."""
    specs_by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter(
        {
            name: [
                column.parent
                for column in spec.foreign_keys
                if column.parent in specs_by_name
            ]
            for name, spec in specs_by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while ready := sorter.get_ready():
        levels.append([specs_by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
