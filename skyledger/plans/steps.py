"""Migration steps. Each can be applied to a draft or rolled back, and declares its new schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import default_value
from skyledger.functions.times import fixed_now
from skyledger.operators.constraints import find_check_violations
from skyledger.schema.spec import ColumnSpec, Definition, RangeCheck, TableSpec
from skyledger.sources.environment import Draft

Schema = Mapping[str, TableSpec | Definition]


class RowsInTheWay(RuntimeError):
    """Raised when existing rows violate a new constraint. `rows` holds the violating rows."""

    def __init__(self, rule: str, rows: DataFrame, count: int):
        super().__init__(f"{count} rows break {rule}")
        self.rows = rows
        self.count = count


class Step:
    """Base class for migration steps. The default implementation is a no-op."""

    @property
    def subject(self) -> str | None:
        """The name of the affected table or view, if any."""
        return None

    def apply(self, draft: Draft) -> None:
        """Apply the change. Must be idempotent."""

    def undo(self, draft: Draft) -> None:
        """Roll back the change."""

    def declare(self, schema: Schema) -> Schema:
        """Return the schema after the change."""
        return schema


@dataclass(frozen=True)
class CreateTable(Step):
    spec: TableSpec

    @property
    def subject(self) -> str:
        return self.spec.name

    def apply(self, draft: Draft) -> None:
        draft.create(self.spec)
        if draft.spec(self.spec.name) != self.spec:
            raise ValueError(f"{self.spec.name} exists with another declaration")

    def undo(self, draft: Draft) -> None:
        draft.drop(self.spec.name)

    def declare(self, schema: Schema) -> Schema:
        return {**schema, self.spec.name: self.spec}


@dataclass(frozen=True)
class AddColumn(Step):
    """Append a column. Without a default, no files are rewritten and existing rows get null."""

    table: str
    column: ColumnSpec

    @property
    def subject(self) -> str:
        return self.table

    def apply(self, draft: Draft) -> None:
        spec, column = draft.spec(self.table), self.column
        if column in spec.columns:
            return
        if column.name in spec.names:
            raise ValueError(
                f"{self.table}.{column.name} exists with another declaration"
            )
        df = draft.read(self.table)
        if column.default is not None:
            backfilled = df.withColumn(column.name, default_value(column, fixed_now()))
            draft.replace(spec.with_column(column), backfilled)
            return
        if column.required:
            _require_no_violations(df, f"{column.name} not null")
        draft.alter(spec.with_column(column))

    def undo(self, draft: Draft) -> None:
        df = draft.read(self.table)
        reverted_spec = draft.spec(self.table).without_columns(self.column.name)
        # Values left in the data files would reappear if the column were added again.
        if df.where(F.col(self.column.name).isNotNull()).isEmpty():
            draft.alter(reverted_spec)
        else:
            draft.replace(reverted_spec, df)

    def declare(self, schema: Schema) -> Schema:
        return {**schema, self.table: schema[self.table].with_column(self.column)}


@dataclass(frozen=True)
class AddCheck(Step):
    """Add a check constraint enforced on every write. Fails if any existing row violates it."""

    table: str
    check: RangeCheck

    @property
    def subject(self) -> str:
        return self.table

    def apply(self, draft: Draft) -> None:
        _require_no_violations(
            find_check_violations(draft.read(self.table), self.check), self.check.name
        )
        draft.alter(draft.spec(self.table).with_check(self.check))

    def undo(self, draft: Draft) -> None:
        draft.alter(draft.spec(self.table).without_check(self.check.name))

    def declare(self, schema: Schema) -> Schema:
        return {**schema, self.table: schema[self.table].with_check(self.check)}


@dataclass(frozen=True)
class CreateOrReplaceDefinition(Step):
    """Create or replace a view or table function. `replaces` is the previous definition, if any."""

    definition: Definition
    replaces: Definition | None = None

    @property
    def subject(self) -> str | None:
        return self.definition.name if self.definition.is_view else None

    def apply(self, draft: Draft) -> None:
        if missing := [
            table for table in self.definition.tables if not draft.has(table)
        ]:
            raise ValueError(f"{self.definition.name} needs {', '.join(missing)}")
        if self.replaces and self.replaces.is_view:
            old_dtypes = draft.evaluate(self.replaces).dtypes
            new_dtypes = draft.evaluate(self.definition).dtypes
            if new_dtypes[: len(old_dtypes)] != old_dtypes:
                raise ValueError(
                    f"{self.definition.name} may only gain columns, at its end"
                )
        draft.define(self.definition)

    def undo(self, draft: Draft) -> None:
        if self.replaces:
            draft.define(self.replaces)
        else:
            draft.drop(self.definition.name)

    def declare(self, schema: Schema) -> Schema:
        return {**schema, self.definition.name: self.definition}


def _require_no_violations(violations: DataFrame, rule: str) -> None:
    if count := violations.count():
        raise RowsInTheWay(rule, violations, count)
