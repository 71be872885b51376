"""Parse logged single-row inserts: a table name, a list of column names and a list of literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import ConversionResult, convert, default_value
from skyledger.functions.text import ascii_lower
from skyledger.schema.spec import ColumnSpec, TableSpec


def targets_any_table(specs: Iterable[TableSpec]) -> Column:
    """Return whether a logged statement targets one of the given tables."""
    return ascii_lower(F.col("table_name")).isin([spec.name for spec in specs])


def resolve_names(statements: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Add `target` (lowercase table name), `names` (lowercase column names) and `well_formed`.

    A statement is well-formed if it targets one of the tables, has as many values as names, and
    lists only distinct columns of that table, excluding the generated key.
    """
    lowercase_names = F.struct(
        ascii_lower(F.col("table_name")).alias("target"),
        F.transform("column_names", ascii_lower).alias("names"),
    )
    # Use a generator to block predicate pushdown: a filter pushed below a plain projection would
    # lowercase the names again for every reference to them.
    resolved = statements.select("*", F.inline(F.array(lowercase_names)))
    writable_columns = lookup_by_target(
        {spec.name: [c.name for c in spec.value_columns] for spec in specs}
    )
    # The intersection drops null, unknown and duplicate names.
    valid_count = F.array_size(F.array_intersect("names", writable_columns))
    well_formed = (valid_count == F.array_size("names")) & (
        valid_count == F.array_size("column_values")
    )
    return resolved.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))


def lookup_by_target(values_by_table: dict[str, object]) -> Column:
    """Return the value mapped to a resolved statement's target table, or null if unmapped."""
    cases = [
        F.when(F.col("target") == table, F.lit(value))
        for table, value in values_by_table.items()
    ]
    return F.coalesce(*cases)


def is_omitted(name: Column | str) -> Column:
    return ~F.array_contains("names", name)


def literal(name: Column | str) -> Column:
    """Return a resolved statement's raw text for a column; null if omitted or explicitly null."""
    return F.get("column_values", (F.array_position("names", name) - 1).cast("int"))


def default_if_omitted(column: ColumnSpec, value: Column) -> Column:
    """Use the column's default if the statement omits it. Explicit nulls are preserved."""
    if column.default is None:
        return value
    return F.when(
        is_omitted(column.name), default_value(column, F.col("sent_at"))
    ).otherwise(value)


def parse_insert_values(spec: TableSpec) -> dict[str, ConversionResult]:
    """Convert a resolved statement's values to their declared types and fill in defaults."""
    values = {}
    for column in spec.value_columns:
        value, error = convert(literal(column.name), "string", column)
        values[column.name] = ConversionResult(default_if_omitted(column, value), error)
    return values
