"""Validate logged inserts without executing them.

Unlike a load, which stops at a statement's first violation, these checks report every violation.
They deduplicate redelivered statements last, so only the results are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import convert
from skyledger.operators.constraints import (
    violates_check,
    first_violated_rule,
    find_unique_violations,
)
from skyledger.schema.spec import RangeCheck, TableSpec
from skyledger.sources.values import literal_rows
from skyledger.writes.statements import (
    lookup_by_target,
    is_omitted,
    literal,
    default_if_omitted,
    resolve_names,
    targets_any_table,
)


def find_missing_values(log_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each required column that a statement omits or sets to null, with the `cause`."""
    required_by_table = {
        spec.name: [c.name for c in spec.value_columns if c.required] for spec in specs
    }
    required_columns = lookup_by_target(
        {table: names for table, names in required_by_table.items() if names}
    )
    column_name = F.col("column_name")
    return (
        _filter_well_formed(log_df, specs)
        .withColumn("column_name", F.explode(required_columns))
        .where(literal(column_name).isNull())
        .select(
            "seq",
            F.col("target").alias("table_name"),
            column_name,
            F.when(is_omitted(column_name), "omitted")
            .otherwise("explicit_null")
            .alias("cause"),
        )
        .distinct()
    )


def find_invalid_literals(log_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each literal that is too long, fails to parse or overflows, with the `problem`."""
    # One row per declared column, so the broadcast size is bounded by the schema.
    column_types_df = literal_rows(
        log_df.sparkSession,
        [
            (spec.name, column.name, column.type)
            for spec in specs
            for column in spec.value_columns
        ],
        "table_name string, column_name string, type string",
    )
    literals_df = _filter_well_formed(log_df, specs).select(
        "seq",
        F.col("target").alias("table_name"),
        F.inline(F.arrays_zip("names", "column_values")).alias(
            "column_name", "literal"
        ),
    )
    column_by_type = {
        column.type: column for spec in specs for column in spec.value_columns
    }
    error_exprs = (
        F.when(
            F.col("type") == data_type,
            convert(F.col("literal"), "string", column).problem,
        )
        for data_type, column in column_by_type.items()
    )
    return (
        literals_df.join(
            F.broadcast(column_types_df), ["table_name", "column_name"], "left"
        )
        # Use explode so predicate pushdown doesn't duplicate every conversion in the filter.
        .withColumn("problem", F.explode(F.array(F.coalesce(*error_exprs))))
        .where(F.col("problem").isNotNull())
        .select("seq", "table_name", "column_name", "problem")
        .distinct()
    )


def find_unique_conflicts(
    log_df: DataFrame, spec: TableSpec, stored_df: DataFrame
) -> DataFrame:
    """Return incoming values of a unique column that duplicate stored values or each other."""
    value = convert(literal(spec.unique), "string", spec.column(spec.unique)).value
    incoming_df = (
        _filter_well_formed(log_df, [spec])
        .select("seq", value.alias(spec.unique))
        .distinct()
    )
    return find_unique_violations(stored_df, incoming_df, spec.unique, "seq").select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.unique).alias("clashing_value"),
        "stored_rows",
        "incoming_rows",
        F.col("seq").alias("first_seq"),
    )


def find_out_of_range_values(
    log_df: DataFrame, spec: TableSpec, check: RangeCheck, *extra_columns: str
) -> DataFrame:
    """Find statements whose value for the checked column fails type conversion or the range check.

    Returns `seq`, the literals of `extra_columns`, and `problem`.
    """
    value, conversion_error = convert(
        literal(check.column), "string", spec.column(check.column)
    )
    violation = first_violated_rule(
        {"type": conversion_error.isNotNull(), check.name: violates_check(check, value)}
    )
    checked_df = _filter_well_formed(log_df, [spec]).select(
        "seq",
        *(literal(name).alias(name) for name in extra_columns),
        violation.alias("problem"),
    )
    return checked_df.where(F.col("problem").isNotNull()).distinct()


def preview_defaults(log_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the timestamp and status each statement would store, and the number of defaults used."""
    default_columns = {
        spec: [c for c in spec.value_columns if c.default] for spec in specs
    }
    default_columns = {
        spec: columns for spec, columns in default_columns.items() if columns
    }
    timestamps: dict[str, Column] = {}
    statuses: dict[str, Column] = {}
    for spec, columns in default_columns.items():
        for column in columns:
            raw_value = literal(column.name)
            if column.type == "timestamp":
                timestamps[spec.name] = default_if_omitted(
                    column, convert(raw_value, "string", column).value
                )
            elif column.spark_type == "string":
                statuses[spec.name] = default_if_omitted(column, raw_value)
    names = lookup_by_target(
        {
            spec.name: [c.name for c in columns]
            for spec, columns in default_columns.items()
        }
    )
    return (
        _filter_well_formed(log_df, list(default_columns))
        .select(
            "seq",
            F.col("target").alias("table_name"),
            lookup_by_target(timestamps).alias("row_time"),
            lookup_by_target(statuses).alias("row_status"),
            F.array_size(F.array_except(names, "names")).alias("defaults_used"),
        )
        .distinct()
    )


def _filter_well_formed(log_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    return resolve_names(log_df.where(targets_any_table(specs)), specs).where(
        "well_formed"
    )
