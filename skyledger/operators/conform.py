"""Conform a table to a declared schema and measure schema drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import ConversionResult, convert, default_value
from skyledger.functions.text import quote
from skyledger.functions.times import fixed_now
from skyledger.operators.merge import concat_matching_names
from skyledger.schema.spec import TableSpec

SAME = "same"
RETYPED = "retyped"
MISSING = "missing"
EXTRA = "extra"


def compare_schema(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    """Classify every actual or declared column as same, retyped, missing or extra."""
    # Timestamps written without a time zone are treated as UTC.
    actual_types = {
        name: dtype.replace("timestamp_ntz", "timestamp") for name, dtype in df.dtypes
    }
    drift_kinds = dict.fromkeys(spec.names, MISSING) | dict.fromkeys(
        actual_types, EXTRA
    )
    for column in spec.columns:
        if column.name in actual_types:
            drift_kinds[column.name] = (
                SAME if actual_types[column.name] == column.spark_type else RETYPED
            )
    return drift_kinds


def convert_columns(
    df: DataFrame, spec: TableSpec, now: Column
) -> dict[str, ConversionResult]:
    """Convert each declared column from the input column of that name, or its default if absent."""
    actual_types = dict(df.dtypes)
    return {
        column.name: (
            convert(F.col(quote(column.name)), actual_types[column.name], column)
            if column.name in actual_types
            else convert(default_value(column, now), column.spark_type, column)
        )
        for column in spec.columns
    }


def invalid_column_names(conversions: Mapping[str, ConversionResult]) -> Column:
    """Return the comma-separated names of columns that failed conversion, or null if none did."""
    return concat_matching_names(
        {name: result.problem.isNotNull() for name, result in conversions.items()}
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert, add, drop and reorder columns in one projection.

    Returns the `keep` columns, the declared columns, and `misfits`, which lists the columns set to
    null because conversion failed.
    """
    conversions = convert_columns(df, spec, fixed_now())
    return df.select(
        *keep,
        *(result.value.alias(name) for name, result in conversions.items()),
        invalid_column_names(conversions).alias("misfits"),
    )


def find_rollback_losses(
    df: DataFrame, current_spec: TableSpec, target_spec: TableSpec
) -> DataFrame:
    """Return the rows that would lose data if a schema migration were applied and rolled back.

    The output has the `stored` and `restored` structs and `lost_columns`. Each row keeps its
    original values through both conversions, so the comparison needs no join.
    """
    migrated_df = conform_to_schema(
        df, target_spec, keep=[F.struct(*current_spec.names).alias("stored")]
    )
    restored_df = conform_to_schema(migrated_df, current_spec, keep=["stored"])
    lost_columns = concat_matching_names(
        {
            name: ~F.col(name).eqNullSafe(F.col("stored")[name])
            for name in current_spec.names
        }
    )
    return restored_df.select(
        "stored",
        F.struct(*current_spec.names).alias("restored"),
        lost_columns.alias("lost_columns"),
    ).where(F.col("lost_columns").isNotNull())


def summarize_schema_drift(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare a table with its declared schema in one pass.

    Returns one row per column with `drift_kind`, `bad_rows` (values that fail conversion or are
    null in a required column) and `unmatched_rows` (all rows for a missing column, or non-null rows
    for an extra one).
    """
    actual_types = dict(df.dtypes)
    column_summaries = []
    for name, drift_kind in compare_schema(df, spec).items():
        value = F.col(quote(name))
        invalid_count = unmatched_count = F.lit(None).cast("bigint")
        if drift_kind == MISSING:
            unmatched_count = F.count("*")
        elif drift_kind == EXTRA:
            unmatched_count = F.count(value)
        else:
            column = spec.column(name)
            is_invalid = convert(value, actual_types[name], column).problem.isNotNull()
            invalid_count = F.count_if(
                (is_invalid | value.isNull()) if column.required else is_invalid
            )
        column_summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(drift_kind).alias("drift_kind"),
                invalid_count.alias("bad_rows"),
                unmatched_count.alias("unmatched_rows"),
            )
        )
    return df.agg(F.array(*column_summaries).alias("lines")).select(F.inline("lines"))
