"""Queries that find integrity constraint violations, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schema.spec import RangeCheck


def violates_check(check: RangeCheck, value: Column | None = None) -> Column:
    """Return whether `value` (by default the check's column) is out of range. False for null."""
    value = F.col(check.column) if value is None else value
    is_out_of_range = F.lit(False)
    if check.low is not None:
        is_out_of_range |= value < check.low
    if check.high is not None:
        is_out_of_range |= value > check.high
    return value.isNotNull() & is_out_of_range


def find_check_violations(df: DataFrame, check: RangeCheck) -> DataFrame:
    """Return the rows that violate a check constraint, with its name as `rule_name`."""
    return df.where(violates_check(check)).withColumn("rule_name", F.lit(check.name))


def find_primary_key_violations(
    df: DataFrame, key: str, **extra_aggs: Column
) -> DataFrame:
    """Find null and duplicate values in a candidate primary key column.

    Returns the key, `problem`, `row_count` and any additional aggregates in `extra_aggs`.
    """
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("row_count"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    is_null = F.col(key).isNull()
    problem = F.when(is_null, "null_key").otherwise("repeated_key").alias("problem")
    violations = key_counts.where(is_null | (F.col("row_count") > 1))
    return violations.select(key, problem, "row_count", *extra_aggs)


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return the rows whose non-null foreign key isn't in the first column of `parent_df`."""
    parent_keys = parent_df.select(F.col(parent_df.columns[0]).alias(foreign_key))
    return child_df.where(F.col(foreign_key).isNotNull()).join(
        parent_keys, foreign_key, "left_anti"
    )


def add_parent_flag(
    child_df: DataFrame,
    foreign_key: Column,
    parent_df: DataFrame,
    flag_name: str,
    flag: Column | bool = True,
) -> DataFrame:
    """Left join a flag from `parent_df`, keyed on its first column. Unmatched rows get null."""
    flags = parent_df.select(
        F.col(parent_df.columns[0]).alias("_parent_key"), F.lit(flag).alias(flag_name)
    )
    return child_df.join(flags, foreign_key == F.col("_parent_key"), "left").drop(
        "_parent_key"
    )


def find_unique_violations(
    stored_df: DataFrame, incoming_df: DataFrame, column: str, order_col: str
) -> DataFrame:
    """Find incoming values that occur more than once across the stored and incoming rows.

    Returns the value, `stored_rows`, `incoming_rows` and the minimum `order_col` among its incoming
    rows. Nulls never count as duplicates.
    """
    combined_df = incoming_df.select(column, order_col).unionByName(
        stored_df.select(column), allowMissingColumns=True
    )
    value_counts = (
        combined_df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count_if(F.col(order_col).isNull()).alias("stored_rows"),
            F.count(order_col).alias("incoming_rows"),
            F.min(order_col).alias(order_col),
        )
    )
    incoming_rows = F.col("incoming_rows")
    return value_counts.where(
        (incoming_rows > 0) & (incoming_rows + F.col("stored_rows") > 1)
    )


def first_violated_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose violation condition is true, or null if none is."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def any_of(conditions: list[Column]) -> Column:
    """Combine conditions with a logical OR. False for an empty list."""
    combined = F.lit(False)
    for condition in conditions:
        combined |= condition
    return combined
