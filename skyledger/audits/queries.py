"""Read-only integrity check and profiling queries over exports or an environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.audits import incoming
from skyledger.operators.constraints import (
    find_check_violations,
    find_primary_key_violations,
    find_orphans,
)
from skyledger.operators.merge import union_all
from skyledger.operators.sketches import find_frequent_values, profile_columns
from skyledger.schema.tables import (
    DECLARED,
    DISCOUNT_CODE,
    DISCOUNT_RANGE,
    RATING_RANGE,
    STORED_TABLES,
)
from skyledger.sources.exports import Exports
from skyledger.sources.tables import read_table, read_tables

STORED_SPECS = [DECLARED[table] for table in STORED_TABLES]
CHILD_SPECS = [spec for spec in STORED_SPECS if spec.foreign_keys]

HOT_KEY_SHARE = 0.01


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find required values that logged inserts omit or set to null."""
    return incoming.find_missing_values(
        read_table(spark, folder, "insert_statements"), STORED_SPECS
    )


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find logged literals that are unparseable, too long or too large for their column."""
    return incoming.find_invalid_literals(
        read_table(spark, folder, "insert_statements"), STORED_SPECS
    )


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged insert's timestamp and status, using defaults for omitted columns."""
    return incoming.preview_defaults(
        read_table(spark, folder, "insert_statements"), STORED_SPECS
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming emails and discount codes that duplicate stored values or each other."""
    exports = Exports(spark, folder)
    log_df = exports.read("insert_statements")
    return union_all(
        incoming.find_unique_conflicts(log_df, spec, exports.read(spec.name))
        for spec in STORED_SPECS
        if spec.unique
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate order ids that violate the primary key in the drifted orders."""
    return find_primary_key_violations(
        Exports(spark, folder).read_as_found("drifted_orders"),
        "order_id",
        first_row_no=F.min("row_no"),
        last_row_no=F.max("row_no"),
    )


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned references, with one result per stored row and foreign key."""
    parent_tables = {
        column.parent for spec in CHILD_SPECS for column in spec.foreign_keys
    }
    table_names = sorted(parent_tables | {spec.name for spec in CHILD_SPECS})
    tables = dict(zip(table_names, read_tables(spark, folder, *table_names)))
    return union_all(
        find_orphans(tables[spec.name], column.name, tables[column.parent]).select(
            F.lit(spec.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.col(spec.key).alias("row_id"),
            F.col(column.name).alias("missing_id"),
        )
        for spec in CHILD_SPECS
        for column in spec.foreign_keys
    )


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored reviews with a rating outside the range 1 to 5."""
    violations_df = find_check_violations(
        read_table(spark, folder, "customer_feedback"), RATING_RANGE
    )
    return violations_df.select("feedback_id", "customer_id", "rating", "rule_name")


def check_discount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored and incoming codes whose percentage fails conversion or is outside 0 to 100."""
    codes_df, log_df = read_tables(
        spark, folder, DISCOUNT_CODE.name, "insert_statements"
    )
    stored_df = find_check_violations(codes_df, DISCOUNT_RANGE).select(
        "discount_id", "code", "rule_name"
    )
    incoming_df = incoming.find_out_of_range_values(
        log_df, DISCOUNT_CODE, DISCOUNT_RANGE, "code"
    )
    return union_all(
        df.toDF("row_id", "code", "problem").select(F.lit(origin).alias("origin"), "*")
        for origin, df in (("stored", stored_df), ("incoming", incoming_df))
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: values that make up over 1% of a foreign key column and cause skew."""
    child_dfs = read_tables(spark, folder, *(spec.name for spec in CHILD_SPECS))
    return union_all(
        find_frequent_values(
            df, [column.name for column in spec.foreign_keys], HOT_KEY_SHARE
        ).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, df in zip(CHILD_SPECS, child_dfs)
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, string lengths and distinct counts per column of customers, flights and orders."""
    table_names = ("customer_account", "flight", "flight_order")
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(table_names, read_tables(spark, folder, *table_names))
    )
