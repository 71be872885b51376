"""Pre-release checks for data changes, schema drift and constraint violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.conform import SAME, summarize_schema_drift
from skyledger.operators.constraints import (
    violates_check,
    find_primary_key_violations,
    find_orphans,
)
from skyledger.operators.merge import union_all
from skyledger.schema.spec import RangeCheck, TableSpec
from skyledger.schema.tables import DECLARED, SEATS_POSITIVE
from skyledger.sources.environment import Environment

# Shortened constraint names used in reports.
_LABELS = {SEATS_POSITIVE.name: "seats_positive"}


def dry_run(
    table: str,
    df: DataFrame,
    proposed_spec: TableSpec,
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the rows that violate each proposed check and foreign key, evaluated independently."""
    count_dfs = _count_check_violations(df, proposed_spec.checks)
    for column in proposed_spec.foreign_keys:
        # Pre-aggregate by foreign key so that hot keys don't skew the join.
        key_counts_df = df.groupBy(column.name).count()
        orphans_df = find_orphans(key_counts_df, column.name, parent_dfs[column.parent])
        count_dfs.append(
            _count_rule_violations(
                orphans_df, f"{column.name.removesuffix('_id')}_fk", F.col("count")
            )
        )
    return union_all(count_dfs).select(
        F.lit(table).alias("table_name"), "rule_name", "bad_rows"
    )


def dry_run_key(table: str, df: DataFrame, key: str) -> DataFrame:
    """Count primary key violations: rows with a null key, plus all but one row per non-null key."""
    violation_count = F.col("row_count") - F.col(key).isNotNull().cast("int")
    counts_df = _count_rule_violations(
        find_primary_key_violations(df, key), "primary_key", violation_count
    )
    return counts_df.select(F.lit(table).alias("table_name"), "rule_name", "bad_rows")


def write_check_report(
    target_env: Environment, table: str, candidate_df: DataFrame, reports: str, run: str
) -> DataFrame:
    """Write the pre-release report to `<reports>/<environment>/<run>` and return it.

    The report compares the candidate's keys and schema with the target table, and evaluates the
    declared check constraints against the target environment, which is not modified.
    """
    spec = target_env.spec(table)
    sections = {
        "changes": _count_key_changes(target_env.read(table), candidate_df, spec.key),
        "drift": _drifted_columns(candidate_df, spec),
    }
    specs_to_check = [
        declared for declared in DECLARED.values() if target_env.has(declared.name)
    ]
    if count_dfs := [
        df
        for s in specs_to_check
        for df in _count_check_violations(target_env.read(s.name), s.checks)
    ]:
        sections["dry_run"] = union_all(count_dfs).toDF("item", "row_count")
    report_df = union_all(
        section_df.select(F.lit(section).alias("section"), "item", "row_count")
        for section, section_df in sections.items()
    )
    path = f"{reports}/{target_env.name}/{run}"
    # The report has only one row per column or rule, so write a single file for easy review.
    report_df.repartition(1).sortWithinPartitions("section", "item").write.csv(
        path, header=True
    )
    return target_env.spark.read.csv(path, report_df.schema, header=True)


def _count_key_changes(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    tagged_keys_df = union_all(
        df.select(key, F.lit(is_after).alias("is_after"))
        for df, is_after in ((before_df, False), (after_df, True))
    )
    key_flags_df = (
        tagged_keys_df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.bool_and("is_after").alias("only_after"),
            F.bool_or("is_after").alias("in_after"),
        )
    )
    only_after = F.col("only_after")
    in_after = F.col("in_after")
    counts_df = key_flags_df.agg(
        F.count_if(only_after).alias("added"),
        F.count_if(~in_after).alias("removed"),
        F.count_if(in_after & ~only_after).alias("kept"),
    )
    return counts_df.unpivot([], counts_df.columns, "item", "row_count")


def _drifted_columns(candidate_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report the columns at risk of data loss: drifted columns and length-limited strings."""
    length_limited_columns = [
        column.name for column in spec.columns if column.max_length
    ]
    is_at_risk = (F.col("drift_kind") != SAME) | F.col("column_name").isin(
        length_limited_columns
    )
    return (
        summarize_schema_drift(candidate_df, spec)
        .where(is_at_risk)
        .select(
            F.col("column_name").alias("item"),
            F.coalesce("bad_rows", "unmatched_rows").alias("row_count"),
        )
    )


def _count_check_violations(
    df: DataFrame, checks: Sequence[RangeCheck]
) -> list[DataFrame]:
    return [
        _count_rule_violations(
            df.where(violates_check(check)),
            _LABELS.get(check.name, check.name),
            F.lit(1),
        )
        for check in checks
    ]


def _count_rule_violations(
    violations_df: DataFrame, rule_name: str, weight: Column
) -> DataFrame:
    violation_count = F.zeroifnull(F.sum(weight))
    return violations_df.agg(
        F.lit(rule_name).alias("rule_name"), violation_count.alias("bad_rows")
    )
