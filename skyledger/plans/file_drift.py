"""Detect schema drift in a table's Parquet files, even when only one file is affected."""

from __future__ import annotations

from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import quote
from skyledger.operators.conform import EXTRA, MISSING, RETYPED, SAME, compare_schema
from skyledger.schema.spec import TableSpec
from skyledger.schema.tables import BASELINE
from skyledger.sources.environment import Snapshot

# Extra columns that repair jobs write alongside a table's declared columns.
HELPER_COLUMNS = ("reason", "old_id")

# Sentinel values by data type, chosen to be rare in real data.
SENTINEL_VALUES = {
    "string": "\U0010ffff",
    "date": "9999-12-30",
    "timestamp": "9999-12-30",
}
SENTINEL_NUMBER = "-9"


def find_file_drift(snapshot: Snapshot, table: str) -> list[str]:
    """Report columns that have the wrong type, are undeclared or are missing in any file.

    Files may omit columns added after the baseline and may contain undeclared all-null columns,
    because adding a nullable column or rolling it back does not rewrite any files.
    """
    spark = snapshot.spark
    spec = snapshot.spec(table)
    folders = snapshot.manifest.tables[table].folders
    if not folders:
        return []
    try:
        merged_df = spark.read.parquet(*folders, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return [f"{table} has files that disagree on a column's type"]
        if isinstance(error, AnalysisException) and "UNABLE_TO_INFER_SCHEMA" in str(
            error
        ):
            return []
        raise

    drift_kinds = compare_schema(merged_df, spec)
    baseline_columns = BASELINE[table].names if table in BASELINE else []
    skipped_columns = [
        name
        for name in spec.names
        if drift_kinds[name] != SAME or name not in baseline_columns
    ]
    missing_columns = _find_missing_columns(
        spark, folders, spec.without_columns(*skipped_columns)
    )
    drift_kinds |= dict.fromkeys(missing_columns, MISSING)
    extra_columns = [
        name
        for name, kind in drift_kinds.items()
        if kind == EXTRA and name not in HELPER_COLUMNS
    ]
    populated_extras = _columns_with_values(merged_df, extra_columns)
    return [
        f"{table}.{name} is {kind} in its files"
        for name, kind in drift_kinds.items()
        if kind == RETYPED
        or name in populated_extras
        or (kind == MISSING and name in baseline_columns)
    ]


def _columns_with_values(df: DataFrame, columns: list[str]) -> list[str]:
    return [
        name for name in columns if not df.where(f"{quote(name)} IS NOT NULL").isEmpty()
    ]


def _find_missing_columns(
    spark: SparkSession, folders: list[str], spec: TableSpec
) -> set[str]:
    """Return the columns missing from at least one file, without inspecting each on the driver.

    Spark reads a missing column as its default value. Filtering on sentinel defaults lets executors
    skip most valid files using Parquet statistics. Only matching files have their schemas checked.
    """
    if not spec.columns:
        return set()
    schema = StructType.fromDDL(spec.ddl)
    sentinel_filters = {}
    for field, column in zip(schema, spec.columns):
        sentinel = SENTINEL_VALUES.get(column.spark_type, SENTINEL_NUMBER)
        field.metadata = {
            "EXISTS_DEFAULT": f"CAST('{sentinel}' AS {column.spark_type})"
        }
        sentinel_filters[column.name] = F.col(column.name) == F.lit(sentinel).cast(
            column.spark_type
        )
    matched_df = (
        spark.read.schema(schema)
        .parquet(*folders)
        .where(reduce(or_, sentinel_filters.values()))
    )
    file_flags_df = matched_df.groupBy("_metadata.file_path").agg(
        *map(F.some, sentinel_filters.values())
    )

    missing_columns: set[str] = set()
    for path, *flags in file_flags_df.toLocalIterator():
        if (
            candidates := {name for name, flag in zip(spec.names, flags) if flag}
            - missing_columns
        ):
            missing_columns |= candidates - set(
                spark.read.parquet(unquote(path)).columns
            )
    return missing_columns
