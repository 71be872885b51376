"""Read tables from a folder that holds either exports or an environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports


def open_tables(spark: SparkSession, folder: str) -> Environment | Exports:
    """Open the latest version of the environment in the folder, falling back to its exports."""
    env = Environment(spark, folder)
    return env if env.manifest.version else Exports(spark, folder)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return open_tables(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    return open_tables(spark, folder).read_all(*tables)
