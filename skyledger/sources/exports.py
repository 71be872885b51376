"""Read a folder of exports, which holds one `<table>.parquet` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.conform import SAME, compare_schema
from skyledger.schema.spec import TableSpec
from skyledger.schema.tables import EXPORTED
from skyledger.session import configure, map_in_parallel
from skyledger.sources.files import Location


class SchemaMismatch(ValueError):
    """A declared column is missing from the files or has a different type."""


def validate_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raise `SchemaMismatch` if a declared column is missing or has a different type."""
    status = compare_schema(df, spec)
    if mismatches := [
        f"{name} is {status[name]}" for name in spec.names if status[name] != SAME
    ]:
        raise SchemaMismatch(
            f"{spec.name} differs from its declaration: {', '.join(mismatches)}"
        )


def read_with_schema(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet files with the declared schema, failing fast on missing or mistyped columns."""
    validate_schema(spark.read.parquet(path), spec)
    return spark.read.schema(spec.ddl).parquet(path)


def read_stream_with_schema(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream with the declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source requires a folder or a glob, so wrap the file name in a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)


class Exports:
    """Read access to the exported tables in a folder, by table name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        return read_with_schema(self.spark, self.path(table), EXPORTED[table])

    def read_all(self, *tables: str) -> list[DataFrame]:
        return map_in_parallel(self.spark, self.read, tables)

    def read_as_found(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files, without validation."""
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        return read_stream_with_schema(
            self.spark, self.path(table), EXPORTED[table], files_per_batch
        )
