"""Copy tables to and from a relational database over parallel JDBC connections."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.session import is_local
from skyledger.sources.files import Location
from skyledger.sources.scratch import new_scratch_path

URL_SETTING = "spark.skyledger.jdbc.url"
WRITE_ATTEMPTS = 3


class IncompleteCopyError(RuntimeError):
    """The target table's row count doesn't match the source."""


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL, connection limit, batch size and extra options such as the user.

    Timestamps without a time zone are ambiguous in the hour that repeats when daylight saving time
    ends. For such databases, set `instants_as_micros` to store epoch microseconds instead.
    """

    url: str = field(repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000
    instants_as_micros: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, df: DataFrame, spec: TableSpec, table: str) -> None:
        """Write a DataFrame to a new table, failing if the table already exists.

        Each task is one transaction, so a failed task rolls back, but a task lost just after
        committing is retried and duplicates its rows. The row count is therefore validated, and
        the table created by this call is overwritten on a mismatch.
        """
        columns = [self._outgoing(column) for column in spec.columns]
        repartitioned = df.select(columns).repartition(self.connections, spec.key)
        expected_count = df.count()
        for attempt in range(WRITE_ATTEMPTS):
            writer = repartitioned.write.format("jdbc").options(
                url=self.url, **self.options
            )
            writer.options(dbtable=table, batchsize=self.rows_per_trip).save(
                mode="overwrite" if attempt else "errorifexists"
            )
            (actual_count,) = self._ask(
                df.sparkSession, f"SELECT count(*) AS n FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise IncompleteCopyError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def read(self, spark: SparkSession, spec: TableSpec, table: str) -> DataFrame:
        """Read a table in its declared types, partitioned by key range across connections."""
        key = f'"{spec.key}"'
        min_key, max_key = self._ask(
            spark, f"SELECT min({key}) AS lo, max({key}) AS hi FROM {table}"
        )
        reader = self._reader(spark).options(
            dbtable=table, fetchsize=self.rows_per_trip
        )
        if min_key is not None:
            reader = reader.options(
                partitionColumn=spec.key,
                lowerBound=min_key,
                upperBound=max_key,
                numPartitions=self.connections,
            )
        return reader.load().select([self._incoming(column) for column in spec.columns])

    def _outgoing(self, column: ColumnSpec) -> Column:
        as_micros = self.instants_as_micros and column.type == "timestamp"
        return (
            F.unix_micros(column.name).alias(column.name)
            if as_micros
            else F.col(column.name)
        )

    def _incoming(self, column: ColumnSpec) -> Column:
        if self.instants_as_micros and column.type == "timestamp":
            return F.timestamp_micros(column.name).alias(column.name)
        return F.col(column.name).cast(column.spark_type)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self.options)

    def _ask(self, spark: SparkSession, query: str) -> Row:
        return self._reader(spark).option("query", query).load().first()


def session_database(spark: SparkSession) -> Database:
    """Return the session's configured database, falling back to a new embedded one in local mode.

    The embedded database is the Derby that ships with Spark. It starts no server, so only this
    process can access it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(url)
    folder = Location(spark, new_scratch_path(spark, "database"))
    if not (is_local(spark) and folder.uri.startswith("file:")):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    folder.make_folder()
    path = folder.uri.removeprefix("file:")
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent("derby.stream.error.file", f"{path}/derby.log")
    return Database(f"jdbc:derby:{path}/data;create=true", instants_as_micros=True)
