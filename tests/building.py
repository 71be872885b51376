"""Build small exports and environments from rows defined in the tests. All data is synthetic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import DECLARED, EXPORTED
from skyledger.sources.environment import Environment

Row = dict[str, object]

START = datetime(2024, 2, 1, tzinfo=timezone.utc)

DRIFTED_ORDERS = TableSpec(
    "drifted_orders",
    "sales",
    (
        *(
            ColumnSpec(n, "bigint")
            for n in ("row_no", "order_id", "customer_id", "flight_id")
        ),
        ColumnSpec("order_date", "string"),
        ColumnSpec("status", "string"),
        ColumnSpec("total_amount", "decimal(14,4)"),
        ColumnSpec("booking_channel", "string"),
    ),
)
SPECS = EXPORTED | {DRIFTED_ORDERS.name: DRIFTED_ORDERS}

# Maps each Spark type to its Arrow type and the default for required columns that a test omits.
ARROW_TYPE_DEFAULTS = {
    "int": (pa.int32(), 10),
    "bigint": (pa.int64(), 1),
    "string": (pa.string(), "x"),
    "date": (pa.date32(), date(2024, 2, 1)),
    "timestamp": (pa.timestamp("us", "UTC"), START),
    "decimal(3,2)": (pa.decimal128(3, 2), Decimal(1)),
    "decimal(4,2)": (pa.decimal128(4, 2), Decimal(10)),
    "decimal(10,2)": (pa.decimal128(10, 2), Decimal(100)),
    "decimal(14,4)": (pa.decimal128(14, 4), Decimal(100)),
    "array<string>": (pa.list_(pa.string()), []),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-02-01 00:00 UTC."""
    return START + timedelta(**offset)


def call(seq: int, procedure: str, **arguments: object) -> Row:
    return {"seq": seq, "procedure_name": procedure, **arguments}


def make_insert_statement(seq: int, table: str, **literals: str | None) -> Row:
    names = list(literals)
    values = list(literals.values())
    return {
        "seq": seq,
        "table_name": table,
        "column_names": names,
        "column_values": values,
    }


def make_arrow_table(table: str, rows: list[Row]) -> pa.Table:
    columns = {}
    for column in SPECS[table].columns:
        arrow_type, default = ARROW_TYPE_DEFAULTS[column.spark_type]
        values = [
            row.get(column.name, default if column.required else None) for row in rows
        ]
        columns[column.name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark: SparkSession, table: str, rows: list[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_exports(folder: Path, **tables: list[Row]) -> str:
    """Write a folder of Parquet exports. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SPECS.keys() - {"loyalty_program"}:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def publish_tables(
    env: Environment, schema: Mapping[str, TableSpec] = DECLARED, **tables: list[Row]
) -> Environment:
    """Publish the given rows as tables of an environment."""
    with env.change("fill") as draft:
        for table, rows in tables.items():
            draft.replace(SPECS[table], make_df(env.spark, table, rows).coalesce(1))
            draft.alter(schema[table])
    return env


def write_stream_file(folder: Path, table: str, rows: list[Row]) -> str:
    """Add a Parquet file to a streaming source folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )
    return str(folder)
