"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows cast to a schema.

    As with SQL VALUES, dates and numbers can be given as strings. The result is a local relation
    of known size, so it needs no Python workers.
    """
    fields = StructType.fromDDL(ddl).fields
    columns = {
        field.name: [row[index] for row in rows] for index, field in enumerate(fields)
    }
    raw_df = spark.createDataFrame(pa.table(columns))
    return raw_df.select([F.col(field.name).cast(field.dataType) for field in fields])
