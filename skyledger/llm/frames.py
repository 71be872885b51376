"""DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import MAX_BIGINT
from skyledger.session import configure, prefer_setting
from skyledger.sources.scratch import HEAP_CLEANUP, materialize_result

# Size limits for each chunk of texts processed in Python. An oversized text gets its own chunk.
CHUNK_ROWS = 2_048
CHUNK_BYTES = 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ChunkFunction = Callable[..., Sequence[pa.Array | np.ndarray]]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `func` and its nested array functions reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def add_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `doc` struct and add two sort keys: `id` and a `content` hash.

    Both keys are non-null. They sort null ids last and distinguish texts with the same id.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return docs.select(
        F.coalesce(doc_id, F.lit(MAX_BIGINT)).alias("id"),
        F.xxhash64(doc_id, "text").alias("content"),
        F.struct("*").alias("doc"),
    )


def run_staged_job(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that writes intermediate tables, retaining only the final result.

    Each step's shuffle files are deleted as soon as its output is written, so local disks only need
    room for the largest step. The session's memory is released in the same way.
    """
    configure(spark)
    previous_conf = {
        key: spark.conf.get(key, "false") for key in (_SHUFFLE_CLEANUP, HEAP_CLEANUP)
    }
    for key in previous_conf:
        spark.conf.set(key, "true")
    try:
        return materialize_result(spark, compute)
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def add_arrow_columns(
    df: DataFrame, make_chunk_fn: Callable[[], ChunkFunction], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns defined by `ddl`, computed from Arrow chunks of `inputs` (default: `text`).

    Each task calls `make_chunk_fn` once to get a function that maps a chunk to one array per output
    column. The first input must be a non-null string or list; its size determines chunk boundaries.
    """
    prefer_setting(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    schema = StructType.fromDDL(ddl)
    names = schema.fieldNames()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                columns = chunk_fn(*batch[chunk].flatten())
                yield pa.StructArray.from_arrays(
                    [pa.array(column) for column in columns], names
                )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF in a later filter.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    udf_args = F.struct(*(inputs or [F.make_valid_utf8(text_or_empty())]))
    computed_df = df.select(
        F.struct("*").alias("given"), udf(udf_args).alias("computed")
    )
    passthrough_cols = [
        F.col("given")[c].alias(c) for c in df.columns if c.lower() not in names
    ]
    return computed_df.select(*passthrough_cols, "computed.*")


def iter_chunk_slices(values: pa.Array, max_rows: int = CHUNK_ROWS) -> Iterator[slice]:
    """Yield consecutive slices of a string or list array that respect the chunk size limits."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        limit = CHUNK_BYTES + (end_offsets[start - 1] if start else 0)
        stop_by_size = int(np.searchsorted(end_offsets, limit, side="right"))
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
