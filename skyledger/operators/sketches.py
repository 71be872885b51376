"""Single-pass, bounded-memory estimates. Each task builds a sketch; only sketches are merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import quote

# 2^14 HLL registers give a standard error of about 0.8%, negligible for a few thousand values.
DISTINCT_PRECISION = 14


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values of any type."""
    # Hash first, because the sketch supports only a few types and would skip empty strings.
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_PRECISION))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values whose relative frequency among a column's non-null values exceeds `support`.

    Returns `column_name`, `key_value` and `approx_rows`. There are no false negatives, no value
    below `support` / 2 is returned, and the count error is under `support` / 4 of the total.
    """
    threshold = 0.75 * support
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    num_counters = math.ceil(4 * 3.5 / support)
    values = (
        df.select(*columns).unpivot([], list(columns), "column_name", "value").dropna()
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(math.ceil(2 / support)),
        F.lit(num_counters),
    )
    return (
        values.groupBy("column_name")
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(
            "column_name", "total", F.inline("top").alias("key_value", "approx_rows")
        )
        .where(F.col("approx_rows") > threshold * F.col("total"))
        .drop("total")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact `row_count`, `null_count` and `max_length` plus `approx_distinct` per column."""
    column_stats = []
    for name, dtype in df.dtypes:
        value = F.col(quote(name))
        max_length = (
            F.max(F.length(value)) if dtype == "string" else F.lit(None).cast("int")
        )
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                max_length.alias("max_length"),
                approx_distinct(value).alias("approx_distinct"),
            )
        )
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))
