"""Consecutive, deterministic surrogate keys, generated in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.running import count_where, add_running_aggregates
from skyledger.operators.slicing import SliceSpec


def assign_identity(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    after: int = 0,
    where: Column | bool = True,
) -> DataFrame:
    """Assign IDs from `after` + 1, in `order`, to rows matching `where`; other rows get null.

    The IDs have no gaps and don't depend on partitioning, so task retries and recomputation
    produce the same values.
    """
    needs_id = F.lit(where)
    numbered = add_running_aggregates(
        df, SliceSpec.sample(df, [], order), _position=count_where(needs_id)
    )
    return numbered.withColumn(
        output_col, F.when(needs_id, F.col("_position") + after)
    ).drop("_position")
