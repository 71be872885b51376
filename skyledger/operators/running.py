"""Running sums, minima, maxima and row numbers, computed in parallel within very large groups.

A regular window runs over each slice of a group. Its result is then combined with the contribution
of the other slices, which is computed from one aggregated row per slice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.slicing import SliceSpec


class WindowSpan(Enum):
    """The window frame within a group, relative to the current row."""

    THROUGH = "earlier rows and the row itself"
    BEFORE = "earlier rows"
    AFTER = "later rows"


@dataclass(frozen=True, eq=False)
class Measure:
    """An aggregate whose partial results can be merged with `combine`."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    span: WindowSpan


def total(value: Column, span: WindowSpan = WindowSpan.THROUGH) -> Measure:
    """Return a running sum of an integer column, which is 0 for an empty frame."""
    return Measure(F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), value, span)


def count_where(condition: Column, span: WindowSpan = WindowSpan.THROUGH) -> Measure:
    return total(F.when(condition, 1), span)


def running_max(value: Column, span: WindowSpan = WindowSpan.THROUGH) -> Measure:
    """Return a running maximum. For a struct led by the sort key, this is the latest value."""
    return Measure(F.max, F.greatest, value, span)


def running_min(value: Column, span: WindowSpan = WindowSpan.THROUGH) -> Measure:
    return Measure(F.min, F.least, value, span)


def add_running_aggregates(
    rows: DataFrame, slice_spec: SliceSpec, **measures: Measure
) -> DataFrame:
    """Add one column per measure. Rows in large groups are computed twice, all others once."""
    sliced = slice_spec.assign(rows)
    slice_window = Window.partitionBy(*slice_spec.keys, "_slice")
    # Without keys, `_slice` is the only partition key, and hashing so few values would cause skew.
    partitioned = (
        sliced
        if slice_spec.keys
        else sliced.repartitionById(len(slice_spec.cuts), "_slice")
    )
    windowed = partitioned.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                _build_window_frame(slice_window, slice_spec.order, measure.span)
            )
            for name, measure in measures.items()
        }
    )
    partials = dict.fromkeys(measures, F.lit(None))
    if slice_spec.splits_a_group:
        # At most one row per slice boundary, so MAX_SLICES bounds the broadcast size.
        other_slices = F.broadcast(
            _aggregate_other_slices(sliced, slice_spec, measures)
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col("_others")[key])
            for key in (*slice_spec.keys, "_slice")
        ]
        windowed = windowed.join(other_slices, join_condition, "left")
        partials = {name: F.col("_others")[name] for name in measures}
    combined = {
        name: measure.combine(F.col(name), partials[name])
        for name, measure in measures.items()
    }
    return windowed.withColumns(combined).drop("_slice", "_others")


def add_row_numbers(
    rows: DataFrame, slice_spec: SliceSpec, output_col: str
) -> DataFrame:
    """Add consecutive 64-bit row numbers, starting at 1 in each group."""
    return add_running_aggregates(rows, slice_spec, **{output_col: total(F.lit(1))})


def _aggregate_other_slices(
    sliced: DataFrame, slice_spec: SliceSpec, measures: dict[str, Measure]
) -> DataFrame:
    """For each slice of a large group, aggregate measures over preceding or following slices."""
    per_slice = (
        sliced.where(slice_spec.is_cut)
        .groupBy(*slice_spec.keys, "_slice")
        .agg(
            F.max(slice_spec.group_hash).alias("_group"),
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ),
        )
    )
    group_window = Window.partitionBy("_group", *slice_spec.keys)
    partials = []
    for name, measure in measures.items():
        span = (
            WindowSpan.AFTER if measure.span is WindowSpan.AFTER else WindowSpan.BEFORE
        )
        frame = _build_window_frame(group_window, (F.col("_slice"),), span)
        partials.append(measure.aggregate(F.col(name)).over(frame).alias(name))
    return per_slice.select(
        F.struct(*slice_spec.keys, "_slice", *partials).alias("_others")
    )


def _build_window_frame(
    window: WindowSpec, order: tuple[Column, ...], span: WindowSpan
) -> WindowSpec:
    # Growing frames take linear time and shrinking frames quadratic, so AFTER reverses the sort.
    sort_cols = [col.desc() for col in order] if span is WindowSpan.AFTER else order
    frame_end = Window.currentRow if span is WindowSpan.THROUGH else -1
    return window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, frame_end)
