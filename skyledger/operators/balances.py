"""Compute running balances, rejecting any change that would take a balance out of range.

Rejections and per-step rounding make each result depend on the previous one. Window functions still
handle most cases: cumulative sums that stay in range, and short sequences under any rule. Only the
amounts of the remaining long sequences are sent to Python, where NumPy vectorizes each step across
all sequences in a batch. The few longest sequences are finished with a scalar loop.

Hot keys are split into slices, which are scanned in parallel from estimated starting balances. The
estimates are refined until each slice starts at the previous slice's ending balance. If this
doesn't converge within a few passes, later passes scan only slices whose starting balance is known.
The result is therefore exact, and the total work is linear.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.operators.merge import union_all
from skyledger.operators.slicing import SliceSpec
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize, materialize_and_check_any
from skyledger.sources.values import literal_rows

# Pickle this module by value so executors can run the scan without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splitting a key costs extra passes, so it is only worthwhile for large slices.
MIN_SLICE_ROWS = 25_000
SHORT_CHAIN = 16
# Budget for speculative scans, measured in full passes over all slices.
GUESSING_PASSES = 4
# Below this many sequences, a vectorized step is slower than the equivalent scalar steps.
MIN_CHAINS_IN_STEP = 64

Balance = int | None
IntegerLike = int | np.ndarray | Column
SliceId = tuple[int, int]

_NARROW = ["_key", "_slice", "_order", "_start", "_amount"]
# Null sentinel used during scans so that arrays keep an integer dtype.
_NULL = -(2**63)


@dataclass(frozen=True)
class BalanceRule:
    """A balance update function and its allowed results. A null input produces a null result.

    `step` must support integers, integer arrays and integer columns.
    """

    step: Callable
    low: int
    high: int
    allows_null: bool

    @property
    def is_sum(self) -> bool:
        return self.step is operator.add and not self.allows_null

    def allows(self, proposed: Column) -> Column:
        return F.coalesce(
            proposed.between(self.low, self.high), F.lit(self.allows_null)
        )

    def column_after(self, balance: Column, amount: Column) -> Column:
        proposed = self.step(balance, amount)
        return F.when(self.allows(proposed), proposed).otherwise(balance)

    def array_after(self, balances: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        proposed = self.step(balances, amounts)
        updated = np.where(
            (self.low <= proposed) & (proposed <= self.high), proposed, balances
        )
        has_null = np.minimum(balances, amounts) == _NULL
        return np.where(has_null, _NULL if self.allows_null else balances, updated)

    def number_after(self, balance: int, amount: int) -> int:
        if balance == _NULL or amount == _NULL:
            return _NULL if self.allows_null else balance
        proposed = self.step(balance, amount)
        return proposed if self.low <= proposed <= self.high else balance


@dataclass
class _SliceState:
    """A slice's running sum statistics (final, min and max) and its cached scan results."""

    opening: Balance
    total: int
    lowest: int
    highest: int
    ends: dict[Balance, Balance] = field(default_factory=dict)

    def end(self, start: Balance, rule: BalanceRule) -> tuple[Balance, bool]:
        """Return the ending balance for `start` and whether it is exact.

        Inexact results are linear estimates from the scans with the nearest starting balances.
        """
        if rule.is_sum and start is not None:
            if rule.low <= start + self.lowest and start + self.highest <= rule.high:
                return start + self.total, True
        if start is None or start in self.ends:
            return self.ends.get(start), True
        scans = [scan for scan in self.ends.items() if None not in scan]
        if not scans:
            return start, False
        (near_start, near_end), *other_scans = sorted(
            scans, key=lambda scan: abs(scan[0] - start)
        )
        if near_end == near_start:
            return start, False
        slope = 1 if rule.is_sum or not near_start else near_end / near_start
        if other_scans:
            far_start, far_end = other_scans[0]
            slope = (far_end - near_end) / (far_start - near_start)
        return (
            min(
                max(near_end + round(slope * (start - near_start)), rule.low), rule.high
            ),
            False,
        )


def less_percentage(cents: IntegerLike, basis_points: IntegerLike) -> IntegerLike:
    """Reduce `cents` by a percentage given in basis points, rounding half away from zero."""
    scaled = cents * (10_000 - basis_points)
    if isinstance(scaled, int):
        return (
            (scaled + 5_000) // 10_000 if scaled >= 0 else -((5_000 - scaled) // 10_000)
        )
    if isinstance(scaled, np.ndarray):
        return np.sign(scaled) * ((np.abs(scaled) + 5_000) // 10_000)
    away_from_zero = scaled + F.when(scaled >= 0, 5_000).otherwise(-5_000)
    return F.call_function("div", away_from_zero, F.lit(10_000))


def plan_balance_slices(changes: DataFrame, key: str, order: str) -> SliceSpec:
    """Plan the slices for `compute_running_balances`. `key` and `order` must be integer columns."""
    return SliceSpec.sample(changes, [key], [order], MIN_SLICE_ROWS)


def compute_running_balances(
    changes: DataFrame,
    slice_spec: SliceSpec,
    rule: BalanceRule,
    opening: Column,
    amount: Column,
    active: Column | bool = True,
) -> DataFrame:
    """Apply each key's changes in order, from an `opening` balance that must be constant per key.

    Adds `balance_before`, `proposed` (the balance if the change were applied), `accepted` and
    `balance_after`. Rows that aren't `active` or have a null key are kept but never accepted.
    """
    (key,), (order,) = slice_spec.keys, slice_spec.order
    is_active = F.coalesce(F.lit(active), F.lit(False)) & F.col(key).isNotNull()
    steps = slice_spec.assign(changes).withColumns(
        {
            "_key": F.col(key).cast("bigint"),
            "_order": order.cast("bigint"),
            "_start": opening.cast("bigint"),
            "_amount": F.when(is_active, amount.cast("bigint")),
            "_active": is_active,
        }
    )
    if slice_spec.splits_a_group:
        steps = materialize(steps)
        steps = _join_starting_balances(
            steps, _resolve_starting_balances(steps, rule), "left"
        )

    needs_scan = ~F.col("_is_settled")
    balances_df, any_needs_scan = materialize_and_check_any(
        _add_balances_by_fold(_repartition_by_slice(steps, slice_spec), rule),
        needs_scan,
    )
    if any_needs_scan:
        balances_df = balances_df.where(~needs_scan).unionByName(
            _add_balances_by_scan(balances_df.where(needs_scan), slice_spec, rule)
        )

    balance_before = F.col("balance_before")
    proposed = F.when(F.col("_active"), rule.step(balance_before, F.col("_amount")))
    is_accepted = F.col("_active") & rule.allows(F.col("proposed"))
    balance_after = F.when(is_accepted, F.col("proposed")).otherwise(balance_before)
    result_df = balances_df.withColumn("proposed", proposed)
    result_df = result_df.withColumns(
        {"accepted": is_accepted, "balance_after": balance_after}
    )
    return result_df.drop(*_NARROW, "_active", "_is_settled")


def _cumulative_window(frame_end: int, *tie_breakers: Column) -> WindowSpec:
    window = Window.partitionBy("_key", "_slice").orderBy("_order", *tie_breakers)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _repartition_by_slice(steps: DataFrame, slice_spec: SliceSpec) -> DataFrame:
    """Repartition by key and slice, with an explicit partition count if any key is split.

    A hot key's rows compress so well that Spark would otherwise coalesce its slices again.
    """
    if not slice_spec.splits_a_group:
        return steps.repartition("_key", "_slice")
    return steps.repartition(shuffle_partitions(steps.sparkSession), "_key", "_slice")


def _add_balances_by_fold(steps: DataFrame, rule: BalanceRule) -> DataFrame:
    """Add `balance_before` using window functions. It is only valid where `_is_settled` is true."""
    start = F.col("_start")
    amount = F.col("_amount")
    slice_window = _cumulative_window(Window.unboundedFollowing)
    with_sums = steps.withColumns(
        {
            "_chain": F.count_if("_active").over(slice_window),
            "_sum": start
            + F.zeroifnull(F.sum(amount).over(_cumulative_window(Window.currentRow))),
        }
    )
    is_short = F.col("_chain") <= SHORT_CHAIN
    is_plain_sum = F.lit(False)
    if rule.is_sum:
        is_plain_sum = F.every(amount.isNull() | rule.allows(F.col("_sum"))).over(
            slice_window
        )
    prior_amounts = F.collect_list(
        F.when(is_short & F.col("_active"), F.struct(amount))
    ).over(_cumulative_window(-1))
    with_history = with_sums.withColumns(
        {"_is_plain_sum": is_plain_sum, "_earlier": prior_amounts}
    )

    folded_balance = F.aggregate("_earlier._amount", start, rule.column_after)
    balance_before = F.when(
        F.col("_is_plain_sum"), F.col("_sum") - F.zeroifnull(amount)
    ).otherwise(folded_balance)
    results = {
        "balance_before": balance_before,
        "_is_settled": is_short | F.col("_is_plain_sum"),
    }
    return with_history.withColumns(results).drop(
        "_chain", "_sum", "_is_plain_sum", "_earlier"
    )


def _add_balances_by_scan(
    steps: DataFrame, slice_spec: SliceSpec, rule: BalanceRule
) -> DataFrame:
    """Set `balance_before` by scanning the active rows and forward-filling the results."""
    scanned = _walked(
        _repartition_by_slice(steps.where("_active").select(_NARROW), slice_spec), rule
    )
    scan_results = scanned.select(
        "_key", "_slice", "_order", F.struct("_after").alias("_result")
    )
    result = F.col("_result")
    latest_result = F.last(result, ignorenulls=True).over(
        _cumulative_window(Window.currentRow, result.isNotNull())
    )
    balance_before = F.coalesce(
        latest_result, F.struct(F.col("_start").alias("_after"))
    )["_after"]
    merged = _repartition_by_slice(
        union_all([steps, scan_results]), slice_spec
    ).withColumn("balance_before", balance_before)
    return merged.where(result.isNull()).drop("_result")


def _walked(steps: DataFrame, rule: BalanceRule) -> DataFrame:
    """Return the balance after each step as `_after`. A slice must not span partitions."""
    sorted_steps = steps.select(_NARROW).sortWithinPartitions(
        "_key", "_slice", "_order"
    )
    output_schema = "_key bigint, _slice int, _order bigint, _after bigint"
    return sorted_steps.mapInArrow(partial(_scan_batches, rule), output_schema)


def _scan_batches(
    rule: BalanceRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_slice_id = last_balance = None
    for batch in batches:
        slice_ids = np.column_stack([batch["_key"], batch["_slice"]])
        offsets = np.flatnonzero(
            np.append(True, (slice_ids[1:] != slice_ids[:-1]).any(axis=1))
        )
        starts = batch["_start"].fill_null(_NULL).to_numpy()[offsets]
        if slice_ids[0].tolist() == last_slice_id:
            starts[0] = last_balance
        balances_after = _scan_segments(
            rule, batch["_amount"].fill_null(_NULL).to_numpy(), offsets, starts
        )
        last_slice_id = slice_ids[-1].tolist()
        last_balance = balances_after[-1]
        after_column = pa.array(balances_after, mask=balances_after == _NULL)
        yield batch.select(_NARROW[:3]).append_column("_after", after_column)


def _scan_segments(
    rule: BalanceRule, amounts: np.ndarray, rows: np.ndarray, balances: np.ndarray
) -> np.ndarray:
    """Return the balance after each amount, for contiguous segments starting at offsets `rows`."""
    balances_after = np.empty_like(amounts)
    stops = np.append(rows[1:], len(amounts))
    while len(rows) >= MIN_CHAINS_IN_STEP:
        balances_after[rows] = balances = rule.array_after(balances, amounts[rows])
        has_next = rows + 1 < stops
        rows = rows[has_next] + 1
        stops = stops[has_next]
        balances = balances[has_next]
    for row, stop, balance in zip(rows, stops, balances.tolist()):
        tail_balances = accumulate(
            amounts[row:stop].tolist(), rule.number_after, initial=balance
        )
        balances_after[row:stop] = np.fromiter(tail_balances, np.int64)[1:]
    return balances_after


def _join_starting_balances(
    steps: DataFrame, starts: dict[SliceId, Balance], how: str
) -> DataFrame:
    """Set each slice's starting balance with a broadcast join of at most one row per slice."""
    starts_df = literal_rows(
        steps.sparkSession,
        [(*slice_id, start, True) for slice_id, start in starts.items()],
        "_key bigint, _slice int, _given bigint, _is_given boolean",
    )
    start = F.when(F.col("_is_given"), F.col("_given")).otherwise(F.col("_start"))
    joined = steps.join(F.broadcast(starts_df), ["_key", "_slice"], how)
    return joined.withColumn("_start", start).select(steps.columns)


def _resolve_starting_balances(
    steps: DataFrame, rule: BalanceRule
) -> dict[SliceId, Balance]:
    """Return the exact starting balance of every slice of the hot keys."""
    num_partitions = shuffle_partitions(steps.sparkSession)
    slice_col = F.col("_slice")
    sliced_df = steps.where((slice_col > 0) & F.col("_key").isNotNull()).select(
        *_NARROW, "_active"
    )
    running_sum = F.when(
        F.col("_amount").isNotNull(),
        F.sum("_amount").over(_cumulative_window(Window.currentRow)),
    )
    # Materialize partitioned by slice so that each pass reads only the slices it scans.
    hot_key_df = materialize(
        sliced_df.repartitionById(num_partitions, slice_col).withColumn(
            "_sum", running_sum
        )
    )
    sum_stats = map(F.zeroifnull, (F.sum("_amount"), F.min("_sum"), F.max("_sum")))
    summaries = (
        hot_key_df.groupBy("_key", "_slice")
        .agg(F.first("_start"), *sum_stats)
        .collect()
    )
    slices = {row[:2]: _SliceState(*row[2:]) for row in sorted(summaries)}

    scan_budget = GUESSING_PASSES * len(slices)
    while True:
        starts, pending = _estimate_starting_balances(slices, rule, guess=True)
        if len(pending) > scan_budget:
            starts, pending = _estimate_starting_balances(slices, rule, guess=False)
        if not pending:
            return starts
        scan_budget -= len(pending)
        pending_df = hot_key_df.where(
            F.col("_active")
            & slice_col.isin([slice_index for _, slice_index in pending])
        )
        scan_input = _join_starting_balances(
            pending_df, pending, "inner"
        ).repartitionById(num_partitions, slice_col)
        ends_df = (
            _walked(scan_input, rule)
            .groupBy("_key", "_slice")
            .agg(F.max_by("_after", "_order"))
        )
        ends = pending | {row[:2]: row[2] for row in ends_df.collect()}
        for slice_id, start in pending.items():
            slices[slice_id].ends[start] = ends[slice_id]


def _estimate_starting_balances(
    slices: dict[SliceId, _SliceState], rule: BalanceRule, guess: bool
) -> tuple[dict[SliceId, Balance], dict[SliceId, Balance]]:
    """Return the estimated starting balance of each slice, and the subset to scan next."""
    starts = {}
    pending = {}
    balances = {}
    inexact_keys = set()
    for (key, slice_index), state in slices.items():
        start = starts[key, slice_index] = balances.get(key, state.opening)
        balances[key], is_exact = state.end(start, rule)
        if not is_exact and (guess or key not in inexact_keys):
            pending[key, slice_index] = start
            inexact_keys.add(key)
    return starts, pending
