"""Test slicing, running aggregates, identity columns and balances against sequential references."""

from __future__ import annotations

import operator
from collections import defaultdict
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators import balances
from skyledger.operators.balances import (
    BalanceRule,
    plan_balance_slices,
    less_percentage,
    compute_running_balances,
)
from skyledger.operators.identity import assign_identity
from skyledger.operators.running import (
    WindowSpan,
    running_max,
    running_min,
    add_running_aggregates,
    total,
)
from skyledger.operators.slicing import MIN_ROWS_CONFIG_KEY, SliceSpec
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

keyed_values = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.none() | st.integers(-9, 9)),
    min_size=60,
    max_size=150,
)

SEAT_BALANCE_RULE = BalanceRule(operator.add, 1, 2**31 - 1, allows_null=False)
ORDER_TOTAL_RULE = BalanceRule(
    less_percentage, -(10**10) + 1, 10**10 - 1, allows_null=True
)


def make_changes_df(spark, changes):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(changes)]
    return literal_rows(spark, rows[::-1], "seq bigint, key bigint, value bigint")


def compute_spark_balances(spark, changes, rule, opening):
    df = make_changes_df(spark, changes)
    slice_spec = plan_balance_slices(df, "key", "seq")
    balances_df = compute_running_balances(
        df, slice_spec, rule, F.lit(opening), F.col("value")
    )
    return collect_sorted_rows(
        balances_df.where("key IS NOT NULL").select("seq", "balance_before", "accepted")
    )


def compute_reference_balances(changes, rule, opening):
    balance_by_key = defaultdict(lambda: opening)
    results = []
    for seq, (key, amount) in enumerate(changes):
        if key is not None:
            new_balance = (
                None
                if None in (balance_by_key[key], amount)
                else rule.step(balance_by_key[key], amount)
            )
            accepted = (
                rule.allows_null
                if new_balance is None
                else rule.low <= new_balance <= rule.high
            )
            results.append((seq, balance_by_key[key], accepted))
            if accepted:
                balance_by_key[key] = new_balance
    return results


@hypothesis_settings
@given(keyed_values)
def test_running_aggregates_match_reference(spark, tiny_slices, changes):
    df = make_changes_df(spark, changes)
    value_col = F.col("value")
    result_df = add_running_aggregates(
        df,
        SliceSpec.sample(df, ["key"], ["seq"]),
        so_far=total(value_col),
        highest_before=running_max(value_col, WindowSpan.BEFORE),
        lowest_after=running_min(value_col, WindowSpan.AFTER),
    )

    def get_non_null_values(key, window_rows):
        return [v for k, v in window_rows if k == key and v is not None]

    assert collect_sorted_rows(result_df.drop("key", "value")) == [
        (
            seq,
            sum(get_non_null_values(key, changes[: seq + 1])),
            max(get_non_null_values(key, changes[:seq]), default=None),
            min(get_non_null_values(key, changes[seq + 1 :]), default=None),
        )
        for seq, (key, _) in enumerate(changes)
    ]


def test_hot_key_is_split_despite_ties_on_first_sort_column(spark):
    key_col = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    df = spark.range(300_000).select("id", key_col.alias("key"), F.lit(0).alias("day"))
    sliced_df = SliceSpec.sample(df, ["key"], ["day", "id"]).assign(df)
    (max_slice_size,) = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()
    )
    assert max_slice_size < 25_000
    assert sliced_df.where("key != 7 AND _slice != 0").isEmpty()


def test_slice_ids_are_consecutive_with_thousands_of_boundaries(spark, set_conf):
    set_conf(MIN_ROWS_CONFIG_KEY, 16)
    set_conf("spark.sql.shuffle.partitions", 2_000)
    df = spark.range(100_000).withColumn("key", F.col("id") % 2)
    slice_spec = SliceSpec.sample(df, ["key"], ["id"])
    slice_ids = [
        slice_id
        for _, key, slice_id in collect_sorted_rows(slice_spec.assign(df))
        if key
    ]
    assert len(slice_spec.cuts) > 6_000
    assert {
        next_id - prev_id for prev_id, next_id in zip(slice_ids, slice_ids[1:])
    } == {0, 1}


@pytest.mark.parametrize("partitions", [1, 7])
def test_identity_values_have_no_gaps_regardless_of_partitioning(
    spark, tiny_slices, partitions
):
    seqs = [-(2**63), *range(0, 900, 3), 2**63 - 1]
    df = literal_rows(spark, [(seq,) for seq in seqs], "seq bigint").repartition(
        partitions
    )
    numbered_df = assign_identity(
        df, "id", ["seq"], after=2**40, where=F.col("seq") % 2 == 0
    )
    expected_ids = iter(range(2**40 + 1, 2**41))
    assert collect_sorted_rows(numbered_df) == [
        (seq, None if seq % 2 else next(expected_ids)) for seq in seqs
    ]


@hypothesis_settings
@given(keyed_values, st.sampled_from([-4, 5, 2**31 - 1]))
def test_seat_balances_match_reference(spark, tiny_slices, changes, opening):
    expected = compute_reference_balances(changes, SEAT_BALANCE_RULE, opening)
    assert (
        compute_spark_balances(spark, changes, SEAT_BALANCE_RULE, opening) == expected
    )


@pytest.mark.parametrize(
    ("rule", "opening", "amounts"),
    [
        pytest.param(SEAT_BALANCE_RULE, 10**6, [-2, -1, 1], id="never refused"),
        pytest.param(
            SEAT_BALANCE_RULE,
            3_000,
            [-40, -2, -1, -1, 1, 2, None],
            id="sells out midway",
        ),
        pytest.param(SEAT_BALANCE_RULE, -50, [-1, 2], id="always refused"),
        pytest.param(
            ORDER_TOTAL_RULE, 10**9, [1000, 250, -750, 0], id="shrinks to cents"
        ),
        pytest.param(ORDER_TOTAL_RULE, None, [1000], id="null from the start"),
    ],
)
def test_hot_key_balances_converge_in_few_passes(
    spark, tiny_slices, monkeypatch, rule, opening, amounts
):
    changes = [(1, amount) for amount in Random(0).choices(amounts, k=20_000)]
    passes, original_scan = [], balances._walked
    monkeypatch.setattr(
        balances, "_walked", lambda *args: passes.append(1) or original_scan(*args)
    )
    assert compute_spark_balances(
        spark, changes, rule, opening
    ) == compute_reference_balances(changes, rule, opening)
    assert len(passes) <= 6


@pytest.mark.parametrize(
    ("rule", "opening", "amounts"),
    [
        pytest.param(
            SEAT_BALANCE_RULE, 9, [-5, -2, 1, 3] * 9 + [None, 2**31 - 5], id="seats"
        ),
        pytest.param(
            ORDER_TOTAL_RULE,
            -(10**9) - 5,
            [5000, 1000, -9999] * 30 + [None],
            id="totals",
        ),
    ],
)
def test_balances_match_reference_for_many_long_uneven_sequences(
    spark, set_conf, rule, opening, amounts
):
    set_conf("spark.sql.shuffle.partitions", 1)
    rng = Random(0)
    changes = [
        (int(rng.triangular(0, 600)), rng.choice(amounts)) for _ in range(24_000)
    ]
    assert compute_spark_balances(
        spark, changes, rule, opening
    ) == compute_reference_balances(changes, rule, opening)


@pytest.fixture
def rows_walked(monkeypatch):
    """Record the number of rows sent to Python workers in each pass."""
    row_counts, original_scan = [], balances._walked

    def count_and_scan(steps_df, rule):
        row_counts.append(steps_df.count())
        return original_scan(steps_df, rule)

    monkeypatch.setattr(balances, "_walked", count_and_scan)
    return row_counts


def test_simple_sums_short_sequences_and_inactive_rows_skip_python_workers(
    spark, tiny_slices, rows_walked
):
    bookings = [(n % 3 and n % 40, -1 if n % 7 else None) for n in range(3_000)]
    discounts = [(n % 200, [1000, -750, None][n % 3]) for n in range(1_000)] + [
        (None, 1)
    ] * 50
    for changes, rule in (bookings, SEAT_BALANCE_RULE), (discounts, ORDER_TOTAL_RULE):
        assert compute_spark_balances(
            spark, changes, rule, 1_005
        ) == compute_reference_balances(changes, rule, 1_005)
    assert not rows_walked


def test_rescanning_is_bounded_for_extreme_changes(spark, tiny_slices, rows_walked):
    rng = Random(0)
    changes = [(1, rng.randint(-(2 * 10**9), 2 * 10**9)) for _ in range(20_000)]
    assert compute_spark_balances(
        spark, changes, SEAT_BALANCE_RULE, 150
    ) == compute_reference_balances(changes, SEAT_BALANCE_RULE, 150)
    assert sum(rows_walked) <= (balances.GUESSING_PASSES + 2) * len(changes)


def test_rows_stay_colocated_by_key_when_aqe_replans_upstream_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bookings_df = spark.range(0, 4_000, 1, 8).withColumn("key", F.col("id") % 50)
    flights_df = spark.range(50).toDF("key").withColumn("seats", F.lit(11))
    slice_spec = plan_balance_slices(bookings_df, "key", "id")
    balances_df = compute_running_balances(
        bookings_df.join(flights_df, "key"),
        slice_spec,
        SEAT_BALANCE_RULE,
        F.col("seats"),
        F.lit(-1),
    )
    assert balances_df.where("accepted").count() == 50 * 10


@pytest.mark.parametrize(
    ("cents", "percentage", "expected"),
    [
        (1005, 1000, 905),
        (905, 1000, 815),
        (-1005, 1000, -905),
        (1, 5000, 1),
        (1, 5001, 0),
    ],
)
def test_percentages_round_half_away_from_zero(cents, percentage, expected):
    assert less_percentage(cents, percentage) == expected
