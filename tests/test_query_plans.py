"""Test that physical plans use operators and optimizations that scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from skyledger.cli import get_query_registry
from skyledger.operators.conform import convert_columns
from skyledger.operators.merge import skew_safe_left_join, salted_left_join
from skyledger.reports import queries as reports
from skyledger.schema import views
from skyledger.schema.tables import CUSTOMER_ACCOUNT, CUSTOMER_FEEDBACK
from skyledger.sources.scratch import materialize
from skyledger.writes.screening import VisibleRows, validate_writes
from tests.comparing import collect_sorted_rows

READ_ONLY_QUERIES = [
    name
    for name, query in get_query_registry().items()
    if re.search(r"\.(reports|audits)\.", query.__module__)
]


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, sample, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's intermediate writes and result."""
    written_dfs, get_writer = [], DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )

    def explain(query):
        result_df = query(spark, sample)
        return "".join(map(plan_of, [*written_dfs, result_df]))

    return explain


@pytest.mark.parametrize(
    "name", [*READ_ONLY_QUERIES, "replay_write_logs", "onward_connections"]
)
def test_no_nested_loop_join_row_udf_or_single_partition_window(all_plans_of, name):
    plans = all_plans_of(get_query_registry()[name])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plans)


def test_table_function_predicates_are_pushed_down(spark, plan_of, all_plans_of):
    assert "LessThanOrEqual(departure_time" in all_plans_of(
        reports.get_upcoming_flights
    )
    assert "EqualTo(customer_id,7)" in all_plans_of(reports.get_customer_flight_history)
    sql_df = spark.sql("SELECT * FROM get_customer_flight_history(8)")
    assert "EqualTo(customer_id,8)" in plan_of(sql_df)


def test_views_prune_unused_columns(spark, sample, plan_of):
    plan = plan_of(reports.customer_feedback_summary(spark, sample))
    assert "email" not in plan and "comments" not in plan


def test_top_customers_applies_window_group_limit_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(reports.top_customers_per_airline(spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.fixture
def hot_orders(spark, set_conf):
    """Return orders where customer 7 has a third of the rows, with skew join thresholds lowered."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    id_col = F.col("id")
    return spark.range(0, 300_000, 1, 8).withColumns(
        {
            "order_id": id_col,
            "customer_id": F.when(id_col % 3 == 0, 7).otherwise(id_col % 9_000),
        }
        | dict.fromkeys(["order_date", "status", "total_amount"], F.lit(""))
    )


@pytest.mark.parametrize("upserts", [0, 2])
def test_customer_orders_view_uses_skew_join(spark, env, hot_orders, plan_of, upserts):
    null_columns = {
        column.name: F.lit(None) for column in CUSTOMER_ACCOUNT.value_columns
    }
    customers_df = spark.range(9_000).toDF("customer_id").withColumns(null_columns)
    with env.change("store") as draft:
        draft.append(CUSTOMER_ACCOUNT, customers_df)
        for _ in range(upserts):
            draft.upsert(CUSTOMER_ACCOUNT, customers_df)
    stored_df = env.read(CUSTOMER_ACCOUNT.name)
    view_df = spark.sql(
        views.CUSTOMER_ORDERS.query, flight_order=hot_orders, customer_account=stored_df
    )
    assert view_df.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(view_df)


def test_skew_safe_left_join_splits_skewed_right_side(spark, hot_orders, plan_of):
    customers_df = spark.range(-5, 9_000).toDF("customer_id")
    joined_df = skew_safe_left_join(customers_df, hot_orders, "customer_id")
    assert joined_df.toArrow().num_rows == 300_000 + 3_000 + 5
    assert "skew=true" in plan_of(joined_df)


def test_salted_left_join_distributes_hot_key_across_partitions(
    spark, hot_orders, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes_df = spark.range(9_000).toDF("customer_id").withColumn("size", F.lit(1))
    joined_df = salted_left_join(hot_orders, sizes_df, "customer_id", "order_id")
    partition_sizes = dict(
        collect_sorted_rows(joined_df.groupBy(F.spark_partition_id()).sum("size"))
    ).values()
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 60_000


def test_small_batch_prefilters_large_parent_with_broadcast_semi_join(
    spark, env, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    null_columns = {
        column.name: F.lit(None) for column in CUSTOMER_ACCOUNT.value_columns
    }
    with env.change("store") as draft:
        draft.append(
            CUSTOMER_ACCOUNT,
            spark.range(500_000).toDF("customer_id").withColumns(null_columns),
        )
    batch_df = materialize(
        spark.range(-1, 3, 1, 1).selectExpr("id AS seq", "id AS customer_id")
    )
    converted_columns = convert_columns(
        batch_df, CUSTOMER_FEEDBACK.without_columns("feedback_id"), F.now()
    )
    validated_df = validate_writes(
        batch_df, CUSTOMER_FEEDBACK, converted_columns, VisibleRows(env)
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n(.*Filter.*\n)?.*Scan", plan_of(validated_df)
    )
    assert validated_df.where("reason = 'foreign_key'").count() == 1
