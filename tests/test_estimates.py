"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest

from skyledger.audits.queries import CHILD_SPECS, approx_column_profile, approx_hot_keys
from skyledger.reports.queries import approx_order_quantiles, approx_route_customers
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy, data_dir):
    return messy if request.param == "messy" else str(data_dir / request.param)


@pytest.fixture
def exact(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def test_customers_per_route(spark, folder, exact):
    expected = exact("""
        SELECT departure_city, arrival_city, count(*), count(DISTINCT customer_id)
        FROM flight_order JOIN flight USING (flight_id) WHERE customer_id IS NOT NULL GROUP BY ALL
    """)
    estimates = collect_sorted_rows(approx_route_customers(spark, folder))
    for (*key, estimate), (*expected_key, exact_count) in zip(
        estimates, sorted(expected), strict=True
    ):
        assert key == expected_key
        assert abs(estimate - exact_count) <= max(1, 0.05 * exact_count)


def test_quantiles_per_airline(spark, folder, exact):
    expected = exact("""
        SELECT airline, list(total_amount ORDER BY total_amount)
        FROM flight_order JOIN flight USING (flight_id) WHERE total_amount IS NOT NULL GROUP BY ALL
    """)
    estimates = collect_sorted_rows(approx_order_quantiles(spark, folder))
    for (airline, n, *quantiles), (expected_airline, totals) in zip(
        estimates, sorted(expected), strict=True
    ):
        assert (airline, n) == (expected_airline, len(totals))
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = (
                rank for rank, total in enumerate(totals, start=1) if total == value
            )
            assert any(abs(rank - q * n) <= 0.002 * n + 1 for rank in ranks)


def test_hot_keys(spark, folder, exact):
    hot_keys = collect_sorted_rows(approx_hot_keys(spark, folder))
    for table, column in [
        (s.name, c.name) for s in CHILD_SPECS for c in s.foreign_keys
    ]:
        counts = dict(
            exact(f"SELECT {column}, count({column}) FROM {table} GROUP BY ALL")
        )
        n = sum(counts.values())
        estimates = {
            value: count
            for *column_ref, value, count in hot_keys
            if column_ref == [table, column]
        }
        assert {
            value for value, count in counts.items() if count > 0.01 * n
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert counts[value] >= 0.005 * n
            assert abs(estimate - counts[value]) <= 0.005 * n


def test_column_profile(spark, folder, exact):
    profile = collect_sorted_rows(approx_column_profile(spark, folder))
    assert len(profile) == 22
    for table, column, *stats, estimate in profile:
        max_length_sql = (
            f"max(length({column}::VARCHAR)) FILTER (typeof({column}) = 'VARCHAR')"
        )
        ((*expected_stats, distinct_count),) = exact(f"""
            SELECT count(*), count(*) - count({column}), {max_length_sql}, count(DISTINCT {column})
            FROM {table}
        """)
        assert stats == expected_stats
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
