"""Test that models beat baselines on held-out data, avoid label leakage, and handle edge cases."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from skyledger.models import queries
from tests.building import START, timestamp_at, call, write_exports
from tests.comparing import connect_duckdb
from tests.messy import make_messy_tables

CUTOFF = timestamp_at(days=1)


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def scalar(folder, sql):
    with connect_duckdb(folder) as connection:
        return float(connection.sql(sql).fetchall()[0][0])


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions = queries.predict_cancellations(spark, folder).toPandas()
    num_positive = predictions.cancelled.sum()
    num_negative = (~predictions.cancelled).sum()
    mean_rank = predictions.cancel_probability.rank()[predictions.cancelled].mean()
    assert (mean_rank - (num_positive + 1) / 2) / num_negative >= 0.67
    assert (
        abs(predictions.cancel_probability.mean() - predictions.cancelled.mean())
        <= 0.04
    )


def test_fare_model_halves_mean_baseline_mae(spark, folder):
    predictions = queries.predict_fares(spark, folder).toPandas().astype(float)
    train_mean_sql = "SELECT avg(price) FROM flight WHERE price > 0 AND departure_time < '2024-02-01'"
    baseline_mae = (predictions.price - scalar(folder, train_mean_sql)).abs().mean()
    assert (
        predictions.price - predictions.predicted_price
    ).abs().mean() <= 0.5 * baseline_mae


def test_rating_model_beats_mean_baseline(spark, folder):
    predictions = (
        queries.predict_ratings(spark, folder).toPandas().query("1 <= rating <= 5")
    )
    train_mean_sql = """
        SELECT avg(rating) FROM customer_feedback
        WHERE rating BETWEEN 1 AND 5 AND feedback_date < '2023-11-01' AND trim(comments, ' ') <> ''
    """
    baseline_mae = (predictions.rating - scalar(folder, train_mean_sql)).abs().mean()
    assert (
        predictions.rating - predictions.predicted_rating
    ).abs().mean() <= 0.7 * baseline_mae


def test_forecast_beats_prior_year_daily_mean(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    forecast = queries.forecast_daily_orders(spark, folder).toPandas()
    with connect_duckdb(folder) as connection:
        daily_means = connection.sql("""
            SELECT airline, count(*) / 365 FROM flight_order JOIN flight USING (flight_id)
            WHERE year(order_date) = 2023 GROUP BY airline
        """).fetchall()
    forecast["miss"] = forecast.forecast_orders - forecast.actual_orders
    forecast["plain_miss"] = (
        forecast.airline.map(dict(daily_means)) - forecast.actual_orders
    )
    total_errors = (
        forecast.groupby("order_day")[["miss", "plain_miss"]].sum().abs().sum()
    )
    assert len(forecast) == 31 * len(daily_means)
    assert total_errors.miss <= 0.75 * total_errors.plain_miss
    assert forecast.miss.abs().sum() <= 0.9 * forecast.plain_miss.abs().sum()


def test_segments_have_low_within_cluster_variance(spark, folder):
    customers = queries.segment_customers(spark, folder).toPandas()
    features = customers[["order_count", "total_spent", "idle_days"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    standardized = (log_features - log_features.mean()) / log_features.std()
    residuals = standardized - standardized.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (standardized**2).sum().sum()


def with_perturbed_labels(tables):
    """Return a copy of the tables with labels overwritten for rows at or after the cutoff."""

    def override_labels(table, timestamp_col, **labels):
        rows = tables[table]
        return [
            row | labels if row[timestamp_col] and row[timestamp_col] >= CUTOFF else row
            for row in rows
        ]

    return tables | {
        "flight_order": override_labels(
            "flight_order", "order_date", status="Cancelled"
        ),
        "flight": override_labels("flight", "departure_time", price=Decimal(77)),
        "customer_feedback": override_labels(
            "customer_feedback", "feedback_date", rating=1
        ),
    }


@pytest.mark.parametrize(
    ("query", "low", "high"),
    [
        (queries.predict_cancellations, 0, 1),
        (queries.predict_fares, 0, 1e8),
        (queries.predict_ratings, 1, 5),
    ],
)
def test_predictions_stay_in_range_without_label_leakage(
    spark, messy, tmp_path, query, low, high
):
    perturbed_folder = write_exports(
        tmp_path, **with_perturbed_labels(make_messy_tables())
    )
    original, perturbed = (
        {row[0]: row[2] for row in query(spark, folder, CUTOFF).collect()}
        for folder in (messy, perturbed_folder)
    )
    assert original and all(low <= value <= high for value in original.values())
    assert original == pytest.approx(
        {key: perturbed[key] for key in original}, rel=1e-6
    )


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    folder = write_exports(
        tmp_path,
        customer_account=[{}],
        flight=[{}],
        flight_order=[{"customer_id": 1, "flight_id": 1, "order_date": START}],
        customer_feedback=[{"feedback_date": START, "comments": "?"}],
    )
    assert (
        queries.predict_cancellations(spark, folder).first().cancel_probability == 0.5
    )
    assert queries.predict_fares(spark, folder).first().predicted_price == 0
    assert queries.predict_ratings(spark, folder).first().predicted_rating == 3
    assert queries.segment_customers(spark, folder).first().segment == 0
    assert queries.forecast_daily_orders(spark, folder).isEmpty()


def test_forecast_approximates_daily_mean_for_short_history(spark, tmp_path):
    days = [-4, -4, 0, 0, 0]
    orders = [
        {"order_id": n, "flight_id": 1, "order_date": timestamp_at(days=day)}
        for n, day in enumerate(days)
    ]
    folder = write_exports(tmp_path, flight=[{}], flight_order=orders)
    forecast = sorted(queries.forecast_daily_orders(spark, folder, START).collect())
    assert [row.order_day for row in forecast] == [
        START.date() + timedelta(n) for n in range(29)
    ]
    assert [row.actual_orders for row in forecast] == [3] + [0] * 28
    assert [row.forecast_orders for row in forecast] == pytest.approx(
        [0.5] * 29, abs=0.07
    )


def test_forecast_uses_oldest_year_of_three_year_history(spark, tmp_path):
    def forecast_total(first_year_daily_orders):
        days = [*range(-730, 0)] * 2 + [*range(-1095, -730)] * first_year_daily_orders
        dates = enumerate(timestamp_at(days=day) for day in days)
        orders = [
            {"order_id": n, "flight_id": 1, "order_date": date} for n, date in dates
        ]
        folder = write_exports(
            tmp_path / str(first_year_daily_orders), flight=[{}], flight_order=orders
        )
        return (
            queries.forecast_daily_orders(spark, folder, START)
            .toPandas()
            .forecast_orders.sum()
        )

    assert forecast_total(2) == pytest.approx(2 * 29)
    assert forecast_total(1) > 2.1 * 29


def test_discount_abuse_flags_guessing_and_stacking_but_not_high_volume(
    spark, tmp_path
):
    code_guesser_id = 1
    discount_stacker_id = 2
    agency_id = 3
    orders = [
        {"order_id": n, "customer_id": agency_id if n > 300 else n}
        for n in range(1, 900)
    ]
    attempts = [(n, "TYPO" if n % 20 == 0 else "TEN") for n in range(4, 900)]
    attempts += [(code_guesser_id, f"GUESS{n}") for n in range(12)] + [
        (discount_stacker_id, "TEN")
    ] * 9
    attempts += [(None, "TEN"), (9999, "TEN")]
    folder = write_exports(
        tmp_path,
        flight_order=orders,
        discount_code=[{"code": "TEN", "expiry_date": START}],
        procedure_calls=[
            call(seq, "apply_discount", order_id=order_id, code=code)
            for seq, (order_id, code) in enumerate(attempts)
        ],
    )
    scores = queries.detect_discount_abuse(spark, folder).collect()
    suspects = {row.customer_id: row.suspected_of for row in scores if row.suspected_of}
    assert suspects == {code_guesser_id: "guessing", discount_stacker_id: "stacking"}
    assert len(scores) == 300
