"""Predict the probability that a booking is cancelled."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.bookings import is_cancelled
from skyledger.models.features import (
    normalize_airline,
    hours_between,
    signed_log,
    add_hashed_features,
)
from skyledger.sources.scratch import materialize


def score_cancellations(
    orders: DataFrame, flights: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on orders dated before `cutoff` and predict `cancel_probability` from `cutoff` on.

    Fits a logistic regression on airline, booking lead time in days and party size. Orders are
    pre-aggregated by these features, so training iterates over a small weighted table regardless
    of the number of orders.
    """
    days_ahead = F.floor(hours_between("order_date", "departure_time") / 24)
    enriched = orders.join(flights, "flight_id").withColumns(
        {
            "carrier": normalize_airline(),
            "days_ahead": days_ahead,
            "party_size": F.coalesce("ticket_quantity", F.lit(1)),
            "cancelled": is_cancelled(),
        }
    )
    log_days_ahead = signed_log(F.col("days_ahead"))
    features = {
        "carrier": F.col("carrier"),
        "log_days_ahead": log_days_ahead,
        "log_days_ahead_squared": log_days_ahead * log_days_ahead,
        "log_party_size": signed_log(F.col("party_size")),
    }
    is_train = F.col("order_date") < cutoff
    label = F.col("cancelled").cast("double").alias("label")
    train_df = materialize(
        enriched.where(is_train)
        .groupBy("carrier", "days_ahead", "party_size", label)
        .count()
    )
    scored = enriched.where(~is_train)

    (cancel_rate,) = train_df.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()
    if cancel_rate in (None, 0, 1):
        # Training needs both classes, so fall back to a constant probability.
        probability = F.lit(0.5 if cancel_rate is None else cancel_rate)
    else:
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = estimator.fit(add_hashed_features(train_df, features))
        scored = model.transform(add_hashed_features(scored, features))
        probability = vector_to_array("probability")[1]
    return scored.select(
        "order_id", "cancelled", probability.alias("cancel_probability")
    )
