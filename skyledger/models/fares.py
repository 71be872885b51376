"""Predict the expected fare of a flight."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.features import (
    normalize_airline,
    clamp,
    hours_between,
    add_hashed_features,
)
from skyledger.network.routes import CITY_PAIR, get_direct_distances
from skyledger.sources.scratch import materialize

# Centring on a typical flight reduces collinearity between the length and its square.
TYPICAL_KILOMETRES = 1_500
TYPICAL_HOURS = 2.5


def expected_fares(
    flights: DataFrame, routes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on priced flights departing before `cutoff` and add `predicted_price` to later ones.

    Airline, flight length and season have multiplicative effects, so the target is the log fare.
    Predictions are clamped to the range of the training fares, and are 0 without training data.
    """
    priced = flights.where(F.col("price") > 0).withColumn("label", F.log("price"))
    is_train = F.col("departure_time") < cutoff
    min_label, max_label = (
        priced.where(is_train).agg(F.min("label"), F.max("label")).first()
    )
    if min_label is None:
        return priced.select("flight_id", "price", F.lit(0.0).alias("predicted_price"))

    distances = materialize(get_direct_distances(routes))
    features_df = add_hashed_features(
        priced.join(distances, CITY_PAIR, "left"), _build_features()
    )
    estimator = LinearRegression(regParam=1e-3, maxIter=40, tol=1e-4)
    scored = estimator.fit(features_df.where(is_train)).transform(
        features_df.where(~is_train)
    )
    fare = F.exp(clamp(F.col("prediction"), min_label, max_label))
    return scored.select("flight_id", "price", fare.alias("predicted_price"))


def _build_features() -> dict[str, Column]:
    hours = hours_between("departure_time", "arrival_time")
    # Without a route, use the flight duration as a proxy for distance, provided it is positive.
    log_length = F.coalesce(
        F.log(F.col("distance") / TYPICAL_KILOMETRES),
        F.when(hours > 0, F.log(hours / TYPICAL_HOURS)),
    )
    season_angle = F.dayofyear("departure_time") * (2 * math.pi / 365.25)
    return {
        "airline": normalize_airline(),
        "has_route": F.col("distance").isNotNull(),
        "length": log_length,
        "length_squared": log_length * log_length,
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
    }
