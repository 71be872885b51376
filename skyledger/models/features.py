"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower

NUM_HASHED_FEATURES = 2**14


def add_hashed_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Hash numeric and categorical (string) columns into a `features` vector. Nulls count as 0.

    Hashing needs no pass over the data, bounds the model size, and handles unseen categories.
    """
    input_cols = {f"_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        inputCols=list(input_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(input_cols)).drop(*input_cols)


def normalize_airline() -> Column:
    """Trim the airline name and lowercase its ASCII letters."""
    return ascii_lower(F.trim("airline"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Nulls become `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def signed_log(value: Column) -> Column:
    """Apply a signed log1p, which preserves order but limits the impact of mistyped outliers."""
    return F.signum(value) * F.log1p(F.abs(value.cast("double")))


def hours_between(start_col: str, end_col: str) -> Column:
    return (F.unix_seconds(end_col) - F.unix_seconds(start_col)) / 3600
