"""Predict ratings from review text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower
from skyledger.models.features import clamp
from skyledger.schema.tables import RATING_RANGE
from skyledger.sources.scratch import materialize

NUM_HASHED_TERMS = 2**16
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def ratings_from_text(feedback: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rated reviews before `cutoff` and return a `predicted_rating` for later reviews.

    Uses ridge regression on normalized unigram and bigram frequencies. Bigrams distinguish
    "not good" from "good".
    """
    low, high = RATING_RANGE.low, RATING_RANGE.high
    reviews = feedback.where(F.trim("comments") != "")
    is_before_cutoff = F.col("feedback_date") < cutoff
    labeled_df = reviews.where(is_before_cutoff & F.col("rating").between(low, high))
    # Materialize because fitting reads the input several times and tokenization is expensive.
    train_df = materialize(
        _add_term_frequencies(labeled_df).select("features", "rating")
    )
    scoring_df = reviews.where(~is_before_cutoff)
    if train_df.isEmpty():
        prediction = F.lit((low + high) / 2)
    else:
        regressor = LinearRegression(
            labelCol="rating", regParam=0.1, maxIter=30, tol=1e-3
        )
        scoring_df = regressor.fit(train_df).transform(
            _add_term_frequencies(scoring_df)
        )
        prediction = clamp(F.col("prediction"), low, high)
    return scoring_df.select(
        "feedback_id", "rating", prediction.alias("predicted_rating")
    )


def _add_term_frequencies(reviews: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        ascii_lower(F.col("comments")), F.lit(WORD_PATTERN), 0
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        reviews.withColumn("words", tokens)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASHED_TERMS
    )
    term_counts = hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(
        term_counts
    )
