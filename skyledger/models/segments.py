"""Customer segmentation by booking recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.money import money_or_zero
from skyledger.sources.scratch import materialize

FEATURE_COLUMNS = ("order_count", "total_spent", "idle_days")


def segment(
    customers: DataFrame, orders: DataFrame, as_of: date, num_segments: int
) -> DataFrame:
    """Assign a `segment` to each customer with a dated order, using k-means on RFM features.

    Features are log-transformed and standardized first, so that an outlier such as an agency with
    millions of orders doesn't push all other customers into one cluster.
    """
    rfm_df = materialize(
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            money_or_zero(F.sum("total_amount")).alias("total_spent"),
            F.date_diff(F.lit(as_of), F.max("order_date")).alias("idle_days"),
        )
        .join(customers, "customer_id", "left_semi")
    )
    log_features = F.array(
        *(F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS)
    )
    if len(rfm_df.select(log_features).distinct().take(2)) < 2:
        return rfm_df.withColumn("segment", F.lit(0))

    features_df = rfm_df.withColumn("logged", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logged", outputCol="features", withMean=True)
    scaled_df = scaler.fit(features_df).transform(features_df)
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=20, tol=0.01, seed=0
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*rfm_df.columns, "segment")
