"""Forecast daily orders per airline for one month.

Small airlines have too few daily orders to show a pattern, so the trend and weekday seasonality
are fitted on all airlines together, and each airline is allocated its recent share of the total.
All history is used, with exponentially decaying weights. With little data, both trend and
seasonality shrink towards a flat daily mean.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

TREND_HALF_LIFE_DAYS = 365
SHARE_HALF_LIFE_DAYS = 90
# Prior strengths: the sample sizes at which the slope and a weekday factor are shrunk by half.
SLOPE_PRIOR_DAYS = 28
WEEKDAY_PRIOR_ORDERS = 30


def forecast_month(orders: DataFrame, flights: DataFrame, start: date) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` per airline and day, from `start` to month end.

    Trains only on days before `start`, and includes only airlines with an order before then.
    """
    day = F.col("order_day")
    daily_orders = materialize(
        orders.where(F.col("order_date").isNotNull())
        .join(flights, "flight_id")
        .groupBy("airline", F.to_date("order_date").alias("order_day"))
        .agg(F.count("*").alias("orders"))
    )
    offset = F.date_diff(day, F.lit(start))
    history = daily_orders.where(day < start)

    min_offset, max_offset = (
        bound or -1 for bound in history.agg(F.min(offset), F.max(offset)).first()
    )
    decay = F.pow(0.5, (max_offset - offset) / SHARE_HALF_LIFE_DAYS)
    weights = history.groupBy("airline").agg(
        F.sum(F.col("orders") * decay).alias("weight")
    )
    share = F.col("weight") / weights.agg(F.sum("weight")).scalar()
    forecast_days = F.sequence(F.lit(start), F.last_day(F.lit(start)))
    total_demand = _forecast_total_demand(
        history.select(offset.alias("offset"), "orders"), min_offset, offset
    )
    return (
        weights.withColumn("order_day", F.explode(forecast_days))
        .join(daily_orders, ["airline", "order_day"], "left")
        .select(
            "airline",
            day,
            F.zeroifnull("orders").alias("actual_orders"),
            (total_demand * share).alias("forecast_orders"),
        )
    )


def _forecast_total_demand(
    history: DataFrame, min_offset: int, offset: Column
) -> Column:
    """Forecast all airlines' orders `offset` days ahead: a linear trend times a weekday factor."""
    zero_fill = history.sparkSession.range(min_offset, 0).select("id", F.lit(0))
    totals = (
        history.union(zero_fill).groupBy("offset").agg(F.sum("orders").alias("orders"))
    )
    x = F.col("offset").cast("double")
    y = F.col("orders")
    weight = F.pow(0.5, -x / TREND_HALF_LIFE_DAYS)
    moments = [F.sum(weight * term) for term in (1, x, y, x * x, x * y)]
    by_weekday = np.zeros((7, len(moments)))
    for weekday, *sums in (
        totals.groupBy(F.pmod("offset", F.lit(7))).agg(*moments).collect()
    ):
        by_weekday[weekday] = sums

    sum_weights, sum_x, sum_y, sum_xx, sum_xy = by_weekday.sum(axis=0).tolist()
    denominator = sum_xx - sum_x**2 / sum_weights + SLOPE_PRIOR_DAYS**3 / 12
    slope = (sum_xy - sum_x * sum_y / sum_weights) / denominator
    intercept = (sum_y - slope * sum_x) / sum_weights
    trend_orders = np.maximum(by_weekday[:, :2] @ [intercept, slope], 0)
    factors = (by_weekday[:, 2] + WEEKDAY_PRIOR_ORDERS) / (
        trend_orders + WEEKDAY_PRIOR_ORDERS
    )
    trend = F.greatest(offset * slope + intercept, F.lit(0.0))
    return trend * F.get(F.lit(factors.tolist()), F.pmod(offset, F.lit(7)))
