"""Anomaly scores for discount abuse: guessing codes, and stacking one code on an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.bookings import is_unexpired
from skyledger.operators.merge import union_all
from skyledger.reports.orders import discount_entries
from skyledger.sources.scratch import materialize
from skyledger.writes.procedures import APPLY_DISCOUNT, is_call_to_any

# About one customer in 30,000 reaches this score by chance.
SUSPICIOUS_SCORE = 4.0


def compute_abuse_scores(
    call_log: DataFrame, audit_log: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return one row of scores per customer with an applied or attempted discount.

    `guessing_score` measures how anomalous their rate of calls with unknown codes is, and
    `stacking_score` their rate of uses that repeat a code on one order. Both use all other
    customers as the baseline and read like z-scores, so high volume alone isn't suspicious.
    `abuse_score` is the higher one, and `suspected_of` names it if it reaches `SUSPICIOUS_SCORE`.
    """
    counts = materialize(_aggregate_customer_counts(call_log, audit_log, orders, codes))
    count_cols = ("attempts", "unknown_code_attempts", "uses", "repeat_uses")
    totals = counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    ).first()

    def score(hits_col: str, trials_col: str) -> Column:
        base_rate = (totals[hits_col] - F.col(hits_col) + 1) / (
            totals[trials_col] - F.col(trials_col) + 2
        )
        return _positive_deviance_residual(
            F.col(hits_col), F.col(trials_col), base_rate
        )

    guessing = F.col("guessing_score")
    stacking = F.col("stacking_score")
    max_score = F.greatest(guessing, stacking)
    abuse_type = F.when(guessing > stacking, "guessing").otherwise("stacking")
    scores = {
        "guessing_score": score("unknown_code_attempts", "attempts"),
        "stacking_score": score("repeat_uses", "uses"),
    }
    summary = {
        "abuse_score": max_score,
        "suspected_of": F.when(max_score >= SUSPICIOUS_SCORE, abuse_type),
    }
    return counts.withColumns(scores).withColumns(summary)


def _aggregate_customer_counts(
    call_log: DataFrame, audit_log: DataFrame, orders: DataFrame, codes: DataFrame
) -> DataFrame:
    """Count `attempts` (calls) and `uses` (audited discounts and valid-code calls) per customer."""
    calls = call_log.where(is_call_to_any(APPLY_DISCOUNT)).select(
        "seq", "order_id", "code", "called_at"
    )
    attempts = (
        calls.distinct()
        .join(codes, "code", "left")
        .select(
            "order_id",
            "code",
            F.col("discount_id").isNull().alias("is_unknown"),
            is_unexpired(F.col("expiry_date"), F.col("called_at")).alias("is_use"),
        )
    )
    audited_uses = discount_entries(audit_log).select(
        "order_id", "code", F.lit(True).alias("is_use")
    )
    order_code_counts = (
        union_all([attempts, audited_uses])
        .groupBy("order_id", "code")
        .agg(
            F.count("is_unknown").alias("attempts"),
            F.count_if("is_unknown").alias("unknown"),
            F.count_if("is_use").alias("uses"),
        )
    )
    return (
        order_code_counts.join(
            orders.where(F.col("customer_id").isNotNull()), "order_id"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("unknown").alias("unknown_code_attempts"),
            F.sum("uses").alias("uses"),
            F.sum(F.greatest(F.col("uses") - 1, F.lit(0))).alias("repeat_uses"),
            F.max("uses").alias("deepest_stack"),
        )
    )


def _positive_deviance_residual(
    hits: Column, trials: Column, base_rate: Column
) -> Column:
    """Return the square root of the binomial deviance if the hit rate exceeds `base_rate`, else 0.

    Unlike a plain z-score, it stays moderate for one hit in one trial.
    """

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    deviance = 2 * (
        term(hits, trials * base_rate) + term(trials - hits, trials * (1 - base_rate))
    )
    return F.when(hits > trials * base_rate, F.sqrt(F.abs(deviance))).otherwise(0.0)
