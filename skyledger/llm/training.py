"""Shared classifier training utilities: bounded sampling, optimization and calibration."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import text_or_empty
from skyledger.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of rows and bytes of text in a training sample.

    Texts are never truncated, so any text larger than 1/16 of the byte limit is skipped.
    """

    rows: int
    text_bytes: int = 32 * 2**20


def sample_examples(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample roughly the same number of rows per `label`, excluding null labels.

    Sampling uses a hash of `doc_id`, so it doesn't depend on partitioning. The added `weight` is
    the number of rows of its class that a row represents. The sample is backed by scratch storage.
    """
    return _apply_sample_limits(_draw_stratified_sample(examples, limits), limits)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample like `sample_examples`, using the 0/1 labels in `label_col` of a separate table.

    Other values and labels of unknown documents are ignored. Conflicting labels resolve to 1.
    """
    doc_ids = docs.select("doc_id").distinct()
    matched_labels = resolve_binary_labels(labels, label_col).join(
        doc_ids, "doc_id", "left_semi"
    )
    # Sample before the join to avoid shuffling the texts; the limit caps the broadcast size.
    sampled = (
        _draw_stratified_sample(matched_labels, limits)
        .orderBy("priority", "doc_id")
        .limit(limits.rows)
    )
    return _apply_sample_limits(docs.join(F.broadcast(sampled), "doc_id"), limits)


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id` with a 0 or 1 in `label_col`. Conflicts resolve to 1."""
    label = F.col(label_col).cast("int")
    return (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )


def fit_on_executor(
    sample: DataFrame, fit_fn: Callable[[pa.Table], tuple | None]
) -> tuple | None:
    """Run `fit_fn` on a bounded sample on an executor and collect only the fitted parameters.

    This keeps the texts and the training memory off the driver. Return None for an empty sample.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            parameters = fit_fn(pa.Table.from_batches(non_empty).sort_by("priority"))
            # The Python worker is reused and would otherwise hold this memory during later jobs.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"parameters": [pickle.dumps(parameters)]})

    fitted = sample.coalesce(1).mapInArrow(fit_partition, "parameters binary").collect()
    return pickle.loads(fitted[0].parameters) if fitted else None


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def calibration_mask(labels: np.ndarray, stride: int = 5) -> np.ndarray:
    """Mark every `stride`-th row of each of the two classes as held out for calibration."""
    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    return rank_in_class % stride == 0


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the scale and shift that calibrate held-out logits to probabilities (Platt, 1999).

    A weak prior regularizes towards the identity transform, which is returned for empty input.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    weights = weights * len(weights) / max(weights.sum(), 1)
    design = np.column_stack([logits, np.ones(len(logits))])
    prior_mean = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        scaled = design @ coefs
        penalty = np.sum((coefs - prior_mean) ** 2)
        return weights @ (np.logaddexp(0, scaled) - targets * scaled) + penalty

    coefs = prior_mean
    for _ in range(30):
        predicted = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (predicted - targets)) + 2 * (
            coefs - prior_mean
        )
        hessian = (
            design.T * weights * predicted * (1 - predicted)
        ) @ design + 2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), float(coefs[1])


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) for one array, which it updates in place."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self.steps += 1
        self.mean[rows] = first_moment = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = second_moment = (
            0.999 * self.square[rows] + 0.001 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.999**self.steps)) + 1e-3
        self.values[rows] -= (
            self.rate * first_moment / (1 - 0.9**self.steps) / denominator
        )


def _draw_stratified_sample(examples: DataFrame, limits: SampleLimits) -> DataFrame:
    """Scale hashed priorities by class size, so one cutoff samples the classes about equally."""
    labelled = examples.where(F.col("label").isNotNull())
    class_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(limits.rows)
    )
    class_size = F.lit(0)
    if class_counts:
        class_size = F.create_map(*map(F.lit, chain.from_iterable(class_counts)))[
            F.col("label")
        ]
    uniform = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    prioritized = labelled.withColumns(
        {"class_size": class_size, "priority": uniform * class_size}
    )
    return prioritized.where(
        F.col("priority") < limits.rows / max(len(class_counts), 1)
    )


def _apply_sample_limits(sampled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Take rows in priority order using only their sizes, so no task's input exceeds the limits."""
    size = F.col("_bytes")
    sort_cols = ["priority", "_content", "label"]
    eligible = materialize(
        sampled.withColumn("text", F.make_valid_utf8(text_or_empty()))
        .withColumns({"_bytes": F.octet_length("text"), "_content": F.xxhash64("text")})
        .where(size <= limits.text_bytes // 16)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    top_rows = (
        eligible.select("_row", "class_size", size, *sort_cols)
        .orderBy(*sort_cols)
        .limit(limits.rows)
    )
    # The input to these windows is already capped at the row limit.
    running_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_limit = top_rows.withColumn(
        "fits", F.sum(size).over(running_window) <= limits.text_bytes
    ).where("fits")
    weight = F.col("class_size") / F.count("*").over(Window.partitionBy("label"))
    selected = F.broadcast(within_limit.select("_row", weight.alias("weight")))
    result = (
        eligible.join(selected, "_row").repartition(1).sortWithinPartitions(*sort_cols)
    )
    return result.drop("_row", "_bytes", "_content", "class_size")
