"""Score text quality with heuristic rules and a logistic regression on hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import iter_chunk_slices, add_arrow_columns
from skyledger.llm.ragged import (
    RaggedArray,
    to_code_points,
    hash_ngrams,
    split_words,
    hash_words,
)
from skyledger.llm.training import (
    Adam,
    SampleLimits,
    calibration_mask,
    fit_on_executor,
    fit_platt_scaling,
    sample_labelled,
    sigmoid,
)
from skyledger.sources.scratch import scratch_scope

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAM_LENGTHS = (1, 2)
CHAR_NGRAM_LENGTHS = (2, 3)
HASH_BITS = 18

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class NgramFeatures:
    """Sparse n-gram features, where every bucket present in a text has that text's `scale` value.

    The scale is based on the n-gram count including duplicates, which down-weights repetitive texts.
    """

    buckets: RaggedArray
    scale: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            self.buckets.holding(weights.take(self.buckets.values)).sums() * self.scale
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        per_bucket = np.repeat(errors * self.scale, self.buckets.sizes)
        return np.bincount(self.buckets.values, per_bucket, 2**HASH_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression with one row of `weights` each for word and character n-grams."""

    weights: np.ndarray = field(
        default_factory=partial(np.zeros, (2, 2**HASH_BITS), np.float32)
    )
    bias: np.ndarray = field(default_factory=partial(np.zeros, 1))

    def logits(self, features: list[NgramFeatures]) -> np.ndarray:
        return sum(map(NgramFeatures.times, features, self.weights)) + self.bias

    def assess(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            *_compute_text_counts(texts),
            sigmoid(self.logits(_extract_features(texts))),
        ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=4_000),
    steps: int = 300,
    l2_penalty: float = 1e-5,
) -> QualityModel:
    """Train a model to predict `labels.quality` on a sample of labelled documents within `limits`.

    A fifth of the sample is held out to calibrate the probabilities. Null labels are ignored, and
    if there are no labels every text scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled(
            docs.select("doc_id", "text"), labels, "quality", limits
        )
        return QualityModel(
            *(fit_on_executor(sample, partial(_fit, steps, l2_penalty)) or ())
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add full-text counts, a `score` (the probability of good quality), and two filter flags.

    Words are separated by ASCII whitespace. The counts are `n_words`, `word_chars` (code points in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in any three-word window that occurs more than once in the text).

    `base_failed` flags texts with too few words or too many repeated words, including null and
    empty texts. `kept` flags the remaining texts that score at least `min_score`.
    """
    scored = add_arrow_columns(
        docs, lambda: model.assess, f"{COUNTS_SCHEMA}, score double"
    )
    num_words = F.col("n_words")
    num_repeated = F.col("n_repeat_words")
    fails_rules = (num_words < min_words) | (
        100 * num_repeated > max_repeated_percent * num_words
    )
    is_kept = ~fails_rules & (F.col("score") >= min_score)
    return scored.withColumns({"base_failed": fails_rules, "kept": is_kept})


def _fit(
    steps: int, l2_penalty: float, sample: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    model = QualityModel()
    texts = sample["text"].combine_chunks()
    labels = sample["label"].to_numpy()
    is_holdout = calibration_mask(labels)
    batches = [
        (rows, _extract_features(texts[rows])) for rows in iter_chunk_slices(texts)
    ]

    weight_optimizer = Adam(model.weights, 0.5)
    bias_optimizer = Adam(model.bias, 0.1)
    for step in range(steps):
        rows, features = batches[step % len(batches)]
        errors = (sigmoid(model.logits(features)) - labels[rows]) * ~is_holdout[rows]
        errors *= len(batches) / len(labels)
        gradient = np.array([group.gradient(errors) for group in features], np.float32)
        weight_optimizer.step(gradient + l2_penalty * model.weights)
        bias_optimizer.step(errors.sum())

    logits = np.concatenate([model.logits(features) for _, features in batches])
    sample_weights = sample["weight"].to_numpy()
    scale, shift = fit_platt_scaling(
        logits[is_holdout], labels[is_holdout], sample_weights[is_holdout]
    )
    return model.weights * scale, model.bias * scale + shift


def _extract_features(texts: pa.Array) -> list[NgramFeatures]:
    ngram_inputs = (hash_words(texts), WORD_NGRAM_LENGTHS), (
        to_code_points(texts),
        CHAR_NGRAM_LENGTHS,
    )
    return [
        NgramFeatures(
            hash_ngrams(tokens, orders, HASH_BITS),
            (len(orders) * tokens.sizes + 1) ** -0.5,
        )
        for tokens, orders in ngram_inputs
    ]


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words, vocabulary = split_words(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    raw = RaggedArray.of_bytes(texts)
    return [
        words.sizes,
        words.holding(lengths[words.values]).sums(),
        raw.where(np.isin(raw.values, list(SYMBOLS.encode()), kind="sort")).sizes,
        np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        words.where(_is_in_repeated_window(words, len(vocabulary))).sizes,
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_in_repeated_window(words: RaggedArray, vocab_size: int) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text.

    Windows grow one word at a time. Each step dictionary-encodes them to collision-free ids and
    drops those that occur only once.
    """
    row_ids = words.owners
    starts = np.flatnonzero(
        row_ids[: 1 - REPEAT_WINDOW] == row_ids[REPEAT_WINDOW - 1 :]
    )
    window_ids = row_ids[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = (
            window_ids.astype(np.int64) * vocab_size + words.values[starts + offset]
        )
        window_ids = pa.array(extended_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    covered = np.zeros(len(row_ids), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
