"""Score texts for toxicity with a convolutional classifier over hashed words.

The score depends only on the text. A document's language only selects the rejection threshold,
because the classifier is more confident in languages with more training examples.

In inflected languages, no single form of an insult may be frequent enough to learn. Each word is
therefore also hashed by its prefixes (stems) and uses the embedding of its most predictive form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.convolution import TextCNN, train_network
from skyledger.llm.frames import iter_chunk_slices, add_arrow_columns
from skyledger.llm.ragged import (
    RaggedArray,
    to_code_points,
    mix64,
    split_words,
    hash_strings,
)
from skyledger.llm.training import (
    SampleLimits,
    resolve_binary_labels,
    calibration_mask,
    fit_on_executor,
    fit_platt_scaling,
    sample_labelled,
    sigmoid,
)
from skyledger.sources.scratch import scratch_scope

DEFAULT_THRESHOLD = 0.7
STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `buckets` is its vocabulary of 32-bit hashes, most predictive first."""

    buckets: np.ndarray
    network: TextCNN | None
    scale: float = 1.0
    shift: float = 0.0
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray]:
        if self.network is None:
            return (np.zeros(len(texts)),)
        logits = _damped_logits(
            self.network,
            _lookup_embedding_indices(*_hash_word_forms(texts), self.buckets),
        )
        return (sigmoid(self.scale * logits + self.shift),)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(rows=8_000),
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    embedding_dim: int = 8,
    epochs: int = 4,
) -> ToxicityModel:
    """Train a classifier for `labels.toxic` on a sample of labelled documents, capped by `limits`.

    A fifth of the sample is held out for probability calibration. The holdout set and all labelled
    documents outside the sample are used to select the threshold that minimizes errors for each
    `docs.lang`. Null labels are ignored. Unless both classes are present, the model scores every
    text as 0.
    """
    docs = docs.select("doc_id", "text", "lang", F.xxhash64("doc_id").alias("key"))
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled(docs.drop("lang"), labels, "toxic", limits)
        fitted = fit_on_executor(
            sample, partial(_fit, (widths, filters_per_width, embedding_dim, epochs))
        )
    if fitted is None:
        return ToxicityModel(np.zeros(0, np.uint32), None)
    buckets, layers, used_keys, *calibration = fitted
    model = ToxicityModel(buckets, TextCNN(*layers), *calibration)
    # Score before the join to avoid shuffling the texts.
    scored = score_toxicity(docs, model).join(
        resolve_binary_labels(labels, "toxic"), "doc_id"
    )
    return replace(model, thresholds=_fit_language_thresholds(scored, used_keys))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the whole text is toxic), `threshold` and `rejected`.

    A document is rejected if its score is at least the threshold for its `lang`, which is 0.7 for
    null or unknown languages. Null and empty texts score the same as out-of-vocabulary text.
    """
    threshold = F.lit(DEFAULT_THRESHOLD)
    if model.thresholds:
        languages, values = (
            F.lit(list(part)) for part in zip(*model.thresholds.items())
        )
        threshold = F.coalesce(
            F.map_from_arrays(languages, values)[F.col("lang")], threshold
        )
    scored = add_arrow_columns(docs, lambda: model.predict, "score double")
    return scored.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def _fit(hyperparams: tuple, sample: pa.Table) -> tuple | None:
    if len(sample["label"].unique()) < 2:
        return None
    words, forms = _hash_word_forms_chunked(sample["text"].combine_chunks())
    unique_rows = _deduplicate_examples(
        words.holding(forms[0][words.values]), sample["label"].to_numpy()
    )
    labels, weights = (
        sample[name].to_numpy()[unique_rows] for name in ("label", "weight")
    )
    is_holdout = calibration_mask(labels)

    buckets, log_odds = _build_vocabulary(
        words.take(unique_rows[~is_holdout]), forms, labels[~is_holdout]
    )
    encoded = _lookup_embedding_indices(words, forms, buckets)
    network = train_network(
        encoded.take(unique_rows[~is_holdout]),
        labels[~is_holdout],
        log_odds,
        *hyperparams,
    )
    logits = _damped_logits(network, encoded.take(unique_rows[is_holdout]))
    scale, shift = fit_platt_scaling(logits, labels[is_holdout], weights[is_holdout])
    used_keys = np.delete(sample["key"].to_numpy(), unique_rows[is_holdout]).tolist()
    return buckets, astuple(network), used_keys, scale, shift


def _hash_word_forms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize the texts and hash each distinct word and its stems.

    Return the words as column indices, and the matrix of hashes they index. Its first row holds
    the whole words, followed by the stems from longest to shortest.
    """
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    words, distinct_words = split_words(cleaned)
    code_points = to_code_points(distinct_words)
    hashes = np.zeros(len(code_points), np.uint64)
    stems = []
    for length in range(1, max(STEM_LENGTHS) + 1):
        active = np.flatnonzero(code_points.sizes >= length)
        hashes[active] += code_points.values[code_points.offsets[active] + length - 1]
        hashes = mix64(hashes)
        if length in STEM_LENGTHS:
            stems.append(hashes.astype(np.uint32))
    return words, np.array(
        [hash_strings(distinct_words).astype(np.uint32), *reversed(stems)]
    )


def _hash_word_forms_chunked(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Apply `_hash_word_forms` one chunk at a time to limit working memory."""
    word_chunks = []
    form_chunks = []
    column_offset = 0
    for chunk in iter_chunk_slices(texts):
        words, forms = _hash_word_forms(texts[chunk])
        word_chunks.append(words.holding(words.values + column_offset))
        form_chunks.append(forms)
        column_offset += forms.shape[1]
    return RaggedArray.stack(word_chunks), np.hstack(form_chunks)


def _lookup_embedding_indices(
    words: RaggedArray, forms: np.ndarray, buckets: np.ndarray
) -> RaggedArray:
    """Map each word to the 1-based index of the first bucket matching any of its forms, else 0."""
    indices = pc.index_in(pa.array(forms.ravel()), value_set=pa.array(buckets))
    first_match = (
        indices.fill_null(len(buckets)).to_numpy().reshape(forms.shape).min(axis=0)
    )
    return words.holding(
        np.where(first_match < len(buckets), first_match + 1, 0)[words.values]
    )


def _build_vocabulary(
    words: RaggedArray, forms: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary buckets and the toxicity log odds of each embedding row.

    Ties go to the longest form. Log odds are then recomputed from only the words assigned to each
    bucket, so a harmless word isn't penalized for sharing a prefix with an insult.
    """
    form_stats = [
        _compute_word_log_odds(words.holding(form[words.values]), labels)
        for form in forms
    ]
    buckets, log_odds = map(np.concatenate, zip(*form_stats))
    ranked = buckets[np.argsort(-log_odds, kind="stable")]
    indices = _lookup_embedding_indices(words, forms, ranked)
    used_indices, log_odds = _compute_word_log_odds(
        indices.where(indices.values > 0), labels
    )
    return ranked[used_indices - 1], np.concatenate([[0], log_odds])


def _deduplicate_examples(words: RaggedArray, labels: np.ndarray) -> np.ndarray:
    """Return the row indices left after dropping near-duplicates by bottom-k MinHash of bigrams.

    Without this, a heavily duplicated text would make all its rare words look toxic.
    """
    seen, unique_rows = set(), []
    for row, hashes in enumerate(np.split(words.values, words.offsets[1:-1])):
        bigrams = hashes[:-1].astype(np.uint64) << np.uint64(32) | hashes[1:]
        signature = {
            (labels[row], bigram_hash)
            for bigram_hash in np.sort(mix64(bigrams))[:8].tolist()
        }
        if len(signature & seen) < 6:
            unique_rows.append(row)
        seen |= signature
    return np.array(unique_rows)


def _compute_word_log_odds(
    words: RaggedArray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that occur in at least two texts, and their toxicity log odds.

    The log odds ratio is reduced by one standard error to downweight rare words, and floored at 0.
    """
    bucket_row_keys = np.sort(words.values.astype(np.int64) * len(words) + words.owners)
    buckets, rows = np.divmod(
        bucket_row_keys[np.diff(bucket_row_keys, prepend=-1) > 0], len(words)
    )
    buckets, inverse, counts = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(inverse, labels[rows], len(buckets))[counts > 1]
    clean_counts = counts[counts > 1] - toxic_counts
    prior = labels.mean()
    log_ratio = np.log((toxic_counts + prior) / prior) - np.log(
        (clean_counts + 1 - prior) / (1 - prior)
    )
    log_odds = np.maximum(log_ratio - (toxic_counts + prior) ** -0.5, 0)
    return buckets[counts > 1].astype(np.uint32), log_odds


def _damped_logits(network: TextCNN, texts: RaggedArray) -> np.ndarray:
    """Damp logits with arcsinh so a few extreme or mislabelled texts don't flatten calibration."""
    return np.arcsinh(network.logits(texts))


def _fit_language_thresholds(
    scored: DataFrame, used_keys: Sequence[int]
) -> dict[str, float]:
    """Select each language's threshold from a histogram of held-out scores.

    Training oversamples the minority class, so held-out rows are reweighted to represent all rows.
    """
    is_used = F.expr(f"key IN ({', '.join(f'{key}L' for key in used_keys)})")
    score_bin = F.when(~is_used, F.floor(100 * F.col("score"))).alias("percent")
    holdout_count = F.when(F.col("percent").isNotNull(), F.col("count"))
    group_cols = ["lang", "label"]
    total, holdout_total = (
        F.sum(col).over(Window.partitionBy(group_cols))
        for col in ("count", holdout_count)
    )
    histograms = (
        scored.where("lang IS NOT NULL")
        .groupBy(*group_cols, score_bin)
        .count()
        .withColumn("weight", F.col("count") * total / holdout_total)
        .where("percent IS NOT NULL")
        .groupBy("lang")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("label", "percent", "count", "weight"))
            )
        )
    )
    return {
        lang: _select_threshold(*np.array(bins).T)
        for lang, bins in sorted(histograms.collect())
    }


def _select_threshold(
    labels: np.ndarray, score_bins: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> float:
    candidates = np.arange(10, 96)
    is_misclassified = (score_bins >= candidates[:, None]) != labels
    # Regularize towards the default: moving by 0.25 costs as much as misclassifying an average row.
    penalty = (
        4 * weights.sum() / counts.sum() * np.abs(candidates / 100 - DEFAULT_THRESHOLD)
    )
    return float(candidates[np.argmin(is_misclassified @ weights + penalty)] / 100)
