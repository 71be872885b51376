"""Identify languages with a string kernel.

Similarity is the number of character n-grams two texts share, over all lengths up to a limit: the
cosine-normalized blended-spectrum presence kernel. A few hundred landmark texts approximate the
kernel (the Nystroem method), and a one-vs-rest ridge regression is fitted for each language.

Presence features ignore n-gram frequency, so a short foreign quote would weigh as much as the long
text around it. Each text is therefore split into equal passages, and the kernel averaged over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import iter_chunk_slices, add_arrow_columns
from skyledger.llm.ragged import RaggedArray, to_code_points, hash_ngrams
from skyledger.llm.training import SampleLimits, fit_on_executor, sample_examples
from skyledger.sources.scratch import scratch_scope

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
HASH_BITS = 16
PASSAGE_CHARS = 256
MATMUL_BATCH_ROWS = 32


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier with one weight per n-gram bucket and language.

    `weights` is the product of the landmarks' n-gram vectors and their coefficients. Multiplying a
    text's n-gram vector by it gives the weighted sum of the text's kernel with every landmark.
    """

    languages: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        probs = _softmax(_project(texts, self.weights))
        has_letter = _has_letter(texts)
        predicted = self.languages[probs.argmax(axis=1)]
        return np.where(has_letter, predicted, UNDETERMINED), np.where(
            has_letter, probs.max(axis=1), 0.0
        )


def fit_language_model(
    examples: DataFrame,
    limits: SampleLimits = SampleLimits(rows=3_000),
    n_landmarks: int = 256,
    l2_penalty: float = 0.01,
) -> LanguageModel:
    """Fit a language classifier on a sample of documents labelled with `lang`, capped by `limits`.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model predicts `und`
    for every text.
    """
    labelled = examples.select("doc_id", "text", F.col("lang").alias("label"))
    with scratch_scope(examples.sparkSession):
        params = fit_on_executor(
            sample_examples(labelled, limits), partial(_fit, n_landmarks, l2_penalty)
        )
    return LanguageModel(*(params or (np.array([], str), np.zeros((0, 0), np.float32))))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and its probability `score`.

    Text that is null or has no letters gets `und` with score 0. Ties are broken alphabetically, and
    a script not seen in training scores about one over the number of languages.
    """
    return add_arrow_columns(
        docs, lambda: model.predict, "lang_pred string, score double"
    )


def _fit(
    n_landmarks: int, l2_penalty: float, sample: pa.Table
) -> tuple[np.ndarray, np.ndarray] | None:
    sample = sample.filter(_has_letter(sample["text"].combine_chunks()))
    if not sample.num_rows:
        return None
    languages, classes = np.unique(sample["label"].to_pylist(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    targets = np.eye(len(languages))[np.tile(classes, 2)]

    # The sample interleaves languages randomly, so its first rows cover them evenly.
    landmark_idx = np.union1d(
        np.unique(classes, return_index=True)[1], np.arange(len(texts))[:n_landmarks]
    )
    basis = np.vstack(list(_iter_ngram_vectors(texts.take(landmark_idx)))).T
    kernel = _project(pa.concat_arrays([texts, _extract_excerpts(texts)]), basis)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_idx])
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel @ whitening

    inverse = np.linalg.inv(
        features.T @ features + l2_penalty * np.eye(features.shape[1])
    )
    coefficients = inverse @ features.T @ targets
    leverage = np.sum(features @ inverse * features, axis=1, keepdims=True)
    loo_predictions = (features @ coefficients - leverage * targets) / (1 - leverage)
    landmark_weights = (
        whitening @ coefficients * _fit_inverse_temperature(loo_predictions, targets)
    )
    return languages, basis @ landmark_weights.astype(np.float32)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _iter_ngram_vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of text vectors, each the mean of its passages' L2-normalized presence vectors.

    Their dot products give the kernel. Texts are normalized to lowercase letters and spaces first.
    """
    for batch in iter_chunk_slices(texts, MATMUL_BATCH_ROWS):
        letters = pc.replace_substring_regex(texts[batch], r"[^\pL\pM ][^\pL\pM]*", " ")
        code_points = to_code_points(
            pc.binary_join_element_wise("", pc.utf8_lower(letters), "", " ")
        )
        n_passages = -(code_points.sizes // -PASSAGE_CHARS)
        rows = np.repeat(np.arange(len(code_points)), n_passages)
        passage_idx = np.arange(len(rows)) - (np.cumsum(n_passages) - n_passages)[rows]
        starts = (
            code_points.offsets[rows]
            + passage_idx * code_points.sizes[rows] // n_passages[rows]
        )
        passages = RaggedArray(
            code_points.values, np.append(starts, len(code_points.values))
        )

        ngrams = hash_ngrams(passages, NGRAM_LENGTHS, HASH_BITS)
        weights = (ngrams.sizes**-0.5 / n_passages[rows]).astype(np.float32)
        vectors = np.zeros((len(code_points), 2**HASH_BITS), np.float32)
        flat_idx = np.repeat(rows << HASH_BITS, ngrams.sizes) + ngrams.values
        np.add.at(vectors.ravel(), flat_idx, np.repeat(weights, ngrams.sizes))
        yield vectors


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Extract a few words from the middle of each text to augment training with short examples."""
    lengths = np.random.default_rng(0).integers(12, 120, len(texts))
    pairs = zip(texts.to_pylist(), lengths)
    return pa.array(
        [text[max(len(text) - n, 0) // 2 :][:n] for text, n in pairs], texts.type
    )


def _project(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    return np.vstack(
        [vectors @ matrix for vectors in _iter_ngram_vectors(texts)], dtype=np.float64
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_inverse_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the softmax inverse temperature that minimizes log loss on leave-one-out predictions."""

    def log_loss(inverse_temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(inverse_temperature * logits) + 1e-12))

    return min(np.geomspace(2, 32, 17), key=log_loss)
