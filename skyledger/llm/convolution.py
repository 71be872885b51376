"""A convolutional network over word embeddings with max pooling (Kim, 2014), in NumPy.

Each filter is max-pooled over every passage of a text. The output layer takes the maximum across
passages, which detects a phrase anywhere in the text, and the mean, which distinguishes an isolated
match from a recurring pattern.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.ragged import RaggedArray
from skyledger.llm.training import Adam, sigmoid

PASSAGE_WORDS = 64
# Passages per matrix multiplication, to limit memory overhead on very long texts.
BLOCK_PASSAGES = 128
BATCH_ROWS = 32
MIN_STEPS = 300


@dataclass(frozen=True)
class TextCNN:
    """A convolutional binary text classifier.

    Texts are rows of indices into `embeddings`, where index 0 is the zero vector for unknown words.
    Each row of `filters` spans the widest window, with narrower filters zero-padded.
    `output` holds the weights of the max-pooled features, then those of the mean-pooled features.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: RaggedArray) -> np.ndarray:
        activations, _ = self.passage_peaks(texts)
        return _pool_activations(activations) @ self.output + self.output_bias

    def passage_peaks(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the maximum activation and its window's word ids for each passage and filter."""
        passages = self._passages(texts)
        n_passages, _, width = passages.values.shape
        max_scores = np.empty((n_passages, len(self.filters)))
        word_ids = np.empty((*max_scores.shape, width), np.int32)
        for start in range(0, n_passages, BLOCK_PASSAGES):
            block = slice(start, start + BLOCK_PASSAGES)
            windows = passages.values[block]
            inputs = self.embeddings.take(windows, axis=0).reshape(
                len(windows), PASSAGE_WORDS, -1
            )
            feature_maps = self.filters @ inputs.transpose(0, 2, 1)
            max_indices = feature_maps.argmax(axis=2, keepdims=True)
            max_scores[block] = np.take_along_axis(feature_maps, max_indices, axis=2)[
                :, :, 0
            ]
            word_ids[block] = np.take_along_axis(windows, max_indices, axis=1)
        return passages.holding(np.maximum(max_scores + self.filter_bias, 0)), word_ids

    def _passages(self, texts: RaggedArray) -> RaggedArray:
        """Return each passage's sliding windows. Padding gives even an empty text a passage."""
        width = self.filters.shape[1] // self.embeddings.shape[1]
        counts = (texts.sizes + 2 * width - 2) // PASSAGE_WORDS + 1
        starts = PASSAGE_WORDS * (np.cumsum(counts) - counts) + width - 1
        padded = np.zeros(PASSAGE_WORDS * counts.sum() + width, np.int32)
        shifts = np.repeat(starts - texts.offsets[:-1], texts.sizes)
        padded[np.arange(len(texts.values)) + shifts] = texts.values
        windows = sliding_window_view(padded, width)[:-1]
        return RaggedArray.of_sizes(windows.reshape(-1, PASSAGE_WORDS, width), counts)


def train_network(
    texts: RaggedArray,
    labels: np.ndarray,
    word_scores: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    embedding_dim: int,
    epochs: int,
) -> TextCNN:
    """Train by backpropagation, initializing the first embedding dimension from `word_scores`.

    Max pooling passes gradients to only one window per filter. With purely random initialization,
    the few informative words in a long text would rarely be selected, and the model would overfit
    to the rest.
    """
    rng = np.random.default_rng(0)
    spans = np.repeat(widths, filters_per_width) * embedding_dim
    filter_mask = np.arange(spans.max()) < spans[:, None]

    def noise(*shape: int) -> np.ndarray:
        return 0.02 * rng.standard_normal(shape, np.float32)

    embeddings, filters = noise(len(word_scores), embedding_dim), noise(
        *filter_mask.shape
    )
    embeddings[:, 0], embeddings[0] = word_scores, 0
    filters[:, ::embedding_dim] += rng.uniform(0.2, 1, (len(spans), max(widths)))
    filters *= filter_mask
    net = TextCNN(
        embeddings, filters, noise(len(spans)), noise(2 * len(spans)) + 0.05, noise(1)
    )
    dense_optimizers = [
        Adam(p, 0.02) for p in (filters, net.filter_bias, net.output, net.output_bias)
    ]
    embedding_optimizer = Adam(embeddings, 0.002)

    for _ in range(max(MIN_STEPS, epochs * len(texts) // BATCH_ROWS)):
        batch = rng.choice(len(texts), min(BATCH_ROWS, len(texts)), replace=False)
        rows, grads = compute_gradients(net, texts.take(batch), labels[batch])
        embedding_optimizer.step(grads.embeddings[rows > 0], rows[rows > 0])
        dense_grads = (
            grads.filters * filter_mask,
            grads.filter_bias,
            grads.output,
            grads.output_bias,
        )
        for optimizer, gradient in zip(dense_optimizers, dense_grads):
            optimizer.step(gradient)
    return net


def compute_gradients(
    net: TextCNN, texts: RaggedArray, labels: np.ndarray
) -> tuple[np.ndarray, TextCNN]:
    """Return the embedding rows used, and mean log loss gradients for them and all other layers."""
    activations, word_ids = net.passage_peaks(texts)
    pooled = _pool_activations(activations)
    text_idx = activations.owners
    logit_grads = (sigmoid(pooled @ net.output + net.output_bias) - labels) / len(texts)

    max_weights, mean_weights = np.split(net.output, 2)
    is_max = activations.holding(
        1.0 * (activations.values == pooled[text_idx, : len(max_weights)])
    )
    weights = max_weights * is_max.values / is_max.sums()[text_idx]
    weights += mean_weights / activations.sizes[text_idx, None]
    conv_grads = (
        logit_grads[text_idx, None] * weights * (activations.values > 0)
    ).astype(net.filters.dtype)

    inputs = net.embeddings.take(word_ids, axis=0).reshape(
        len(word_ids), *net.filters.shape
    )
    input_grads = (conv_grads[:, :, None] * net.filters).reshape(word_ids.size, -1)
    rows, inverse_idx = np.unique(word_ids.ravel(), return_inverse=True)
    return rows, TextCNN(
        embeddings=np.column_stack(
            [np.bincount(inverse_idx, grad) for grad in input_grads.T]
        ),
        filters=np.einsum("pf,pfi->fi", conv_grads, inputs),
        filter_bias=conv_grads.sum(axis=0),
        output=logit_grads @ pooled,
        output_bias=logit_grads.sum(keepdims=True),
    )


def _pool_activations(activations: RaggedArray) -> np.ndarray:
    max_pooled = np.maximum.reduceat(activations.values, activations.offsets[:-1])
    return np.hstack([max_pooled, activations.sums() / activations.sizes[:, None]])
