"""Test the text CNN against a naive sliding-window implementation and finite differences."""

from __future__ import annotations

from dataclasses import fields

import numpy as np
import pytest

from skyledger.llm.convolution import (
    PASSAGE_WORDS,
    TextCNN,
    compute_gradients,
    train_network,
)
from skyledger.llm.ragged import RaggedArray

WORDS, DIMENSIONS, WIDTH, FILTERS = 12, 2, 3, 4


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    shapes = (WORDS, DIMENSIONS), (FILTERS, WIDTH * DIMENSIONS), FILTERS, 2 * FILTERS, 1
    network = TextCNN(*(rng.normal(0, 0.5, shape) for shape in shapes))
    network.embeddings[0] = 0
    return network


def make_random_texts(*lengths):
    rng = np.random.default_rng(1)
    return [rng.integers(0, WORDS, length).tolist() for length in lengths]


def reference_logit(network, word_ids):
    padded = [0] * (WIDTH - 1) + word_ids + [0] * (2 * PASSAGE_WORDS)
    passage_maxima = []
    for start in range(0, len(word_ids) + 2 * WIDTH - 1, PASSAGE_WORDS):
        windows = [padded[i : i + WIDTH] for i in range(start, start + PASSAGE_WORDS)]
        responses = [
            network.filters @ network.embeddings[window].ravel() for window in windows
        ]
        passage_maxima.append(
            np.maximum(np.max(responses, axis=0) + network.filter_bias, 0)
        )
    pooled = np.concatenate(
        [np.max(passage_maxima, axis=0), np.mean(passage_maxima, axis=0)]
    )
    return pooled @ network.output + network.output_bias[0]


def test_batched_logits_match_reference(network):
    texts = make_random_texts(0, 1, 59, 60, 64, 9_000, 0, 130)
    expected = [reference_logit(network, text) for text in texts]
    assert network.logits(RaggedArray.of_lists(texts)) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    texts = RaggedArray.of_lists(make_random_texts(0, 5, 70, 900))
    labels = np.array([0, 1, 0, 1])

    def compute_loss():
        logits = network.logits(texts)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    embedding_indices, gradients = compute_gradients(network, texts, labels)
    for param in fields(network):
        weights = getattr(network, param.name)
        base_loss = compute_loss()
        numerical_grad = np.zeros_like(weights)
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_grad[index] = (compute_loss() - base_loss) / 1e-7
            weights[index] -= 1e-7
        expected = (
            numerical_grad[embedding_indices]
            if param.name == "embeddings"
            else numerical_grad
        )
        assert getattr(gradients, param.name) == pytest.approx(expected, abs=1e-5)


def test_distinguishes_repeated_word_from_single_occurrence():
    rng = np.random.default_rng(2)
    labels = np.arange(300) % 2
    texts = rng.integers(2, WORDS, (len(labels), 500))
    for text, is_repeated in zip(texts, labels):
        text[rng.integers(50) :: 50 if is_repeated else 500] = 1
    word_scores = 3.0 * (np.arange(WORDS) == 1)
    network = train_network(
        RaggedArray.of_lists(texts[:200]), labels[:200], word_scores, (1, 2), 2, 2, 1
    )
    assert np.array_equal(
        network.logits(RaggedArray.of_lists(texts[200:])) > 0, labels[200:]
    )
