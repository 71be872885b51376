"""Test that the Jaccard similarity join matches brute-force grouping with fewer comparisons."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from skyledger.llm import expected, jaccard, queries
from skyledger.llm.partenum import compute_signatures
from skyledger.llm.ragged import RaggedArray
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    with_clashing_columns,
    make_random_words,
)


def brute_force_groups(rows, shingle_size, threshold_percent):
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    labels = list(range(len(rows)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [row[0] for row, label in zip(rows, labels) if label == group_label]
        for group_label in labels
    ]
    component_ids = [min(set(doc_ids) - {None}, default=None) for doc_ids in member_ids]
    return sort_rows(
        [
            (row[0], len(shingles), component_id)
            for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
        ]
    )


def make_near_duplicates(seed):
    """Generate near-duplicates by chaining small edits, so similarities straddle any threshold."""
    rng = Random(seed)
    shared_passage = make_random_words(rng, 30)
    texts = []
    for size in (1, 2, 4, 7, 12, 20, 35, 60, 100, 170, 300):
        variants = [make_random_words(rng, size, 300) + shared_passage * (size > 30)]
        for _ in range(30):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 25)):
                start = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant[start : start + rng.randint(0, 2)] = make_random_words(
                    rng, rng.randint(0, 3), 300
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_required_signature_count(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 150), *rng.integers(150, 5_000, 100)]:
        elements = rng.integers(1, 2**64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        for num_left_only in {0, num_differences // 2}:
            pair = (
                elements[: union_size - num_differences + num_left_only],
                elements[num_left_only:],
            )
            result = compute_signatures(
                RaggedArray.of_sizes(np.concatenate(pair), list(map(len, pair))),
                percent,
            )
            entries = list(
                zip(map(set, result.signatures.to_lists().to_pylist()), result.needed)
            )
            assert any(
                len(a & b) >= max(m, n) for (a, m), (b, n) in combinations(entries, 2)
            )


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 93)])
def test_similarity_groups_match_brute_force(spark, length, percent):
    rows = make_near_duplicates(percent)
    groups_df = jaccard.find_similarity_groups(
        make_documents_df(spark, rows), length, percent
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(rows, length, percent)


def test_near_duplicate_groups_match_reference_sql(spark, small):
    result_df = queries.near_duplicate_groups(spark, small)
    assert_matches_sql(result_df, expected.NEAR_DUPLICATE_GROUPS, small)


def test_large_duplicate_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = Random(0)
    original = make_random_words(rng, 120)
    texts = [" ".join(original)] * 500
    for num_edits in [1, 2, 3] * 500:
        variant = list(original)
        for i in rng.sample(range(3, 117, 3), num_edits):
            (variant[i],) = make_random_words(rng, 1)
        texts.append(" ".join(variant))
    pair_counts = []
    original_similar = jaccard._similar

    def similar_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_similar", similar_spy)
    groups_df = jaccard.find_similarity_groups(
        make_documents_df(spark, list(enumerate(texts))), 3, 90
    )
    assert groups_df.where("component_id = 0").count() == 1_500
    assert groups_df.select("component_id").distinct().count() == 501
    assert sum(pair_counts) < 3 * len(texts)


def test_groups_and_deduplicates_edge_case_rows(spark):
    duplicates = [
        (9, LONG_TEXT.upper() + " more"),
        (10, "a ROW that\nhas no id at all."),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + duplicates), "node", "n_shingles"
    )
    groups_df = jaccard.find_similarity_groups(docs_df)
    assert collect_sorted_rows(groups_df) == brute_force_groups(
        EDGE_CASE_ROWS + duplicates, 5, 80
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    expected_rows = {*EDGE_CASE_ROWS, duplicates[1]} - {
        (None, "A row that has no id at all.")
    }
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        list(expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(make_documents_df(spark, [])).count() == 0
