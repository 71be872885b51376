"""Test that Merkle root hashes identify identical texts and subtree hashes locate edits."""

from __future__ import annotations

from hashlib import sha256
from itertools import zip_longest
from random import Random
from unicodedata import category

import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    make_random_text,
    with_clashing_columns,
)


def reference_root_hash(text):
    def hash_node(level, content):
        return sha256(f"{level} {content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf := hash_node("paragraph", paragraph))
        if not paragraph or leaf[0] in "01":
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def reference_phrases(text):
    phrases = set()
    for remaining in text.split("\n"):
        while remaining:
            categories = "".join(category(char)[0] for char in remaining[:63])
            body_length = min(len(categories.partition("P")[0]), 48)
            end = body_length + min(
                len(categories[body_length:])
                - len(categories[body_length:].lstrip("P")),
                15,
            )
            phrases.add(remaining[:end])
            remaining = remaining[end:]
    return phrases


def test_root_hashes_match_iff_texts_are_equal(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a\nb"),
        (21, "b\na"),
        (22, "a\n\nb"),
        (23, "a\nb\n"),
        (24, "ab"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "tree", "fingerprint"
    )
    actual = collect_sorted_rows(
        fingerprints.add_fingerprints(docs_df).select("doc_id", "fingerprint")
    )
    assert actual == sort_rows(
        [(doc_id, reference_root_hash(text)) for doc_id, text in rows]
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in rows})
    assert fingerprints.add_fingerprints(make_documents_df(spark, [])).count() == 0


def test_tree_comparison_matches_direct_text_comparison(spark):
    rng = Random(0)
    pairs = [("", ""), ("", "\n"), ("a\nb", "b\na"), (LONG_TEXT, LONG_TEXT[:-1])]
    pairs += [
        ("🙂" * 100 + "?" * 40, "🙂" * 48 + "?" * 15),
        ("一。二，三\r", "一。四，三\r"),
    ]
    for seed in range(200):
        edited = make_random_text(seed, seed % 40, 2).split("\n")
        start = rng.randint(0, len(edited))
        edited[start : start + rng.randint(0, 3)] = rng.choices(
            ["", "new"], k=rng.randint(0, 2)
        )
        pairs.append((make_random_text(seed, seed % 40, 2), "\n".join(edited)))
    pairs_df = literal_rows(spark, pairs, "a string, b string")
    trees_df = pairs_df.select(
        "*", *(fingerprints.build_merkle_tree(F.col(c)).alias(c * 2) for c in "ab")
    )
    tree_cols = F.col("aa"), F.col("bb")
    result_df = trees_df.select(
        "a",
        "b",
        fingerprints.tree_similarity(*tree_cols),
        fingerprints.find_first_changed_paragraph(*tree_cols),
    )
    for a, b, similarity, first_changed in result_df.collect():
        paragraphs_a, paragraphs_b = a.split("\n"), b.split("\n")
        changed_indices = [
            i
            for i, (x, y) in enumerate(zip_longest(paragraphs_a, paragraphs_b))
            if x != y
        ]
        phrases_a, phrases_b = reference_phrases(a), reference_phrases(b)
        intersection_chars, union_chars = (
            sum(map(len, phrases))
            for phrases in (phrases_a & phrases_b, phrases_a | phrases_b)
        )
        assert first_changed == min(changed_indices, default=None)
        assert similarity == pytest.approx(
            1 if a == b else intersection_chars / (union_chars + 1)
        )


def test_single_paragraph_similarity_stays_high_after_small_edit(spark):
    text, unrelated = (
        make_random_text(seed, 30).replace("\n", ". ") for seed in (1, 2)
    )
    trees = [
        fingerprints.build_merkle_tree(F.lit(t))
        for t in (text, f"Now {text}", unrelated)
    ]
    similarity_cols = (
        fingerprints.tree_similarity(trees[0], tree) for tree in trees[1:]
    )
    edited_similarity, unrelated_similarity = (
        spark.range(1).select(*similarity_cols).first()
    )
    assert 0.9 < edited_similarity < 1 and unrelated_similarity < 0.05


def test_insertion_preserves_later_section_hashes(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, make_random_text(1, 400)),
            (2, "A new start\n" + make_random_text(1, 400)),
        ],
    )
    (before,), (after,) = (
        fingerprints.add_fingerprints(docs_df).select("tree.sections.hash").collect()
    )
    assert len(before) > 30 and len(set(before) - set(after)) <= 1


def test_diff_reports_paragraph_positions_relative_to_each_version(spark):
    old_paragraphs = make_random_text(2, 300).split("\n")
    new_paragraphs = [
        *old_paragraphs[:10],
        "inserted",
        *old_paragraphs[10:200],
        "replaced",
        *old_paragraphs[201:],
    ]
    before = [
        (1, "\n".join(old_paragraphs)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (None, "x"),
        (5, None),
    ]
    after = [(1, "\n".join(new_paragraphs)), (2, "same"), (None, "x"), (5, "")]
    versions = (
        fingerprints.add_fingerprints(make_documents_df(spark, rows))
        for rows in (before, after)
    )
    assert collect_sorted_rows(
        fingerprints.diff_paragraphs(*versions).drop("section")
    ) == [
        (1, "added", 10, 8),
        (1, "added", 201, 8),
        (1, "removed", 200, len(old_paragraphs[200])),
        (3, "removed", 0, 4),
        (None, "added", 0, 1),
        (None, "removed", 0, 1),
    ]
