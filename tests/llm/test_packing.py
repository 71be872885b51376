"""Test that sequence packing matches per-chunk best-fit decreasing and preserves all tokens."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import packing, queries
from skyledger.llm.tokens import resolve_tokenizer_path
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    read_stored_rows,
    with_clashing_columns,
)


def reference_sequence_lengths(chunk_lengths, capacity):
    sequence_lengths = []
    for length in sorted(chunk_lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) rows, asserting no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def expected_chunks(rows, tokenizer_name, capacity=2_048):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 15)))
def test_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (sequence_id + i // per_sequence, offset + i % per_sequence * length, length)
        for length, _, count, sequence_id, per_sequence, offset in packing.plan_slots(
            histogram, 24
        )
        for i in range(count)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    histogram = {length: 10**12 // length + length for length in range(1, 2_049)}
    assert len(packing.plan_slots(histogram, 2_048)) < 10_000


def test_query_packs_every_chunk_of_every_document(spark, small):
    plan = collect_sorted_rows(queries.packed_pieces(spark, small))
    rows = read_stored_rows(small, "documents", "doc_id", "text")
    chunks = expected_chunks(rows, queries.WORD_TOKENIZER)
    assert [row[:5] for row in plan] == [
        (*row[:4], zlib.crc32(row[4])) for row in chunks
    ]
    sequence_lengths = get_contiguous_sequence_lengths(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in plan
    )
    assert sequence_lengths == reference_sequence_lengths(
        [row[3] for row in plan], 2_048
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_assembled_sequences_preserve_tokens_of_edge_case_rows(spark, name):
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "ids", "piece", "length"
    )
    chunks_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(name), capacity=512
    )
    packed_df = packing.pack_pieces(
        with_clashing_columns(chunks_df, "rank", "offset"), capacity=512
    )
    packed_rows = collect_sorted_rows(
        packed_df.select(*chunks_df.columns, "sequence_id", "offset")
    )
    assert [row[:5] for row in packed_rows] == sort_rows(
        list(expected_chunks(EDGE_CASE_ROWS, name, 512))
    )
    sequences = dict(
        collect_sorted_rows(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids")
        )
    )
    assert sum(map(len, sequences.values())) == sum(len(row[4]) for row in packed_rows)
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for *_, ids, sequence_id, offset in packed_rows
    )


def test_skewed_length_is_ranked_across_multiple_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    lengths_df = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, id % 50 + 1, 20) AS length"
    )
    packed_df = packing.pack_pieces(lengths_df, capacity=64)
    placements = collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length", F.spark_partition_id())
    )
    assert max(get_contiguous_sequence_lengths(row[:3] for row in placements)) <= 64
    assert (
        len(placements) == 9_000
        and max(Counter(row[3] for row in placements).values()) < 3_000
    )


def test_empty_input_returns_empty_plan(spark):
    assert queries.build_packing_plan(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            literal_rows(spark, [(8,), (length,)], "length int"), capacity=8
        )
