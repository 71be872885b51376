"""Test that BPE encoding and decoding match the tokenizers library for any lexicon."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import bpe, queries
from skyledger.llm.byte_pairs import BytePairModel, WordSplitter
from skyledger.llm.ragged import RaggedArray, to_code_points
from skyledger.llm.tokens import read_tokenizer, resolve_tokenizer_path
from skyledger.llm.transducer import Transducer, compile_transducer
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    read_stored_rows,
    with_clashing_columns,
)

EDGE_CASE_TEXT = st.text(
    st.sampled_from("''  \n\t\u00a0\x1cstrevmldS1.é") | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def model(path):
    return BytePairModel.parse(read_tokenizer(path))


def make_transducer(directory, entries):
    (directory / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon"))


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text("' \nsrevl."), min_size=1, max_size=4))
def test_word_boundaries_match_reference_pre_tokenizer(library, texts):
    code_points = to_code_points(pa.array(texts))
    expected = [
        text_offset + start
        for text_offset, text in zip(code_points.offsets, texts)
        for _, (start, _) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert np.flatnonzero(WordSplitter().starts(code_points)).tolist() == expected


@settings(deadline=None)
@given(st.text("aaeehlnrstéя", min_size=1, max_size=60))
def test_merged_token_ids_match_reference_tokenizer(library, model, word):
    assert model.merge(word.encode()) == library.encode(word).ids


SHORT_WORDS = st.text("ab\x00", max_size=4).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(SHORT_WORDS, st.lists(st.integers(0, 2), max_size=3)),
    st.lists(SHORT_WORDS),
)
def test_transducer_lookup_matches_lexicon_entries(
    tmp_path_factory, entries, extra_words
):
    lookup_words = [*entries, *extra_words]
    lexicon = make_transducer(tmp_path_factory.mktemp("lexicon"), entries)
    is_known, ids = lexicon.look_up(RaggedArray.of_lists(lookup_words))
    assert is_known.tolist() == [word in entries for word in lookup_words]
    assert ids.to_lists().to_pylist() == [
        entries.get(word, []) for word in lookup_words
    ]


def test_transducer_shares_arcs_for_common_suffixes(tmp_path):
    suffixes = {b"ed": 100, b"ing": 101}
    entries = {
        bytes([stem]) + suffix: [stem, token_id]
        for stem in range(50)
        for suffix, token_id in suffixes.items()
    }
    assert (
        len(make_transducer(tmp_path, entries).keys) == 50 + len("ed") + len("ing") + 1
    )


def test_token_digests_match_reference_tokenizer(spark, small, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        compute_digests(*row)
        for row in read_stored_rows(small, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.token_digests(spark, small)) == expected


@pytest.mark.parametrize(
    "lexicon_rows", [EDGE_CASE_ROWS, []], ids=["own words", "empty lexicon"]
)
def test_encode_decode_round_trips_edge_cases(spark, path, library, lexicon_rows):
    codec = bpe.build_codec(
        make_documents_df(spark, lexicon_rows), path, lexicon_words=500
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    expected = [
        (doc_id, text or "", library.encode(text or "").ids, "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "decoded", "ids", "given")
    ) == sort_rows(expected)
    assert bpe.encode(make_documents_df(spark, []), codec).count() == 0


def test_decode_handles_invalid_ids_and_partial_characters(spark, path, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    rows = [(1, None), (2, [None, -1, 64, 10**6]), (3, [*partial_char_ids, 64])]
    codec = bpe.build_codec(make_documents_df(spark, []), path)
    decoded_df = bpe.decode(
        literal_rows(spark, rows, "n int, ids array<int>"), codec
    ).drop("ids")
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "a"),
        (3, library.decode([*partial_char_ids, 64])),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel.parse(
            read_tokenizer(resolve_tokenizer_path(queries.WORD_TOKENIZER))
        )
