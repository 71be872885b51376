"""Encode and decode text with byte-level BPE, producing the same ids as the `tokenizers` library.

A small number of distinct words make up most of a corpus. Spark finds the most frequent ones, and
their token ids are compiled into a transducer that every executor memory-maps. BPE merges run only
for words missing from this lexicon.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.byte_pairs import BytePairModel, WordSplitter
from skyledger.llm.frames import add_arrow_columns
from skyledger.llm.ragged import RaggedArray, to_code_points
from skyledger.llm.tokens import read_tokenizer
from skyledger.llm.transducer import Transducer, compile_transducer
from skyledger.sources.scratch import materialize, scratch_scope, distribute_file

MAX_WORD_BYTES = 48
SHORTLIST = 100.0


@dataclass(frozen=True)
class Codec:
    """A BPE model and the name of the lexicon file distributed to this application's executors."""

    model: BytePairModel
    lexicon: str


def build_codec(
    docs_df: DataFrame, tokenizer_path: str, lexicon_words: int = 100_000
) -> Codec:
    """Count words across all documents and compile the `lexicon_words` most frequent into a lexicon.

    The lexicon is only an optimization. A codec encodes any text correctly, even if built from no rows.
    """
    model = BytePairModel.parse(read_tokenizer(tokenizer_path))
    counter_factory = partial(_WordCounter, list(model.added_ids))
    batch_counts_df = add_arrow_columns(
        docs_df.select("text"),
        counter_factory,
        "words array<binary>, counts array<long>",
    )
    with scratch_scope(docs_df.sparkSession):
        word_counts_df = materialize(
            batch_counts_df.select(F.inline(F.arrays_zip("words", "counts")))
            .where(F.length("words") <= MAX_WORD_BYTES)
            .groupBy(F.col("words").alias("word"))
            .agg(F.sum("counts").alias("count"))
            .where("count > 1")
        )
        total_count = word_counts_df.agg(F.sum("count")).scalar()
        # At most SHORTLIST * lexicon_words words can meet this threshold, which bounds the top-k input.
        candidates_df = word_counts_df.where(
            F.col("count") * SHORTLIST * lexicon_words >= total_count
        )
        top_words = (
            candidates_df.orderBy(F.desc("count"), "word")
            .limit(lexicon_words)
            .toArrow()
        )
    entries = {word: model.merge(word) for word in top_words["word"].to_pylist()}
    entries |= {
        token.encode(): [token_id] for token, token_id in model.added_ids.items()
    }
    return Codec(
        model,
        distribute_file(docs_df.sparkSession, "lexicon", compile_transducer(entries)),
    )


def encode(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Add an `ids` column with each text's untruncated token ids, empty for null or empty text.

    No special tokens are inserted, but any that appear literally in the text get their own ids.
    """
    return add_arrow_columns(docs_df, partial(_Encoder, codec), "ids array<int>")


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    decode_batch = partial(_decode_token_ids, codec.model.spellings)
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return add_arrow_columns(df, lambda: decode_batch, "decoded string", ids)


class _PreTokenizer:
    """Splits texts into words, treating each added token as a single word."""

    def __init__(self, added_tokens: Iterable[str]):
        self.splitter = WordSplitter()
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )

    def split(self, texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
        """Split and dictionary-encode texts, returning per-text word indices and the distinct words."""
        # Within a text, plain-text segments alternate with added tokens.
        segment_lists = pa.array(
            map(self.added.split, texts.to_pylist()), pa.list_(pa.string())
        )
        text_offsets = segment_lists.offsets.to_numpy()
        segments = segment_lists.flatten()
        segment_positions = np.arange(len(segments)) - np.repeat(
            text_offsets[:-1], np.diff(text_offsets)
        )
        code_points = to_code_points(segments)
        is_word_start = self.splitter.starts(code_points)
        for segment_index in np.flatnonzero(segment_positions % 2):
            is_word_start[
                code_points.offsets[segment_index]
                + 1 : code_points.offsets[segment_index + 1]
            ] = False

        utf8 = RaggedArray.of_bytes(segments)
        word_offsets = np.flatnonzero(utf8.values & 0xC0 != 0x80)[is_word_start]
        words = (
            RaggedArray(utf8.values, np.append(word_offsets, len(utf8.values)))
            .to_binary()
            .dictionary_encode()
        )
        first_word_indices = np.searchsorted(word_offsets, utf8.offsets[text_offsets])
        return (
            RaggedArray(words.indices.to_numpy(), first_word_indices),
            words.dictionary,
        )


class _WordCounter(_PreTokenizer):
    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Return the whole batch's word counts in the first row, leaving the other rows empty."""
        indices, words = self.split(texts)
        offsets = pa.array([0] + [len(words)] * len(texts), pa.int32())
        counts = np.bincount(indices.values, minlength=len(words))
        return [pa.ListArray.from_arrays(offsets, values) for values in (words, counts)]


class _Encoder(_PreTokenizer):
    def __init__(self, codec: Codec):
        super().__init__(codec.model.added_ids)
        self.merge = codec.model.merge
        self.lexicon = Transducer(SparkFiles.get(codec.lexicon))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        indices, words = self.split(texts)
        in_lexicon, lexicon_ids = self.lexicon.look_up(RaggedArray.of_bytes(words))
        fallback_ids = RaggedArray.of_lists(
            list(map(self.merge, words.filter(~in_lexicon).to_pylist()))
        )
        row_indices = np.where(
            in_lexicon, np.arange(len(words)), len(words) + np.cumsum(~in_lexicon) - 1
        )
        ids = indices.holding(row_indices[indices.values]).expand(
            RaggedArray.stack([lexicon_ids, fallback_ids])
        )
        return [ids.to_lists()]


def _decode_token_ids(token_bytes: RaggedArray, id_lists: pa.Array) -> list[pa.Array]:
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = RaggedArray.of_sizes(flat_ids, pc.list_value_length(id_lists).to_numpy())
    texts = (
        ids.where((flat_ids >= 0) & (flat_ids < len(token_bytes)))
        .expand(token_bytes)
        .to_binary()
    )
    return [
        pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
    ]
