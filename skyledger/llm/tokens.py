"""Load tokenizer files and efficiently encode whole documents with the `tokenizers` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from skyledger.llm.ragged import RaggedArray, split_words

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

MAX_CACHED_WORDS = 750_000
WORDS_PER_CALL = 256
# Delimits words in a batched call. If a word contains its token, the batch is encoded word by word.
SEPARATOR = "~"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the job, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class DocumentEncoder:
    """Encodes texts as token ids followed by an EOS id, packed as little-endian 32-bit integers.

    A tokenizer that drops whitespace and splits off punctuation encodes a word the same way in any
    context. For such tokenizers, each distinct word is encoded once per task and cached.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end = np.array([eos_id], ID_TYPE).tobytes()
        self.known: dict[bytes, bytes] = {}
        self.divider = self._ids(SEPARATOR)
        self.goes_by_word = self._can_go_by_word()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self.goes_by_word:
            encoded = self._by_word(texts)
        else:
            encoded = pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()]
            )
        return [pc.binary_join_element_wise(encoded, self.end, b"")]

    def _can_go_by_word(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str("a. b,c")]
            if pre_tokenizer
            else []
        )
        if pieces != list("a.b,c") or len(self.divider) != 1:
            return False
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([" One.  two,\tthree\r\n4 \v5\f'six'", *added_tokens])
        return self._by_word(pa.array([probe]))[0].as_py() == self._ids(probe).tobytes()

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        indices, vocabulary = split_words(_separate_punctuation(texts))
        words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self.known.get, words), object, len(words))
        cache_misses = np.flatnonzero([ids is None for ids in encoded])
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            encoded[batch] = np.fromiter(
                self._encode_words(words[batch].tolist()), object
            )
        self.known.update(zip(words[cache_misses], encoded[cache_misses]))
        token_bytes = RaggedArray.of_bytes(
            pa.array(encoded, pa.binary()).take(indices.values)
        )
        return RaggedArray(
            token_bytes.values, token_bytes.offsets[indices.offsets]
        ).to_binary()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(f" {SEPARATOR} ".encode().join(words).decode())
        ends = (np.flatnonzero(ids == self.divider) * ID_BYTES).tolist()
        if len(ends) != len(words) - 1:
            return [self._ids(word.decode()).tobytes() for word in words]
        packed = ids.tobytes()
        return [
            packed[a + ID_BYTES : b]
            for a, b in zip([-ID_BYTES, *ends], [*ends, len(packed)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between [a-z] and a following period or comma to reduce distinct words."""
    raw = RaggedArray.of_bytes(texts)
    positions = np.flatnonzero((raw.values == ord(".")) | (raw.values == ord(",")))
    prev_bytes = raw.values[positions - 1]
    positions = positions[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))]
    offsets = raw.offsets + np.searchsorted(positions, raw.offsets)
    return (
        RaggedArray(np.insert(raw.values, positions, ord(" ")), offsets)
        .to_binary()
        .view(pa.string())
    )
