"""Vectorized extraction of words, characters and hashed n-grams into flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Symbols per block when hashing n-grams, which limits memory overhead on very long texts.
_BLOCK_SIZE = 2**15


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        values = np.fromiter(chain.from_iterable(rows), np.int32)
        return cls.of_sizes(values, [len(row) for row in rows])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.of_sizes(values, np.concatenate([part.sizes for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row lengths and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        indices = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        return RaggedArray(self.values[indices], offsets)

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value with the row of `table` at that index."""
        gathered = table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's word indices along with the vocabulary."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    encoded = words.dictionary_encode()
    indices = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(split).to_numpy()
    )
    return indices.where(pc.binary_length(words).to_numpy() > 0), encoded.dictionary


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each word."""
    indices, vocabulary = split_words(texts)
    return indices.holding(hash_strings(vocabulary)[indices.values])


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(hashes, np.uint64, len(strings))


def to_code_points(texts: pa.Array) -> RaggedArray:
    joined = RaggedArray.of_bytes(texts).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return RaggedArray.of_sizes(code_points, pc.utf8_length(texts).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def hash_ngrams(symbols: RaggedArray, orders: Sequence[int], bits: int) -> RaggedArray:
    """Hash n-grams of the given orders into 2**bits buckets and return each row's distinct buckets."""
    key_type = np.uint32 if len(symbols) << bits < 2**32 else np.uint64
    row_keys = np.arange(len(symbols) + 1, dtype=key_type) << key_type(bits)
    symbol_rows = np.repeat(row_keys[:-1], symbols.sizes)
    keys_by_block = [row_keys[:0]]
    for start in range(0, len(symbol_rows), _BLOCK_SIZE):
        span = slice(start, start + _BLOCK_SIZE + max(orders) - 1)
        block = symbols.values[span].astype(np.uint64)
        block_rows = symbol_rows[span]
        hashes, keys = np.ones_like(block), [row_keys[:0]]
        for order in range(1, min(max(orders), len(block)) + 1):
            count = len(block) - order + 1
            hashes = (hashes[:count] + block[order - 1 :]) * _GOLDEN_RATIO_64
            if order in orders:
                buckets = (hashes >> np.uint64(64 - bits)).astype(key_type)
                keys.append(
                    (block_rows[:count] | buckets)[
                        block_rows[:count] == block_rows[order - 1 :]
                    ]
                )
        keys_by_block.append(_sorted_unique(np.concatenate(keys)))
    keys = _sorted_unique(np.concatenate(keys_by_block), is_nearly_sorted=True)
    return RaggedArray(
        (keys & key_type(2**bits - 1)).astype(np.int32), np.searchsorted(keys, row_keys)
    )


def _sorted_unique(values: np.ndarray, is_nearly_sorted: bool = False) -> np.ndarray:
    """Like `np.unique`, but sorts in place, which is several times faster for integers."""
    values.sort(kind="stable" if is_nearly_sorted else None)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
