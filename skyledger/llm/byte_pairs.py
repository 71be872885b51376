"""Byte-level BPE tokenization: pre-tokenize text into words, then merge their bytes into tokens."""

from __future__ import annotations

import json
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import tokenizers

from skyledger.llm.ragged import RaggedArray

# Suffixes that the byte-level split pattern matches as a separate word after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
UNCLASSIFIED, LETTER, NUMBER, SPACE, OTHER = range(5)
CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

# Bytes that map to their own code point in a vocabulary. The rest are remapped from U+0100 upwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class BytePairModel:
    """A BPE vocabulary and its merge rules.

    `ranks` maps a token id pair, encoded as `left * len(spellings) + right`, to its merge rank.
    `results` maps that rank to the merged token id.
    """

    spellings: RaggedArray
    byte_ids: list[int]
    ranks: dict[int, int]
    results: list[int]
    added_ids: dict[str, int]

    @classmethod
    def parse(cls, tokenizer_json: str) -> BytePairModel:
        """Parse a `tokenizers` JSON config. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token.encode() for token, idx in added_ids.items()}
        size = max(id_to_bytes) + 1
        token_bytes = RaggedArray.of_lists(
            [id_to_bytes.get(idx, b"") for idx in range(size)]
        )
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        return cls(
            token_bytes.holding(token_bytes.values.astype(np.uint8)),
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            {vocab[a] * size + vocab[b]: rank for rank, (a, b) in enumerate(merges)},
            [vocab[a + b] for a, b in merges],
            added_ids,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode a word by merging the lowest-ranked pairs, leftmost first, in O(n log n) time."""
        size = len(self.spellings)
        get_rank = self.ranks.get
        results = self.results
        end = len(word)
        ids = [self.byte_ids[byte] for byte in word]
        # Current rank of the pair starting at each position; heap entries that differ are stale.
        ranks = [get_rank(a * size + b) for a, b in zip(ids, ids[1:])] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos, left = next_pos[pos], prev_pos[pos]
            ids[removed_pos] = ranks[removed_pos] = ranks[pos] = None
            ids[pos] = merged_id = results[rank]
            next_pos[pos] = right = next_pos[removed_pos]
            prev_pos[right] = pos
            if right < end:
                ranks[pos] = rank = get_rank(merged_id * size + ids[right])
                if rank is not None:
                    heappush(heap, (rank, pos))
            if left >= 0:
                ranks[left] = rank = get_rank(ids[left] * size + merged_id)
                if rank is not None:
                    heappush(heap, (rank, left))
        return [token for token in ids if token is not None]


class WordSplitter:
    """Vectorized pre-tokenizer that finds the byte-level pattern's word starts in a batch of texts.

    A word is a contraction, whitespace, or a run of one other character class with an optional
    leading space.
    """

    def __init__(self) -> None:
        self.classes = np.full(0x110000, UNCLASSIFIED, np.uint8)

    def starts(self, texts: RaggedArray) -> np.ndarray:
        code_points = texts.values
        count = len(texts.values)
        classes = self._classify(code_points)
        is_boundary = np.zeros(count + 1, bool)
        is_boundary[texts.offsets] = True
        is_start = np.ones(count + 1, bool)
        is_start[1:count] = classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is U+0020, it joins the next word.
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (is_start & ~is_boundary)[1:count]
        )
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        is_start |= is_boundary

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:count])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start[:count]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with `tokenizers`, whose Unicode version may not match Python's."""
        unclassified = np.unique(
            code_points[self.classes.take(code_points) == UNCLASSIFIED]
        )
        self.classes[unclassified] = OTHER
        for char_class, pattern in CLASS_PATTERNS.items():
            matcher = tokenizers.pre_tokenizers.Split(
                tokenizers.Regex(pattern), "removed", True
            )
            for run, _ in matcher.pre_tokenize_str(
                "".join(map(chr, unclassified.tolist()))
            ):
                self.classes[list(map(ord, run))] = char_class
        return self.classes.take(code_points)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = "single_word", "lstrip", "rstrip"
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options is supported"
        )
