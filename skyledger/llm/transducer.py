"""A minimal acyclic transducer from words to lists of ids, stored as a flat memory-mappable array.

Each arc consumes a byte and emits the longest common prefix of the remaining ids of all words that
follow it. Emitting as early as possible gives identical suffixes identical outputs, so they can
share states (Mihov and Maurel, 2001).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from skyledger.llm.ragged import RaggedArray

# End-of-word sentinel, outside the range of byte values.
END_LABEL = 256
NUM_LABELS = END_LABEL + 1
CELL_DTYPE = np.dtype("<u4")


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer: start state, arc count, arc keys, targets and outputs."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, key=lambda entry: entry[0][depth]):
            group = list(group)
            prefix = (
                commonprefix([ids for _, ids in group]) if group[1:] else group[0][1]
            )
            target = (
                0 if label == END_LABEL else build_state(group, depth + 1, len(prefix))
            )
            arcs.append((label, target, prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, END_LABEL), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * NUM_LABELS + arc[0] for arcs, state in states.items() for arc in arcs
    ]
    targets = [arc[1] for arcs in states for arc in arcs]
    outputs = RaggedArray.of_lists([arc[2] for arcs in states for arc in arcs])
    sections = [start, len(keys)], keys, targets, outputs.offsets, outputs.values
    return b"".join(np.array(section, CELL_DTYPE).tobytes() for section in sections)


class Transducer:
    """A compiled transducer, memory-mapped so that all processes on a host share its pages."""

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, CELL_DTYPE, mode="r"))
        self.start, num_arcs = cells[:2].tolist()
        self.keys, self.targets, offsets, ids = np.split(
            cells[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        self.outputs = RaggedArray(ids.view("<i4"), offsets.view("<i4"))

    def look_up(self, words: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Look up a batch of words. Return a known-word mask and their ids (empty if unknown)."""
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(active), self.start, CELL_DTYPE)
        labels = np.insert(
            words.values.astype(CELL_DTYPE), words.offsets[1:], END_LABEL
        )
        positions = words.offsets[active] + active
        emissions = [np.zeros((2, 0), np.int64)]
        while len(active):
            search_keys = states * NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, search_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == search_keys
            is_last = labels[positions] == END_LABEL
            has_output = has_arc & (
                self.outputs.offsets[arcs + 1] > self.outputs.offsets[arcs]
            )
            emissions.append([active[has_output], arcs[has_output]])
            is_known[active[has_arc & is_last]] = True
            remaining = np.flatnonzero(has_arc & ~is_last)
            active = active[remaining]
            positions = positions[remaining] + 1
            states = self.targets[arcs[remaining]]

        word_indices, arcs = np.concatenate(emissions, axis=1)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        sorted_arcs = arcs[np.argsort(word_indices, kind="stable")]
        paths = RaggedArray.of_sizes(
            sorted_arcs, np.bincount(word_indices, minlength=len(words))
        )
        return is_known, paths.expand(self.outputs)
