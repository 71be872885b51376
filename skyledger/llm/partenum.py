"""Word shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two similar sets of known sizes differ in at most k elements. The shingle hash range is partitioned
into groups, and each group into NUM_CELLS cells. A signature hashes a set's elements in all but
NUM_OMITTED_CELLS cells of one group, with one signature per choice of cells. Changing every
signature of a group takes at least NUM_OMITTED_CELLS + 1 differences, so with g groups the two sets
share at least g * (NUM_OMITTED_CELLS + 1) - k signatures.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.ragged import RaggedArray, mix64, hash_words

NUM_CELLS = 3
NUM_OMITTED_CELLS = 1
CELL_SUBSETS = tuple(combinations(range(NUM_CELLS), NUM_CELLS - NUM_OMITTED_CELLS))


@dataclass(frozen=True)
class BandSignatures:
    """Signatures per set and size band. Side 0 is the set's own band and side 1 the band below.

    A similar set in that band shares at least `needed` of the entry's signatures. Signatures of
    empty cells carry no information, so they are omitted and counted as shared.
    """

    sets: np.ndarray
    sides: np.ndarray
    needed: np.ndarray
    signatures: RaggedArray

    def to_arrow(self, mask: np.ndarray) -> pa.Array:
        """Return a list of entries per set, which is empty for sets not selected by `mask`."""
        selected = np.flatnonzero(mask[self.sets])
        fields = (
            pa.array(self.needed[selected]),
            self.signatures.take(selected).to_lists(),
        )
        entries = pa.StructArray.from_arrays(fields, ["needed", "signatures"])
        offsets = np.searchsorted(self.sets[selected], np.arange(len(mask) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. Short texts form one shingle."""
    words = hash_words(pc.ascii_lower(texts))
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(len(words.values))
    hashes = words.values
    for shift in range(1, shingle_words):
        hashes = mix64(hashes) + np.roll(words.values, -shift) * (remaining > shift)
    is_complete = remaining >= np.repeat(
        np.minimum(words.sizes, shingle_words), words.sizes
    )
    shingles = words.holding(mix64(hashes)).where(is_complete)
    values = shingles.values
    for start, stop in pairwise(shingles.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1 : len(values)] = values[1:] != values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_signatures(shingles: RaggedArray, percent: int) -> BandSignatures:
    """Compute signatures for non-empty sets. Pairs are matched in the smaller set's size band."""
    upper_bounds = _band_upper_bounds(percent)
    sizes = shingles.sizes
    own_band, min_band = np.searchsorted(
        upper_bounds, [sizes, -(sizes * -percent // 100)]
    )
    sets, sides = np.nonzero(np.column_stack([sizes > 0, min_band < own_band]))
    bands, sizes = own_band[sets] - sides, sizes[sets]
    max_match_size = np.where(sides, upper_bounds[bands], sizes * 100 // percent)
    max_differences = (sizes + max_match_size) * (100 - percent) // (100 + percent)
    # Use slightly more groups than the band's worst case requires, so a chance match is not enough.
    groups = (
        upper_bounds[bands]
        * (100 - percent)
        * 11
        // (10 * percent * (NUM_OMITTED_CELLS + 1))
        + 2
    )

    members = shingles.take(sets)
    num_cells = np.repeat(groups * NUM_CELLS, sizes)
    first_cell = np.repeat((np.cumsum(groups) - groups) * NUM_CELLS, sizes)
    hash_prefix = (members.values >> np.uint64(40)).astype(np.int64)
    cell_sums = np.zeros(groups.sum() * NUM_CELLS, np.uint64)
    np.add.at(cell_sums, first_cell + (hash_prefix * num_cells >> 24), members.values)

    projected = np.column_stack(
        [sum(cell_sums[i::NUM_CELLS] for i in subset) for subset in CELL_SUBSETS]
    )
    tags = np.repeat(bands, groups)[:, None] * len(CELL_SUBSETS) + np.arange(
        len(CELL_SUBSETS)
    )
    hashed = mix64(projected + tags.astype(np.uint64)).view(np.int64).ravel()
    signatures = RaggedArray.of_sizes(hashed, groups * len(CELL_SUBSETS)).where(
        projected.ravel() != 0
    )
    num_empty = groups * len(CELL_SUBSETS) - signatures.sizes
    return BandSignatures(
        sets,
        sides,
        groups * (NUM_OMITTED_CELLS + 1) - max_differences - num_empty,
        signatures,
    )


def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return each band's maximum set size, spaced so similar sets are at most one band apart."""
    bounds = [1]
    while bounds[-1] < 2**31:
        bounds.append(max(bounds[-1] * 3 // 2, bounds[-1] * 100 // percent + 1))
    return np.array(bounds)
