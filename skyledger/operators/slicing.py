"""Split very large groups into contiguous slices, so ordered operations run on multiple tasks.

A window partitioned by `customer_id` sends all of a travel agency's orders to one task. This module
uses a small sample to detect such skewed groups and choose slice boundaries; other groups are not
split. Results are the same for any boundaries, so the sample affects only load balancing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions

MIN_ROWS_CONFIG_KEY = "spark.skyledger.minSliceRows"
DEFAULT_MIN_ROWS = 5_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# Limits the size of the sample, the boundaries and every collected or broadcast per-slice table.
MAX_SLICES = 2**15

MIN_BIGINT = -(2**63)


@dataclass(frozen=True, eq=False)
class SliceSpec:
    """Defines how rows are grouped, sorted within each group, and split into slices.

    `order` holds non-null integer columns, sorted ascending, that are jointly unique within a
    group. Each entry in `cuts` is a slice's inclusive lower bound: the group hash followed by the
    `order` values. Groups that are not split use slice 0.
    """

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    cuts: tuple[tuple[int, ...], ...]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        min_rows: int = DEFAULT_MIN_ROWS,
    ) -> SliceSpec:
        """Sample boundaries from the data to slice, or a cheaper, similarly distributed table."""
        spark = df.sparkSession
        order = tuple(F.col(col) if isinstance(col, str) else col for col in order)
        min_sort_key = (MIN_BIGINT,) * len(order)
        # Without keys the whole table is one group, which is always treated as large.
        boundaries = set() if keys else {(0, *min_sort_key)}

        row_count = df.count()
        num_slices = min(
            row_count // int(spark.conf.get(MIN_ROWS_CONFIG_KEY, str(min_rows))),
            SLICES_PER_PARTITION * shuffle_partitions(spark),
            MAX_SLICES,
        )
        if num_slices > 1:
            sample_size = min(row_count, num_slices * SAMPLES_PER_SLICE)
            stride = sample_size // num_slices
            sampled = (
                df.select(_group_hash(keys), *order)
                .sample(sample_size / row_count, seed=0)
                .collect()
            )
            for group, members in groupby(
                sorted(map(tuple, sampled)), key=lambda point: point[0]
            ):
                points = list(members)
                if split_points := points[stride : len(points) - stride // 2 : stride]:
                    boundaries.update([(group, *min_sort_key), *split_points])
        return cls(tuple(keys), order, tuple(sorted(boundaries)))

    @property
    def splits_a_group(self) -> bool:
        return len(self.cuts) > len(self._cut_groups)

    @property
    def group_hash(self) -> Column:
        return _group_hash(self.keys)

    @property
    def is_cut(self) -> Column:
        """Whether a row belongs to one of the large groups."""
        return self.group_hash.isin(self._cut_groups)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, a slice ID that is non-decreasing in each group's sort order."""
        if not self.cuts:
            return df.withColumn("_slice", F.lit(0))
        fields = [f"part{i}" for i in range(len(self.cuts[0]))]
        point_type = f"struct<{', '.join(f'{name}: bigint' for name in fields)}>"
        point = F.struct(self.group_hash, *self.order).cast(point_type)

        def to_array_literal(boundaries: Sequence[tuple[int, ...]]) -> Column:
            # The JSON is parsed once at planning time, far faster than one literal per value.
            boundaries_json = json.dumps(
                [dict(zip(fields, boundary)) for boundary in boundaries]
            )
            return F.from_json(F.lit(boundaries_json), f"array<{point_type}>")

        # Binary search counts the boundaries at or before each row, one bit per step. Each step
        # embeds only its candidate boundaries. One projection per step keeps the search in codegen.
        df = df.withColumns({"_point": F.when(self.is_cut, point), "_slice": F.lit(0)})
        prefix_bits = F.col("_slice")
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = F.get(
                to_array_literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]), prefix_bits
            )
            next_bit = F.when(F.col("_point") >= midpoint, 1).otherwise(0)
            df = df.withColumn("_slice", 2 * prefix_bits + next_bit)
        return df.drop("_point")

    @property
    def _cut_groups(self) -> list[int]:
        return sorted({boundary[0] for boundary in self.cuts})


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
