"""Aggregate tables that update incrementally without rescanning previously processed rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from skyledger.schema.spec import TableSpec
from skyledger.sources.environment import Draft


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table of measures per key. `merge` maps each measure to its aggregate, e.g. sum or max."""

    spec: TableSpec
    merge: Mapping[str, Callable[[str], Column]]

    def add(self, draft: Draft, contributions: DataFrame) -> None:
        """Merge in rows that have the table's columns, writing only the affected keys."""
        keys = self.spec.keys
        batch_aggregates = self._merged(contributions.dropna(subset=keys))
        if draft.has_files(self.spec.name):
            existing_aggregates = draft.read(self.spec.name).join(
                batch_aggregates, keys, "left_semi"
            )
            draft.upsert(
                self.spec,
                self._merged(existing_aggregates.unionByName(batch_aggregates)),
            )
        else:
            draft.replace(self.spec, batch_aggregates)

    def _merged(self, df: DataFrame) -> DataFrame:
        measures = (agg_func(name).alias(name) for name, agg_func in self.merge.items())
        return df.groupBy(self.spec.keys).agg(*measures)
