"""Validate new rows against table constraints as if inserted one at a time in `seq` order.

A batch is a DataFrame with one row per write. Validation adds `reason` (null if the write is
accepted) and the struct `new_row` (null unless it inserts a row). Id assignment then adds `new_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import ConversionResult
from skyledger.operators.constraints import any_of, violates_check, first_violated_rule
from skyledger.operators.identity import assign_identity
from skyledger.operators.merge import build_key_range_filter, union_all
from skyledger.schema.spec import TableSpec
from skyledger.sources.environment import Snapshot
from skyledger.sources.scratch import materialize


class VisibleRows:
    """The rows visible to a write: stored rows plus those inserted earlier in the same batch."""

    def __init__(self, snapshot: Snapshot):
        self.stored = snapshot
        self._inserted: dict[str, DataFrame] = {}
        self._narrowed: dict[str, DataFrame] = {}

    def add(
        self, spec: TableSpec, writes_with_ids: DataFrame, visible_after: str = "seq"
    ) -> None:
        """Make each new row visible to writes with `seq` above `visible_after`, or all if null."""
        after_seq = F.col(visible_after).alias("_visible_after")
        self._inserted[spec.name] = build_new_rows(writes_with_ids, spec, after_seq)

    def narrow(self, table: str, writes: DataFrame) -> None:
        """Materialize the stored rows the writes reference, in one scan of their key ranges."""
        key = self.stored.spec(table).key
        in_range = build_key_range_filter(writes, key)
        rows_in_range = self.stored.read(table).where(in_range)
        referenced_keys = writes.select(key).distinct()
        self._narrowed[table] = materialize(
            rows_in_range.join(referenced_keys, key, "left_semi")
        )

    def rows(self, table: str) -> DataFrame:
        """Return the stored table, or its narrowed subset, plus all rows inserted by the batch."""
        stored_rows = (
            self._narrowed[table]
            if table in self._narrowed
            else self.stored.read(table)
        )
        stored_rows = stored_rows.withColumn(
            "_visible_after", F.lit(None).cast("bigint")
        )
        return (
            union_all([stored_rows, self._inserted[table]])
            if table in self._inserted
            else stored_rows
        )

    def lookup(
        self,
        writes: DataFrame,
        table: str,
        join_key: Column,
        output_col: str,
        columns: Sequence[str] = (),
        by: str | None = None,
        named_in: DataFrame | None = None,
    ) -> DataFrame:
        """Add the struct `output_col` from the row whose key or unique column `by` is `join_key`.

        The matched row may be inserted after the write; check with `is_visible`. A left join would
        shuffle all keys of a large table. If `named_in` (the writes before any join) is given, the
        table is first semi-joined to its join keys, which Spark broadcasts if there are few.
        """
        by = by or self.stored.spec(table).key
        matched_row = F.struct("_visible_after", *columns).alias(output_col)
        lookup_rows = self.rows(table).select(F.col(by).alias("_match"), matched_row)
        if named_in is not None:
            referenced_keys = named_in.select(join_key.alias("_match")).distinct()
            lookup_rows = lookup_rows.join(referenced_keys, "_match", "left_semi")
        return writes.join(lookup_rows, join_key == F.col("_match"), "left").drop(
            "_match"
        )


def is_visible(matched_row: Column) -> Column:
    """Return whether a lookup matched a row that exists at the time of the write."""
    after_seq = matched_row["_visible_after"]
    return matched_row.isNotNull() & (after_seq.isNull() | (after_seq < F.col("seq")))


def validate_writes(
    writes: DataFrame,
    spec: TableSpec,
    values: Mapping[str, ConversionResult],
    visible: VisibleRows,
    malformed: Column | bool = False,
) -> DataFrame:
    """Validate each write's row against the table's constraints and report the first violation.

    Uniqueness is checked last so that a row rejected for another reason never blocks a valid one.
    """
    candidates = unjoined_writes = writes.withColumns(
        {
            "new_row": F.struct(
                *(converted.value.alias(n) for n, converted in values.items())
            ),
            "_misfit": any_of(
                [converted.problem.isNotNull() for converted in values.values()]
            ),
        }
    )
    row = F.col("new_row")
    fk_violations = []
    for column in spec.foreign_keys:
        parent_col = f"_parent_by_{column.name}"
        candidates = visible.lookup(
            candidates,
            column.parent,
            row[column.name],
            parent_col,
            named_in=unjoined_writes,
        )
        fk_violations.append(
            row[column.name].isNotNull() & ~is_visible(F.col(parent_col))
        )

    reason = first_violated_rule(
        {
            "malformed": F.lit(malformed),
            "type": F.col("_misfit"),
            "not_null": any_of(
                [row[c.name].isNull() for c in spec.value_columns if c.required]
            ),
            "check": any_of(
                [violates_check(check, row[check.column]) for check in spec.checks]
            ),
            "foreign_key": any_of(fk_violations),
        }
    )
    validated = candidates.select(*writes.columns, "new_row", reason.alias("reason"))
    if spec.unique:
        validated = _reject_duplicates(
            validated, spec.unique, visible.stored.read(spec.name)
        )
    return validated.withColumn("new_row", F.when(F.col("reason").isNull(), row))


def _reject_duplicates(
    validated: DataFrame, column: str, stored_rows: DataFrame
) -> DataFrame:
    """Reject valid rows whose non-null value is already stored or used by an earlier valid row."""
    value = F.col("new_row")[column]
    is_candidate = F.col("reason").isNull() & value.isNotNull()
    first_occurrences = (
        validated.where(is_candidate)
        .groupBy(value.alias(column))
        .agg(F.min("seq").alias("seq"))
        .join(stored_rows.select(column), column, "left_anti")
        .select("seq", F.lit(True).alias("_wins"))
    )
    # Join back on `seq` to avoid skew from frequently repeated values.
    reason = F.when(is_candidate & F.col("_wins").isNull(), "unique").otherwise(
        F.col("reason")
    )
    return (
        validated.join(first_occurrences, "seq", "left")
        .withColumn("reason", reason)
        .drop("_wins")
    )


def assign_new_ids(
    validated: DataFrame, snapshot: Snapshot, table: str, order: str = "seq"
) -> DataFrame:
    """Assign the table's next ids to the new rows. Other writes keep any existing `new_id`."""
    has_new_row = F.col("new_row").isNotNull()
    with_ids = assign_identity(
        validated, "_next_id", [order], snapshot.largest_key(table), has_new_row
    )
    existing_id_cols = ["new_id"] if "new_id" in validated.columns else []
    new_id = F.coalesce("_next_id", *existing_id_cols)
    return materialize(with_ids.withColumn("new_id", new_id).drop("_next_id"))


def build_new_rows(
    writes_with_ids: DataFrame, spec: TableSpec, *extra_cols: Column
) -> DataFrame:
    """Build the table rows to insert from writes that have been assigned ids."""
    inserts = writes_with_ids.where(F.col("new_row").isNotNull())
    return inserts.select(F.col("new_id").alias(spec.key), "new_row.*", *extra_cols)
