"""Join, merge and compare keyed tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.text import quote
from skyledger.session import shuffle_partitions

# Keys that differ only in their low bits form a cluster. The number collected is capped.
KEY_CLUSTER_BITS = 16
MAX_KEY_CLUSTERS = 4_096
MAX_KEY_RANGES = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or null if none is."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` per key. Partial aggregation reduces hot keys."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(F.max_by(values, order_col).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join parents to children, tolerating a skewed join key in `children`.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner
    join, which it can split, with the unmatched parents.
    """
    unmatched = parents.join(children.select(key).distinct(), key, "left_anti")
    return union_all([parents.join(children, key), unmatched])


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting hot keys across all tasks.

    Rows are hashed into salt buckets by `salt_by`. Each key is looked up once per bucket it occurs
    in, which avoids replicating the whole lookup table.
    """
    num_buckets = F.lit(4 * shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_lot", F.pmod(F.xxhash64(salt_by), num_buckets))
    salted_lookup = salted.select(key, "_lot").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_lot"], "left").drop("_lot")


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter that matches a superset of the integer keys in `df`.

    The key range is split at its widest gaps, so that a few outliers don't force a scan of
    everything in between.
    """
    keys = df.select(key).dropna()
    min_max = (F.min(key), F.max(key))
    clusters = keys.groupBy(F.shiftright(key, KEY_CLUSTER_BITS)).agg(*min_max)
    ranges = sorted(cluster[1:] for cluster in clusters.take(MAX_KEY_CLUSTERS + 1))
    if not ranges:
        return F.lit(False)
    if len(ranges) > MAX_KEY_CLUSTERS:
        ranges = keys.agg(*min_max).collect()
    gaps = [(prev_max, next_min) for (_, prev_max), (next_min, _) in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
    return reduce(or_, map(F.col(key).between, bounds[::2], bounds[1::2]))


def apply_row_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], deleted_col: str
) -> DataFrame:
    """Upsert whole rows, or delete them where `deleted_col` is true. Expects one change per key."""
    unchanged = target.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.unionByName(
        changes.where(~F.col(deleted_col)).select(target.columns)
    )


def upsert_columns(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the columns present in `updates`, including nulls, and preserve the others."""
    packed_updates = updates.select(
        key, F.struct(*updates.drop(key).columns).alias("_incoming")
    )
    has_update = F.col("_incoming").isNotNull()
    merged = {
        name: F.when(has_update, F.col("_incoming")[name]).otherwise(F.col(name))
        for name in updates.columns
        if name != key
    }
    return (
        target.join(packed_updates, key, "full_outer")
        .withColumns(merged)
        .select(target.columns)
    )


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys 'added', 'removed' or 'changed' between versions, with the changed columns.

    Only columns present in both versions are compared, using null-safe equality.
    """
    common_cols = [
        name for name in before.columns if name in after.columns and name != key
    ]
    joined = before.select(key, F.struct(*common_cols).alias("old")).join(
        after.select(key, F.struct(*common_cols).alias("new")), key, "full_outer"
    )
    old, new = F.col("old"), F.col("new")
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in common_cols}
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined.select(
        key,
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", changed_cols).alias("changed_columns"),
    ).where((F.col("change_kind") != "changed") | F.col("changed_columns").isNotNull())


def checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Check by checksum that two DataFrames have the same columns and rows, including duplicates.

    The checksum is a sum of 64-bit row hashes, so it needs no shuffle and ignores row order.
    """

    def compute_checksum(df: DataFrame) -> Row:
        values = [F.col(quote(name)) for name in df.columns]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
        return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()

    return left.dtypes == right.dtypes and compute_checksum(left) == compute_checksum(
        right
    )
