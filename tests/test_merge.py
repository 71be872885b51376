"""Tests for table checksums, row diffs, key range filters and upserts."""

from __future__ import annotations

import pytest

from skyledger.operators.merge import (
    diff_rows,
    build_key_range_filter,
    upsert_columns,
    checksums_match,
)
from skyledger.sources.values import literal_rows
from tests.comparing import collect_sorted_rows

DDL = "id int, a int, b int"
ROWS = [(1, 5, None), (2, None, None), (2, None, None)]


@pytest.mark.parametrize(
    ("other", "expected"),
    [
        pytest.param(ROWS[::-1], True, id="another order"),
        pytest.param(ROWS[:1], False, id="a pair of repeats fewer"),
        pytest.param([(1, None, 5), *ROWS[1:]], False, id="a null elsewhere"),
    ],
)
def test_checksums_match(spark, other, expected):
    assert (
        checksums_match(literal_rows(spark, ROWS, DDL), literal_rows(spark, other, DDL))
        == expected
    )


def test_diff_distinguishes_null_values_from_missing_row(spark):
    before_df = literal_rows(spark, [(1, None, None), (2, None, None), (3, 1, 1)], DDL)
    after_df = literal_rows(
        spark, [(2, None, None), (3, None, 2), (4, None, None)], DDL
    )
    assert collect_sorted_rows(diff_rows(before_df, after_df, "id")) == [
        (1, "removed", None),
        (3, "changed", "a,b"),
        (4, "added", None),
    ]


@pytest.mark.parametrize("count", [0, 1, 100, 5_000])
def test_key_range_filter_matches_all_sparse_keys(spark, count):
    keys_df = spark.range(count).selectExpr("explode(array(xxhash64(id), NULL)) AS id")
    assert keys_df.where(build_key_range_filter(keys_df, "id")).count() == count


def test_outlier_keys_do_not_widen_pushed_down_ranges(spark, tmp_path, capsys):
    spark.range(1_000_000).write.parquet(path := str(tmp_path / "table"))
    keys_df = literal_rows(
        spark, [(-(2**63),), (7,), (900_000,), (900_009,), (2**63 - 1,)], "id long"
    )
    filtered_df = spark.read.parquet(path).where(build_key_range_filter(keys_df, "id"))
    filtered_df.explain()
    assert "PushedFilters: [Or(" in capsys.readouterr().out
    assert filtered_df.count() == 11


def test_upsert_overwrites_with_null_and_preserves_omitted_columns(spark):
    target_df = literal_rows(spark, [(1, 1, 1), (2, 2, 2)], DDL)
    source_df = literal_rows(spark, [(2, None), (3, 3)], "id int, a int")
    assert collect_sorted_rows(upsert_columns(target_df, source_df, "id")) == [
        (1, 1, 1),
        (2, None, 2),
        (3, 3, None),
    ]
