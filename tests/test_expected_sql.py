"""Tests that each query with reference SQL returns the same result as that SQL."""

from __future__ import annotations

import pytest

from skyledger.audits import expected as audits
from skyledger.cli import get_query_registry
from skyledger.network import expected as network
from skyledger.plans import expected as plans
from skyledger.reports import expected as reports
from skyledger.reports import expected_listings as listings
from skyledger.streaming import expected as streams
from skyledger.writes import expected as writes
from tests.building import write_exports
from tests.comparing import assert_matches_sql


def build_query_cases(*modules: object) -> list:
    return [
        pytest.param(query, getattr(module, name.upper()), id=name)
        for module in modules
        for name, query in get_query_registry().items()
        if hasattr(module, name.upper())
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    build_query_cases(reports, listings, audits, plans, writes, network),
)
def test_matches_sql_on_edge_cases_with_split_hot_keys(
    spark, messy, tiny_slices, query, sql
):
    assert_matches_sql(query(spark, messy), sql, messy)


@pytest.mark.parametrize(
    ("query", "sql"), build_query_cases(reports, listings, audits, streams)
)
def test_matches_sql_on_sample_exports(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), sql, sample)


@pytest.mark.parametrize(("query", "sql"), build_query_cases(reports, audits, network))
def test_matches_sql_on_empty_tables(spark, tmp_path, query, sql):
    folder = write_exports(tmp_path)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_only_estimates_models_and_interleaved_replay_lack_reference_sql():
    queries_with_sql = {
        case.id
        for case in build_query_cases(
            reports, listings, audits, plans, writes, network, streams
        )
    }
    for name, query in get_query_registry().items():
        is_estimate = name.startswith("approx_") or ".models." in query.__module__
        assert (name in queries_with_sql) != (
            is_estimate or name == "replay_write_logs"
        ), name
