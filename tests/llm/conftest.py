from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from skyledger.sources import scratch


@pytest.fixture(scope="session")
def small(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir: Path) -> str:
    """Return the path of a dataset with enough labelled documents to test classifier accuracy."""
    return str(data_dir / "sf0.1")


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each intermediate result materialized during a test."""
    plans, original_write = [], scratch._written

    def write_spy(df: DataFrame, path: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_written", write_spy)
    return plans


@pytest.fixture
def written_tables(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Capture materialized intermediate DataFrames, readable until their scratch scope exits."""
    tables, original_write = [], scratch._written

    def write_spy(df: DataFrame, path: str) -> DataFrame:
        tables.append(original_write(df, path))
        return tables[-1]

    monkeypatch.setattr(scratch, "_written", write_spy)
    return tables
