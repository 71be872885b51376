"""Test when release_heap triggers garbage collection on the driver JVM."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from skyledger.llm import queries
from skyledger.session import release_heap


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in df.select("doc_id").collect()}


@pytest.mark.parametrize(
    ("master", "heap", "collections"),
    [("yarn", 600, 1), ("yarn", 400, 0), ("local[2]", 600, 0)],
)
def test_gc_runs_only_for_large_driver_heap_outside_local_mode(
    master, heap, collections
):
    session = Mock(**{"sparkContext.master": master})
    runtime = session._jvm.java.lang.Runtime.getRuntime()
    runtime.totalMemory.return_value, runtime.maxMemory.return_value = heap, 1_000
    release_heap(session)
    assert runtime.gc.call_count == collections
