"""Tests that joins between writes and the timeline lead with the high-cardinality join key."""

from __future__ import annotations

import re

from skyledger.sources import scratch
from skyledger.writes import queries


def test_timeline_joins_sort_by_seq_first(spark, messy, set_conf, monkeypatch, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    original_write = scratch._written
    monkeypatch.setattr(
        scratch, "_written", lambda df, path: df.explain() or original_write(df, path)
    )
    queries.replay_write_logs(spark, messy).explain()
    join_keys = re.findall(
        r"SortMergeJoin \[(\w+)#\w+, (\w+)#\w+\]", capsys.readouterr().out
    )
    assert [keys for keys in join_keys if "is_call" in keys] == [("seq", "is_call")] * 4
