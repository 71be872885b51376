"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.plans.repairs import quarantine_invalid_rows
from skyledger.schema.tables import LINKED_TABLES
from skyledger.sources.exports import Exports
from skyledger.sources.files import Location
from skyledger.sources.trial import create_trial_environment
from skyledger.streaming import expected
from skyledger.streaming.follow import COMPACT_SETTING, process_new_files, start
from skyledger.streaming.jobs import STREAM_JOBS
from skyledger.writes import expected as batch_expected
from tests.building import timestamp_at, call, write_stream_file, publish_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.messy import IDS, make_messy_tables


def stream_in_batches(spark, messy, input_dir, job_name):
    """Stream the shuffled log in three micro-batches, restarting the query before the last."""
    job = STREAM_JOBS[job_name]
    env = create_trial_environment(Exports(spark, messy), *LINKED_TABLES)
    rows = make_messy_tables()[job.source.name]
    write_stream_file(input_dir, job.source.name, rows[0::3])
    partial_df = process_new_files(
        job,
        env,
        write_stream_file(input_dir, job.source.name, rows[1::3]),
        files_per_batch=1,
    )
    final_df = process_new_files(
        job, env, write_stream_file(input_dir, job.source.name, rows[2::3])
    )
    assert env.manifest.marks[f"last batch of {job_name}"] == 2
    return env, partial_df, final_df


@pytest.mark.parametrize(
    "name",
    [
        "procedure_calls",
        "order_status",
        "available_seats",
        "feedback_summary",
        "maintenance_status",
        "call_rates",
        "booking_sessions",
        "discount_then_cancel",
    ],
)
def test_handles_late_and_duplicate_rows_across_batches(
    spark, messy, tmp_path, tiny_slices, name
):
    _, _, result_df = stream_in_batches(spark, messy, tmp_path, name)
    assert_matches_sql(result_df, getattr(expected, f"STREAM_{name.upper()}"), messy)


def test_streamed_discounts_keep_one_audit_row_per_accepted_call(
    spark, messy, tmp_path
):
    env, _, result_df = stream_in_batches(spark, messy, tmp_path, "discounts")
    assert_matches_sql(result_df, expected.STREAM_APPLY_DISCOUNT, messy)

    audit_df = env.read("order_audit_log")
    expected_sql = (
        f"SELECT * EXCLUDE (audit_id) FROM ({batch_expected.APPLY_DISCOUNT_AUDIT})"
    )
    assert_matches_sql(audit_df.drop("audit_id"), expected_sql, messy)
    assert audit_df.select("audit_id").distinct().count() == audit_df.count()
    rejected_df = env.read("rejected_calls").select("seq", "order_id", "code", "reason")
    assert_matches_sql(rejected_df, batch_expected.APPLY_DISCOUNT_REJECTS, messy)


def test_streamed_orders_get_unique_stable_ids(spark, messy, tmp_path):
    _, partial_df, result_df = stream_in_batches(
        spark, messy, tmp_path, "order_inserts"
    )
    expected_sql = f"SELECT * EXCLUDE (order_id) FROM ({expected.STREAM_INSERT_ORDERS})"
    assert_matches_sql(result_df.drop("order_id"), expected_sql, messy)
    ids_by_seq = dict(collect_sorted_rows(result_df.select("seq", "order_id")))
    assert len(set(ids_by_seq.values())) == len(ids_by_seq)
    assert min(ids_by_seq.values()) > max(IDS["order_id"])
    assert (
        set(collect_sorted_rows(partial_df.select("seq", "order_id")))
        < ids_by_seq.items()
    )


def test_ingested_calls_are_deduplicated_and_partitioned_by_day(spark, messy, tmp_path):
    env, _, result_df = stream_in_batches(spark, messy, tmp_path, "call_ingest")
    assert_matches_sql(result_df, expected.STREAM_INGEST_CALLS, messy)
    assert all("/call_day=2024-" in file for file in result_df.inputFiles())
    unknown_calls_sql = (
        "SELECT DISTINCT * FROM procedure_calls WHERE procedure_name = 'Apply_Discount'"
    )
    assert_matches_sql(env.read("unknown_calls"), unknown_calls_sql, messy)


def test_late_order_merges_two_sessions(env, tmp_path):
    def process_orders(*minute_offsets):
        orders = [
            {"order_id": m, "customer_id": 7, "order_date": timestamp_at(minutes=m)}
            for m in minute_offsets
        ]
        input_dir = write_stream_file(tmp_path / "inbox", "flight_order", orders)
        sessions_df = process_new_files(STREAM_JOBS["booking_sessions"], env, input_dir)
        return collect_sorted_rows(sessions_df.select("session_start", "order_count"))

    assert process_orders(0, 60, 91) == [
        (timestamp_at(), 1),
        (timestamp_at(minutes=60), 1),
        (timestamp_at(minutes=91), 1),
    ]
    assert process_orders(30) == [(timestamp_at(), 3), (timestamp_at(minutes=91), 1)]


@pytest.mark.parametrize("is_published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_publish(
    env, tmp_path, monkeypatch, is_published
):
    job = STREAM_JOBS["call_rates"]
    original_publish = Location.publish_text
    input_dir = write_stream_file(
        tmp_path / "inbox", "procedure_calls", [call(1, "any"), call(1, "any")]
    )

    def fail_on_first_batch(location, text):
        is_first_batch = "batch 0" in text
        if is_published or not is_first_batch:
            original_publish(location, text)
        if is_first_batch:
            raise RuntimeError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "publish_text", fail_on_first_batch)
        process_new_files(job, env, input_dir)
    assert collect_sorted_rows(
        process_new_files(job, env, input_dir).select("deliveries", "call_count")
    ) == [(2, 1)]


def test_feedback_summary_excludes_rows_quarantined_between_batches(env, tmp_path):
    publish_tables(
        env, customer_account=[{}], customer_feedback=[{"customer_id": 1, "rating": 9}]
    )

    def process_feedback(seq, rating):
        feedback_call = call(seq, "record_feedback", customer_id=1, rating=rating)
        input_dir = write_stream_file(
            tmp_path / "inbox", "procedure_calls", [feedback_call]
        )
        return collect_sorted_rows(
            process_new_files(STREAM_JOBS["feedback_summary"], env, input_dir)
        )

    assert process_feedback(1, rating=5) == [(1, 2, 7.0)]
    with env.change("set the bad rating aside") as draft:
        quarantine_invalid_rows(draft, [env.spec("customer_feedback")])
    assert process_feedback(2, rating=2) == [(1, 2, 3.5)]


def test_compaction_bounds_folder_and_patch_count(env, tmp_path, set_conf):
    set_conf(COMPACT_SETTING, 6)
    for seq in reversed(range(30)):
        status_call = call(
            seq, "update_order_status", order_id=1, new_status=f"at {seq}"
        )
        input_dir = write_stream_file(
            tmp_path / "inbox", "procedure_calls", [status_call]
        )
    statuses_df = process_new_files(
        STREAM_JOBS["order_status"],
        publish_tables(env, flight_order=[{}]),
        input_dir,
        1,
    )
    assert collect_sorted_rows(statuses_df) == [(1, "at 29", 29)]
    assert (
        max(
            len(table.folders + table.patches) for table in env.manifest.tables.values()
        )
        <= 7
    )


def test_two_streams_can_share_an_environment(spark, env, messy):
    log_path = f"{messy}/procedure_calls.parquet"
    job_names = ["call_ingest", "call_rates"]
    queries = [start(STREAM_JOBS[name], env, log_path) for name in job_names]
    for query in queries:
        query.awaitTermination()
    env.refresh()
    assert_matches_sql(
        STREAM_JOBS["call_ingest"].result(env), expected.STREAM_INGEST_CALLS, messy
    )
    assert_matches_sql(
        STREAM_JOBS["call_rates"].result(env), expected.STREAM_CALL_RATES, messy
    )


def test_restart_fails_when_checkpoint_is_missing(env, tmp_path):
    with env.change("as after a batch") as draft:
        draft.manifest.marks["last batch of call_rates"] = 4
    with pytest.raises(RuntimeError, match="cannot tell where it stopped"):
        process_new_files(STREAM_JOBS["call_rates"], env, str(tmp_path))
