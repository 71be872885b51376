"""Stream data into an environment, publishing one version per micro-batch.

Writes can arrive days late and must still be applied, so no job uses a watermark. Without one,
executor state would grow unbounded, so jobs store their state in the environment's tables instead.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.repairs import compact
from skyledger.schema.spec import TableSpec
from skyledger.sources.environment import ConcurrentWrite, Draft, Environment, Snapshot
from skyledger.sources.exports import read_stream_with_schema
from skyledger.sources.files import Location
from skyledger.sources.scratch import scratch_scope

COMPACT_SETTING = "spark.skyledger.batchesPerCompaction"
DEFAULT_BATCHES_PER_COMPACTION = 24


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's source, micro-batch handler and result query.

    `prepare` initializes the job's own tables from the stored tables if they don't exist yet.
    """

    name: str
    source: TableSpec
    apply: Callable[[Draft, DataFrame], None]
    result: Callable[[Snapshot], DataFrame]
    prepare: Callable[[Draft], None]


def start(
    job: StreamJob,
    env: Environment,
    path: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a job on the files at `path`. Without an `interval`, stop after all available files.

    Each batch ID is published atomically with the batch's changes. This keeps processing idempotent
    when Spark replays the last batch after a restart. Tables are periodically compacted before a
    batch to limit the number of accumulated directories and upserts.
    """
    checkpoint = f"{env.root}/streams/{job.name}"
    last_batch_key = f"last batch of {job.name}"
    env.refresh()
    if (
        last_batch_key in env.manifest.marks
        and not Location(env.spark, checkpoint).exists()
    ):
        raise RuntimeError(
            f"{checkpoint} is gone, so {job.name} cannot tell where it stopped"
        )
    _publish_with_retry(env, f"prepare {job.name}", job.prepare)
    batches_per_compaction = int(
        env.spark.conf.get(COMPACT_SETTING, str(DEFAULT_BATCHES_PER_COMPACTION))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def apply_once(draft: Draft) -> None:
            if batch_id > draft.manifest.marks.get(last_batch_key, -1):
                if batch_id and batch_id % batches_per_compaction == 0:
                    compact(draft, list(draft.manifest.tables))
                job.apply(draft, batch)
                draft.manifest.marks[last_batch_key] = batch_id

        batch_env = Environment(batch.sparkSession, env.root)
        _publish_with_retry(batch_env, f"{job.name} batch {batch_id}", apply_once)

    stream = read_stream_with_schema(env.spark, path, job.source, files_per_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def process_new_files(
    job: StreamJob, env: Environment, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the job on all unprocessed files and return its result."""
    query = start(job, env, path, files_per_batch)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    env.refresh()
    return job.result(env)


def _publish_with_retry(
    env: Environment, description: str, apply_changes: Callable[[Draft], None]
) -> None:
    """Apply and publish changes, retrying on the latest version after a write conflict."""
    while True:
        with suppress(ConcurrentWrite), scratch_scope(env.spark):
            with env.change(description) as draft:
                apply_changes(draft)
            return
        env.refresh()
