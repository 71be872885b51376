"""Materialize intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import is_local, release_heap, shuffle_partitions
from skyledger.sources.files import Location

# Stored as a Spark local property so that the threads of one job share a scope.
_SCOPE = "skyledger.scratchScope"
# When this setting is true, the session's heap is released after each materialized step.
HEAP_CLEANUP = "spark.skyledger.heapCleanup.enabled"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, in one folder per application."""
    parent = spark.sparkContext.getLocalProperty(_SCOPE) or _application_folder(spark)
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the copy is
    columnar and its size is known, so later scans can prune it and joins broadcast it only if it
    really is small. It also lets Spark split a skewed join with an aggregate, which it won't do
    while the aggregate is part of the same stage.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize rows already grouped by `key` into buckets, so joins on it avoid a shuffle."""
    spark = rows.sparkSession
    name = f"skyledger_step_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(shuffle_partitions(spark), key)
    # Bucketing requires a catalog table. The files and DataFrame stay valid after it is dropped.
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "step"))
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_and_count(
    rows: DataFrame, where: Column | bool = True
) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and the number of rows matching `where`."""
    materialized = materialize(rows)
    return materialized, materialized.where(F.lit(where)).count()


def materialize_and_check_any(
    rows: DataFrame, where: Column | bool = True
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether any row matches `where`, with no extra job.

    Matching rows are written to their own partition. An `Observation` would also work, but in
    Spark 4.1 it leaves the session unable to apply fitted ML models.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "step")
    flagged = rows.withColumn("meets_condition", F.lit(where).eqNullSafe(True))
    flagged.write.parquet(path, partitionBy="meets_condition")
    materialized = spark.read.schema(rows.schema).parquet(
        path, recursiveFileLookup=True
    )
    return materialized, Location(spark, f"{path}/meets_condition=true").exists()


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate results."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        return _written(compute(), path)


def distribute_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Distribute a file to every executor and return its name for `SparkFiles.get`.

    The source file is kept outside any scratch scope, as executors that start later also fetch it.
    """
    name = f"{label}-{uuid.uuid4().hex}"
    source_file = Location(spark, f"{_application_folder(spark)}/{name}")
    source_file.publish_bytes(content)
    spark.sparkContext.addFile(source_file.uri)
    return name


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a temporary folder for the block's intermediate results and delete it on exit.

    Commit any output before the block ends; DataFrames materialized inside are invalid afterwards.
    """
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE)
    with Location(spark, new_scratch_path(spark, "scope")).temporary_folder() as folder:
        context.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE, outer_scope)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    if rows.sparkSession.conf.get(HEAP_CLEANUP, None) == "true":
        release_heap(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/skyledger-{context.applicationId}"
