"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from idlemast.sources.folders import ScratchDir

_SCOPED_SCRATCH_DIRS: ContextVar[list[ScratchDir]] = ContextVar("scratch_in_scope")
_SCRATCH_DIR_BY_DATAFRAME: WeakKeyDictionary[DataFrame, ScratchDir] = (
    WeakKeyDictionary()
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may do without it, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="idlemast-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job on shared storage."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/idlemast/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new scratch table on shared storage and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. Parquet also preserves column pruning and gives the planner
    accurate size statistics, so later joins broadcast the table only when it is actually small. The table is
    deleted by ``release_materialized``, when the enclosing ``scratch_scope`` exits, or otherwise on application
    exit. Pass ``spark`` to read it in a different session from the one that created ``rows``.
    """
    spark = spark or rows.sparkSession
    scratch_dir = ScratchDir(spark, f"{get_shared_dir(spark)}/idlemast")
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        scratch_dir.path
    )
    if (scoped_dirs := _SCOPED_SCRATCH_DIRS.get(None)) is None:
        scratch_dir.remove_on_exit()
    else:
        scoped_dirs.append(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _SCRATCH_DIR_BY_DATAFRAME[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the scratch table behind a ``materialize`` result. The DataFrame must not be read afterwards."""
    _SCRATCH_DIR_BY_DATAFRAME.pop(materialized_df).remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and release ``previous_df``, so that loops don't accumulate scratch tables."""
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this block on exit, so that long-running jobs don't leak storage."""
    scoped_dirs = []
    token = _SCOPED_SCRATCH_DIRS.set(scoped_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy work on small inputs, which AQE would coalesce into one task."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order. Raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
