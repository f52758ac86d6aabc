"""Scratch space on the cluster's shared storage."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.session import is_local, overridden
from orderloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_made")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/orderloom-{app_id}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out: str | None, job: str) -> str:
    """Return a job's output folder: `<out>/<job>`, or a new scratch path for a one-off run."""
    return f"{out}/{job}" if out else new_scratch_path(spark, job)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet to the shared folder and read them back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the data if and only if it is below the broadcast
    threshold. The folder is deleted when the enclosing `scratch_scope` exits or, without one,
    when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path)
    _register_for_cleanup(spark, path, _scratch_paths.get(None))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the folders that `materialize` created inside the block.

    Results computed in the block must be written or collected before it exits, or passed to the
    yielded function, which materializes them in the parent scope.
    """
    parent_paths = _scratch_paths.get(None)
    scope_paths: list[str] = []

    def materialize_in_parent(rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        _register_for_cleanup(spark, scope_paths.pop(), parent_paths)
        return materialized_df

    token = _scratch_paths.set(scope_paths)
    try:
        yield materialize_in_parent
    finally:
        _scratch_paths.reset(token)
        for path in scope_paths:
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes each step's shuffle files once its output is written."""
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS), scratch_scope(
        spark
    ) as materialize_in_parent:
        yield materialize_in_parent


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's scratch scope and return their results."""
    with ThreadPoolExecutor() as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def _register_for_cleanup(
    spark: SparkSession, path: str, scope_paths: list[str] | None
) -> None:
    if scope_paths is None:
        fs, hadoop_path = files.locate(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scope_paths.append(path)
