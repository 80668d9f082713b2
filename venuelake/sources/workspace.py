"""Staging directories on the cluster's shared storage for intermediate results and trial runs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from venuelake.sources.files import HadoopPath

# Staging directories created by this process for intermediate results. Nothing else is ever deleted.
_staging_dirs: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
_step_staging_dirs: ContextVar[list[HadoopPath]] = ContextVar("folders_of_step")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="venuelake-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/venuelake/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_staging_path` and delete it on exit."""
    path = new_staging_path(spark, purpose)
    try:
        yield path
    finally:
        HadoopPath(spark, path).remove_now()


def materialize(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet to compute it once for reuse and truncate its lineage.

    The staged copy survives executor loss. Parquet allows column pruning for each consumer and gives the
    optimizer an accurate size for choosing join strategies. The copy is deleted when the application exits.
    """
    path = new_staging_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staging_dirs[staged_df] = HadoopPath(rows.sparkSession, path)
    _staging_dirs[staged_df].remove_at_exit()
    _step_staging_dirs.get([]).append(_staging_dirs[staged_df])
    return staged_df


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics during the write, without an extra Spark job."""
    observation = Observation()
    staged_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return staged_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and return the result with its row count."""
    staged_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return staged_df, metrics["count"]


def materialize_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Run a step, :func:`materialize` its output, then delete the intermediate results that the step staged."""
    step_dirs = []
    token = _step_staging_dirs.set(step_dirs)
    try:
        df = step(*args)
    finally:
        _step_staging_dirs.reset(token)
    staged_df = materialize(df)
    for directory in step_dirs:
        directory.remove_now()
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete results of :func:`materialize` early so that they do not accumulate in loops and streaming jobs."""
    for df in staged_dfs:
        _staging_dirs.pop(df).remove_now()
