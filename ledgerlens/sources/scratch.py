"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from ledgerlens.session import settings
from ledgerlens.sources.folders import locate

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Without this, shuffle files stay on executor disks until their plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_materializations: ContextVar[list[str]] = ContextVar("scoped_stashes")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str = "output") -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    This truncates lineage like ``checkpoint``. Downstream reads can also prune columns, and the
    planner sees the actual size instead of an estimate whose error compounds across iterations.
    Upstream shuffle files are released as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stash")
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, mode="errorifexists", compression="zstd")
    _scoped_materializations.get([]).append(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`stash`. They must not be read afterwards."""
    for df in dfs:
        _delete_materialized_path(df.sparkSession, _materialized_paths.pop(df))


def _delete_materialized_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.delete(hadoop_path, True)


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` with :func:`stash` and collect row counts in the same pass.

    The counts include the total, keyed ``rows``, and one entry per named condition.
    """
    observation = Observation()
    metrics = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    materialized_df = stash(df.observe(observation, count("*").alias("rows"), *metrics))
    return materialized_df, observation.get


@contextmanager
def stash_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the scratch tables that :func:`stash` creates in the block and delete them on exit.

    Results may lazily read these tables, so collect or write them inside the block. Yields a
    function that retains a table by transferring its ownership to the enclosing scope.
    """
    scope_paths: list[str] = []
    parent_paths = _scoped_materializations.get([])

    def retain(df: DataFrame) -> DataFrame:
        scope_paths.remove(_materialized_paths[df])
        parent_paths.append(_materialized_paths[df])
        return df

    token = _scoped_materializations.set(scope_paths)
    try:
        yield retain
    finally:
        _scoped_materializations.reset(token)
        for path in scope_paths:
            _delete_materialized_path(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use when partitioning and row order must be preserved."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
