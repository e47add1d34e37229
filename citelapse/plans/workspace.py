"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics. Each process uses its own subdirectory and deletes only the paths it generated.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citelapse.plans.settings import session_settings
from citelapse.sources.folders import resolve_path
from citelapse.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_PROCESS_FOLDER = f"citelapse-{uuid.uuid4().hex}"
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="citelapse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Generate a unique, unused path in this process's workspace."""
    path = f"{shared_folder(spark)}/{_PROCESS_FOLDER}/{name}-{uuid.uuid4().hex}"
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    return path


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a table and clean up the shuffle files used to compute it.

    Spark otherwise keeps them until garbage collection, so they accumulate across loop iterations.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(rows, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the workspace and return the stored table."""
    path = scratch_path(rows.sparkSession, "table")
    table = save_table(rows, path)
    _table_paths[table] = path
    return table


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with temporary_tables(spark):
        table = save_table(compute(*args), path)
    _table_paths[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``. No-op for other DataFrames."""
    if table in _table_paths:
        _delete_path(table.sparkSession, _table_paths.pop(table))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all workspace paths that this thread created inside the block.

    Results read lazily from these tables, so save them elsewhere before the block exits.
    """
    paths = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            _delete_path(spark, path)


def _delete_path(spark: SparkSession, workspace_path: str) -> None:
    file_system, resolved_path = resolve_path(spark, workspace_path)
    file_system.delete(resolved_path, True)
