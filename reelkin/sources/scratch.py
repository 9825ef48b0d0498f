"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are written here as Parquet. This truncates their lineage, protects
against executor loss and gives the optimizer accurate size statistics. Scratch directories are deleted
when their enclosing `scratch_scope` exits, or at process exit if they were created outside a scope.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from reelkin.errors import SettingsError
from reelkin.limits import is_single_machine
from reelkin.sources.files import SharedPath

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_previous_cleanup: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_cleanup_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only on a single machine."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_single_machine(spark):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkin-"))
    return sc.getCheckpointDir()


def _create_scope(spark: SparkSession, root: str) -> SharedPath:
    return SharedPath(spark, f"{root}/reelkin-{uuid.uuid4().hex}")


@cache
def _get_root_scope(spark: SparkSession, root: str) -> SharedPath:
    scope_dir = _create_scope(spark, root)

    @atexit.register
    def cleanup_on_exit() -> None:
        with suppress(Py4JError, OSError):
            scope_dir.remove()

    return scope_dir


def new_scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_scope.get() or _get_root_scope(spark, get_checkpoint_root(spark))}/{label}-{uuid.uuid4().hex}"


def spill(table: DataFrame) -> str:
    """Write `table` as Parquet to a new scratch directory, clean up its shuffle files and return the path."""
    path = new_scratch_path(table.sparkSession)
    with freeing_shuffles(table.sparkSession):
        table.write.parquet(path)
    return path


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly write `table` to scratch storage and read it back. An already materialized table is returned as is."""
    return table if table in _folders else _read_materialized(table, spill(table))


def _read_materialized(table: DataFrame, path: str) -> DataFrame:
    materialized = table.sparkSession.read.schema(table.schema).parquet(path)
    _folders[materialized] = path
    return materialized


def row_count(df: DataFrame) -> int:
    """Return the row count of `df`. The count is cached, so the underlying data must not change."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def discard(materialized: DataFrame) -> None:
    """Delete a table returned by `materialize` once nothing depends on it, such as a previous iteration's state."""
    SharedPath(materialized.sparkSession, _folders.pop(materialized)).remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    # Concurrent threads may exit in any order. The last one to exit restores the original setting.
    with _cleanup_lock:
        _previous_cleanup.setdefault(spark, []).append(spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(SHUFFLE_CLEANUP, _previous_cleanup[spark].pop())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch directories created in the block on exit. Save or collect results before exiting."""
    scope_dir = _create_scope(spark, get_checkpoint_root(spark))
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate scratch tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark), freeing_shuffles(spark):
        table = compute()
        table.write.parquet(path)
    return _read_materialized(table, path)
