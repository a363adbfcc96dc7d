"""Manage the storage location and lifecycle of intermediate tables.

Tables are written to a per-application directory under the shared checkpoint directory. A table
is deleted when it is explicitly freed, when its enclosing ``scratch_scope`` exits, or otherwise
when the application exits. Only paths allocated by this module are ever deleted.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from waymark.session import CHECKPOINT_SETTING
from waymark.sources.filesystem import FileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_roots: dict[tuple[str, str], str] = {}
_allocated_paths: set[str] = set()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    shared_dir = _get_shared_dir(spark)
    key = spark.sparkContext.applicationId, shared_dir
    with _lock:
        if key not in _roots:
            _roots[key] = FileSystem(spark).make_scratch(shared_dir)
        path = f"{_roots[key]}/{prefix}-{uuid.uuid4().hex}"
        _allocated_paths.add(path)
    _scope.get([]).append(path)
    return path


def free_scratch(spark: SparkSession, path: str | None) -> None:
    """Delete a path returned by ``allocate_scratch_path``. Other paths are ignored."""
    with _lock:
        if path not in _allocated_paths:
            return
        _allocated_paths.remove(path)
    FileSystem(spark).remove_scratch(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Free this scope's scratch paths on exit, except those removed from the yielded list."""
    paths: list[str] = []
    token = _scope.set(paths)
    try:
        yield paths
    finally:
        _scope.reset(token)
        for path in paths:
            free_scratch(spark, path)


def adopt_scratch(path: str) -> None:
    """Register a path retained from an inner scope for cleanup when the current scope exits."""
    _scope.get([]).append(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the user configured it explicitly.

    By default, shuffle files accumulate on executor disks until the plan is garbage collected.
    """
    with _lock:
        owns_setting = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _lock:
            _cleanup_ref_counts[spark] -= owns_setting
            if owns_setting and not _cleanup_ref_counts[spark]:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
