"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from taxaloom.errors import MissingInput
from taxaloom.sources.location import Location

MAX_BROADCAST_BYTES = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_session_lock = threading.RLock()
_cleanup_users: Counter[SparkSession] = Counter()
_shipped_applications: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    If there is none, a local session gets a temporary folder that lasts as long as the process. On a
    cluster that would not be shared between machines, so the setting is required there.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MissingInput(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="taxaloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, for reuse or iteration.

    Unlike a checkpoint, Parquet supports column pruning and has a known size. A checkpoint inherits
    its plan's size estimate, which misleads join planning and compounds with every iteration.
    `options` are passed to the Parquet writer.
    """
    return _write_table(rows, options or {})[0]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory. Unlike `materialise`, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    with _session_lock:
        checkpoint_dir = get_shared_folder(rows.sparkSession)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialise_for_join(rows: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join, adding a broadcast hint if its files fit in `MAX_BROADCAST_BYTES`."""
    materialised_df, location = _write_table(rows, {})
    return (
        broadcast(materialised_df)
        if location.size() <= MAX_BROADCAST_BYTES
        else materialised_df
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised within the block on exit. Those DataFrames must not be used afterwards."""
    with Location(spark, get_shared_folder(spark)).temporary_child() as scope_dir:
        token = _scope_folder.set(str(scope_dir))
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each query finishes, instead of waiting for garbage collection.

    A multi-step job then only needs enough local disk for its largest step, not for all steps combined.
    """
    with _session_lock:
        externally_enabled = (
            not _cleanup_users[spark]
            and spark.conf.get(_SHUFFLE_CLEANUP, "false") == "true"
        )
        _cleanup_users[spark] += not externally_enabled
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _session_lock:
            _cleanup_users[spark] -= not externally_enabled
            if not externally_enabled and not _cleanup_users[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so Python workers can import it without installing it.

    Skipped when running from an archive, since the workers already received it through `--py-files`.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _session_lock:
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        Location(spark, path).write_bytes(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)


def _write_table(
    rows: DataFrame, options: Mapping[str, str]
) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    path = f"{_scope_folder.get() or get_shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path), Location(spark, path)
