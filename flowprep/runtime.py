"""Spark session defaults, job output folders and execution helpers."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flowprep.sources.folders import Folder

# Settings that only take effect when a session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job builds and compiles dozens of wide queries; these two settings reduce that overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Settings that the readers apply unless the session already sets them.
SESSION_DEFAULTS = {
    # Whole-stage codegen over 80 columns emits methods so large that the JIT compiles them late or, above
    # 8,000 bytes, not at all.
    "spark.sql.codegen.maxFields": "64",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming deduplication state holds every event id seen, so it must stay off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 250_000
SMALL_TASKS = 32
MAX_CONCURRENT_ACTIONS = 16

# Marker file that records which job owns an output folder.
OWNER_FILE = "_flowprep_job"

_lock = threading.RLock()
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``SESSION_DEFAULTS`` without overriding existing session settings."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def pin_file_splits(spark: SparkSession) -> None:
    """Make file splits deterministic across scans, so that a row can be identified by its position in the scan.

    By default Spark sizes splits from the current core count, which changes as executors are added or removed.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="flowprep-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir)


def prepare_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new subfolder of the shared folder.

    A rerun overwrites its previous outputs. To avoid overwriting unrelated data, ``output_dir`` must be new,
    empty or last used by the same job.
    """
    if output_dir is None:
        return get_shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex[:12]}"
    folder = Folder(spark, str(output_dir))
    if not folder.names():
        folder.write_json(OWNER_FILE, job_name)
    elif folder.find_json(OWNER_FILE) != job_name:
        raise FileExistsError(
            f"{output_dir} holds files that {job_name} didn't write; choose a new or empty folder"
        )
    return folder


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder. It keeps its partitioning and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in order."""
    with ThreadPoolExecutor(
        max_workers=min(max_workers, MAX_CONCURRENT_ACTIONS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_tables(folder: Folder, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Write several Parquet tables concurrently and return a DataFrame for each written table."""
    return run_concurrently(
        folder.spark,
        *(partial(folder.write_table, name, df) for name, df in tables.items()),
    )


def compute_task_count(n_rows: int, min_rows: int = MIN_ROWS_PER_TASK) -> int:
    """Return the task count: one per ``min_rows`` up to ``SMALL_TASKS``, or more if needed to fit in memory.

    Trained models depend on how rows are partitioned, so the count must be independent of cluster size.
    """
    return max(
        1,
        min(SMALL_TASKS, math.ceil(n_rows / min_rows)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_sources(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        folder, name = (
            prepare_job_folder(spark, "package"),
            f"{__package__}-{uuid.uuid4().hex[:12]}.zip",
        )
        folder.write_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(name))
        _shipped_contexts.add(spark.sparkContext)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
