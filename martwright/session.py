"""SparkSession configuration, shared checkpoint storage and concurrent job submission."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from urllib.parse import urlparse
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write options for tables and staging data. Most of their bytes are random IDs, which Spark's
# default codec (Snappy) cannot compress because it only encodes repeated sequences.
WRITE_OPTIONS = {"compression": "zstd"}

# These settings affect performance and skew handling, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when AQE finds one side's partitions small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reuse generated code across a run's hundreds of stages and its streaming query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Reduce debugging and UI overhead, which can exceed the cost of a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_CONF_OVERRIDE_LOCK = threading.Lock()
_SHIP_PACKAGE_LOCK = threading.Lock()
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. Streaming queries started in the block keep the overrides."""
    with _CONF_OVERRIDE_LOCK:
        original = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original.items():
                spark.conf.set(name, value)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return the value of a size setting, such as ``128m``, in bytes."""
    number, unit = re.search(r"(-?\d+)([kmgt]?)", spark.conf.get(name).lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder: on a cluster such a folder would be
    lost together with its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="martwright-")
    if (
        not checkpoint_dir
        or f"{urlparse(shared_dir).path.rstrip('/')}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/martwright-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, so only the driver needs it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if sc in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        target = Location(spark, f"{new_scratch_path(spark)}.zip")
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.qualified)
        _CONTEXTS_WITH_PACKAGE.add(sc)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to enable size statistics and column pruning."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`write_through`, but clean up on exit so long-running jobs do not leak files."""
    staging_dir = Location(rows.sparkSession, new_scratch_path(rows.sparkSession))
    try:
        yield _write_and_read_back(rows, staging_dir.uri)
    finally:
        staging_dir.discard()


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**WRITE_OPTIONS).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not idle the cluster.

    Waits for all actions to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
