"""Spark session setup and runtime utilities shared by jobs."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late corrections, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session ID, config key) to (reference count, original value) for each active override.
_CONF_OVERRIDES: dict[tuple[int, str], tuple[int, str]] = {}
_OVERRIDE_LOCK = threading.Lock()


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets master, memory and checkpoint directory."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which also holds Spark's checkpoints.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session can fall back to
    a temporary directory, because all of its tasks share the same disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="traywise-"))
    return configured_dir or sc.getCheckpointDir()


def make_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows.

    Converting through Arrow gives the optimizer size statistics. A plain list would become an RDD
    of unknown size that starts Python workers whenever it is read.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value, restoring it when the last block overriding it exits."""
    key = (id(spark), name)
    with _OVERRIDE_LOCK:
        ref_count, original = _CONF_OVERRIDES.get(key) or (0, spark.conf.get(name))
        _CONF_OVERRIDES[key] = ref_count + 1, original
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            ref_count, original = _CONF_OVERRIDES.pop(key)
            if ref_count > 1:
                _CONF_OVERRIDES[key] = ref_count - 1, original
            else:
                spark.conf.set(name, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
