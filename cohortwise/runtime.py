"""Spark runtime utilities: intermediate tables, task sizing and concurrent actions."""

import math
import threading
import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.sources.files import ScratchFolder

# Target number of narrow rows per task for sorting or scoring.
ROWS_PER_TASK = 500_000

# The JVM does not JIT-compile methods above this size, so very wide stages run faster without whole-stage codegen.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# With one group per enrolment, Spark's small first-level aggregation hash map fills quickly and only adds overhead.
HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}

_materialised: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_settings_lock = threading.RLock()


class _CleanupScope(threading.local):
    """Thread-local reference to the innermost ``freeing_intermediates`` block."""

    block: ExitStack | None = None

    def __reduce__(self):
        """Pickle as an empty scope: serialised models may reference it, but executors have no active block."""
        return _CleanupScope, ()


_cleanup_scope = _CleanupScope()


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """Release the intermediate tables and broadcasts created in a block or decorated function when it exits.

    Returned DataFrames must not depend on them. Scans of saved outputs and DataFrames of collected rows are safe.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(setattr, _cleanup_scope, "block", _cleanup_scope.block)
        _cleanup_scope.block = exit_stack
        yield


def register_cleanup(callback: Callable[[], Any]) -> None:
    """Register ``callback`` to run when the innermost ``freeing_intermediates`` block exits, if one is active."""
    if _cleanup_scope.block is not None:
        _cleanup_scope.block.callback(callback)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a Parquet table on shared storage and return a scan of it.

    Unlike a cache, the table survives executor loss and allows column pruning downstream.
    Spark also knows its size on disk, so it only chooses a broadcast join if the table is small.
    The table is deleted when the enclosing ``freeing_intermediates`` block exits, or otherwise on application exit.
    """
    if df in _materialised:
        return df
    folder, scan = _write_intermediate(df)
    folder.discard_on_exit()
    register_cleanup(folder.discard)
    _materialised.add(scan)
    return scan


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the table on block exit so that streaming jobs do not accumulate tables."""
    folder, scan = _write_intermediate(df)
    try:
        yield scan
    finally:
        folder.discard()


def _write_intermediate(df: DataFrame) -> tuple[ScratchFolder, DataFrame]:
    folder = ScratchFolder(df.sparkSession, "step")
    df.write.parquet(folder.path)
    return folder, df.sparkSession.read.schema(df.schema).parquet(folder.path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(
        at_once,
        initializer=setattr,
        initargs=(_cleanup_scope, "block", _cleanup_scope.block),
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def choose_task_count(spark: SparkSession, n_rows: int, min_rows: int) -> int:
    """Choose a task count: one per core if each gets at least ``min_rows``, and more for large inputs."""
    usable_cores = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, usable_cores, math.ceil(n_rows / ROWS_PER_TASK))


def max_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def storage_bytes(spark: SparkSession) -> int:
    """Return the total storage memory for caching across all executors."""
    return sum(
        status.maxMem()
        for status in spark._jsc.sc().env().blockManager().master().getStorageStatus()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone ``spark`` on the same SparkContext, overriding the given SQL settings.

    Static settings are not copied: they are fixed at application start-up, regardless of later changes to ``spark``.
    """
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited.get(key) != value and (
            session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def materialise_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise a DataFrame from a cloned session and return a scan of it bound to ``spark``."""
    return spark.read.schema(df.schema).parquet(
        *map(unquote, materialise(df).inputFiles())
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Override SQL settings for a short block, then restore them. The overrides are visible to all threads."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted model parameters, without triggering a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
