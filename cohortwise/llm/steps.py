"""Checkpointing of intermediate tables for multi-pass operators."""

import math
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cohortwise.runtime import register_cleanup, clone_session
from cohortwise.sources.files import ScratchFolder

WRITER_SETTINGS = {
    # A checkpoint is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Small row groups keep write buffers small and let readers split the files evenly.
    "parquet.block.size": str(16 << 20),
    # Checkpoints are read only after the write returns. On local disk, a _SUCCESS marker would cost two subprocesses.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
PARTITIONS_PER_FILE = 3


class CheckpointManager:
    """Writes intermediate tables to the shared checkpoint folder and deletes them when the ``with`` block exits.

    A checkpoint truncates lineage, survives executor loss, and keeps generated ids stable. Aggregates are also
    checkpointed before being joined back to their source rows: Spark splits a skewed join key only if neither
    side is an aggregate, and broadcasts a table only if its size on disk is small.

    Set ``few_files`` for operators that write far less than they shuffle. This coalesces several shuffle
    partitions into each task, instead of writing a tiny file per partition.
    """

    def __init__(self, spark: SparkSession, few_files: bool = False):
        self.spark = spark
        self._few_files = few_files
        self._writer = clone_session(spark, WRITER_SETTINGS)
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop(*self._folders)

    def write(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads the checkpoint."""
        folder = ScratchFolder(self.spark, "step")
        view = f"step_{uuid.uuid4().hex}"
        database = self.spark.conf.get("spark.sql.globalTempDatabase")
        (df.coalesce(self._n_files()) if self._few_files else df).createGlobalTempView(
            view
        )
        try:
            folder.prepare_for_table()
            self._writer.table(f"{database}.{view}").write.mode("append").parquet(
                folder.path
            )
        except Exception:
            folder.discard()
            raise
        finally:
            self.spark.catalog.dropGlobalTempView(view)
        table = self.spark.read.schema(df.schema).parquet(folder.path)
        self._folders[table] = folder
        return table

    def keep(self, df: DataFrame) -> DataFrame:
        """Like ``write``, but retain the checkpoint because the operator's result depends on it.

        It is deleted when the caller's ``freeing_intermediates`` block exits, or otherwise at application exit.
        """
        table = df if df in self._folders else self.write(df)
        folder = self._folders.pop(table)
        folder.discard_on_exit()
        register_cleanup(folder.discard)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete checkpoints that will not be read again."""
        for table in tables:
            self._folders.pop(table).discard()

    def _n_files(self) -> int:
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(n_partitions / PARTITIONS_PER_FILE),
        )
