"""Helpers for reading an input table as a stream and writing a stream to a table store."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cohortwise.runtime import freeing_intermediates, create_local_df
from cohortwise.schemas import TABLE_SCHEMAS
from cohortwise.sources.archives import read_zip_files
from cohortwise.sources.catalog import SINGLE_LINE_TABLES, Catalog, InputError
from cohortwise.sources.csv_files import stream_exported_csv
from cohortwise.sources.files import Location, list_data_files
from cohortwise.sources.store import TableStore

# Arguments for ``DataStreamWriter.trigger``, e.g. {"processingTime": "1 minute"} for a long-running query.
Trigger = Mapping[str, object]
AVAILABLE_NOW = {"availableNow": True}

# Process a backlog in about this many micro-batches, so that an interruption loses only part of the progress.
N_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


def read_feed(
    catalog: Catalog, table: str, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Read an input table as a stream for a query with the given trigger.

    A directory of Parquet, CSV or delivered ZIP files is streamed in place, so it may start empty and new files
    are picked up as they arrive. Other sources, such as a single file, cannot be read incrementally. They are
    staged once in the store as smaller files, and ``InputError`` is raised if the source changes afterwards.
    """
    spark = catalog.spark
    path = catalog.find(table, "parquet") or catalog.find(table, "csv")
    if (
        path is None
        and table == "csv_archives"
        and catalog.location.exists()
        and catalog.location.is_folder()
    ):
        return read_zip_files(
            _build_stream_reader(catalog, len(catalog.zip_files()), trigger),
            catalog.location.path,
        )

    is_folder = path is not None and Location(spark, path).is_folder()
    if is_folder and path.endswith(".csv") and table in SINGLE_LINE_TABLES:
        reader = _build_stream_reader(
            catalog, len(list_data_files(spark, path)), trigger
        )
        return catalog.parsed(
            table, stream_exported_csv(spark, reader, path, TABLE_SCHEMAS[table])
        ).select(*TABLE_SCHEMAS[table])
    if not (is_folder and path.endswith(".parquet")):
        path = _stage_feed_files(
            catalog,
            table,
            store,
            [Location(spark, path)] if path else catalog.zip_files(),
        )
        return (
            _build_stream_reader(catalog, len(list_data_files(spark, path)), trigger)
            .schema(store.read("feed").schema)
            .parquet(path)
        )

    backlog = list_data_files(spark, path)
    declared_schema = ", ".join(
        f"{column} {sql_type}" for column, sql_type in TABLE_SCHEMAS[table].items()
    )
    reader = _build_stream_reader(catalog, len(backlog), trigger).schema(
        spark.read.parquet(path).schema if backlog else declared_schema
    )
    return catalog.typed(table, reader.parquet(path)).select(*TABLE_SCHEMAS[table])


def _stage_feed_files(
    catalog: Catalog, table: str, store: TableStore, sources: list[Location]
) -> str:
    fingerprints = [source.stamp() for source in sources]
    if "feed" not in store:
        df = catalog.table(table)
        n_files = N_BATCHES * catalog.spark.sparkContext.defaultParallelism
        with store.change() as change:
            change.append("feed", df, maxRecordsPerFile=math.ceil(df.count() / n_files))
            change.append(
                "feed_origin",
                create_local_df(
                    catalog.spark, [(fingerprints,)], "stamps array<string>"
                ),
            )
    elif store.read("feed_origin").first().stamps != fingerprints:
        raise InputError(
            f"{table} has changed since {store.root.path} took it in, and only a folder of files can be followed. "
            "Deliver it as such a folder, or start again with a new output folder"
        )
    return store.paths("feed")[0]


def _build_stream_reader(
    catalog: Catalog, n_pending_files: int, trigger: Trigger
) -> DataStreamReader:
    """Build a stream reader. ``maxFilesPerTrigger`` depends on the backlog only for the ``availableNow`` trigger."""
    n_files = (
        max(1, math.ceil(n_pending_files / N_BATCHES))
        if trigger == AVAILABLE_NOW
        else MAX_FILES_PER_BATCH
    )
    return catalog.spark.readStream.option(
        "maxFilesPerTrigger", min(n_files, MAX_FILES_PER_BATCH)
    )


def start(
    stream: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its id. A restart may replay a batch."""
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(freeing_intermediates()(write_batch))
        .option("checkpointLocation", (store.root / "checkpoint").path)
        .trigger(**trigger)
        .start()
    )


def read_table_or_empty(
    store: TableStore, name: str, like: Callable[[], DataFrame]
) -> DataFrame:
    """Read a stream's output table. Before the first batch, return an empty DataFrame with the schema of ``like()``."""
    return (
        store.read(name)
        if name in store
        else store.root.spark.createDataFrame([], like().schema)
    )
