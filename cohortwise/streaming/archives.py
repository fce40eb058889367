"""Ingest ZIP archives as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.runtime import create_local_df
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.deliveries import receive, same_content
from cohortwise.sources.outputs import Outputs
from cohortwise.sources.store import TableStore
from cohortwise.streaming import feeds
from cohortwise.streaming.feeds import AVAILABLE_NOW, Trigger


def start_archive_ingestion(
    archives: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that appends each archive's records to the store, skipping content already in its ledger."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with receive(store, batch_df, same_content) as delivery:
            delivery.load_as_text()

    return feeds.start(archives, store, process_batch, trigger)


def get_ingestion_stats(store: TableStore) -> DataFrame:
    """Return cumulative file and record counts for each ingested table."""
    columns = ["n_rows", "n_missing_rows", "n_bad_rows"]
    if "files" not in store:
        schema = ", ".join(
            [
                "table_name string",
                *(f"{column} bigint" for column in ["n_files", *columns]),
            ]
        )
        return create_local_df(store.root.spark, [], schema)
    counts = [F.sum(column).alias(column) for column in columns]
    return (
        store.read("files")
        .filter("readable")
        .groupBy("table_name")
        .agg(F.count("*").alias("n_files"), *counts)
    )


def stream_archive_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the available archives exactly once, deduplicated by content, and return per-table statistics."""
    store = Outputs(spark, output).store("live_deliveries")
    start_archive_ingestion(
        feeds.read_feed(Catalog(spark, source), "csv_archives", store), store
    ).awaitTermination()
    return get_ingestion_stats(store)
