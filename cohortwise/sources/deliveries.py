"""Ingest delivered archives into a store exactly once.

A store's ``ledger`` table tracks the ingested archives. It is committed atomically with
their rows, so loads are idempotent across reruns and restarts.
"""

import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import literal
from cohortwise.operators import records
from cohortwise.runtime import (
    run_concurrently,
    create_local_df,
    staged,
    choose_task_count,
)
from cohortwise.schemas import FILE_STEMS, TABLE_SCHEMAS
from cohortwise.sources.archives import content_digest, unpack
from cohortwise.sources.store import Transaction, TableStore

_LINEAGE_COLUMNS = [f"_{column}" for column in records.LINEAGE_COLUMNS]
_BY_TABLE = ["table_name"]

# This many fields, including their headers, use about as much memory as a narrow row.
FIELDS_PER_ROW = 3


def same_id(archives: DataFrame) -> Column:
    """Return a deduplication key based on the archive ID."""
    return archives["archive_id"].cast("string")


def same_content(archives: DataFrame) -> Column:
    """Return a deduplication key based on the content hash, falling back to the archive ID."""
    return F.coalesce(content_digest(archives), same_id(archives))


def read_delivered_table(store: TableStore, table_name: str) -> DataFrame:
    """Read all records ingested from CSV members of one name, with lineage columns and a string column per header."""
    filter_df = create_local_df(store.root.spark, [(table_name,)], "table_name string")
    header_positions = (
        store.read("headers", matching=filter_df)
        .groupBy("header")
        .agg(F.min("place").alias("place"))
    )
    headers = [
        row.header for row in header_positions.orderBy("place", "header").collect()
    ]
    field_exprs = [f"try_element_at(fields, {literal(header)})" for header in headers]
    df = store.read("records", matching=filter_df).selectExpr(
        *records.LINEAGE_COLUMNS, *field_exprs
    )
    return df.toDF(*_LINEAGE_COLUMNS, *_unique_column_names(headers))


class Delivery:
    """Extracted archives that are new to a store, and the transaction that ingests them."""

    def __init__(
        self,
        chunks: DataFrame,
        archives: DataFrame,
        transaction: Transaction,
        exit_stack: ExitStack,
    ):
        self.chunks = exit_stack.enter_context(staged(chunks))
        self.archives = archives
        self.change = transaction
        self._scratch = exit_stack
        self._writes: list[Callable[[], object]] = []

    def append(
        self,
        table: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Queue an append to a table. Queued writes run concurrently in ``finish``."""
        self._writes.append(partial(self.change.append, table, df, split_by, rebalance))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        split_by: Sequence[str] = (),
    ) -> None:
        """Queue an upsert to a table, replacing existing rows with the same key."""
        self._writes.append(partial(self.change.upsert, table, df, key, split_by))

    def typed(self, table: str, required: Sequence[str]) -> DataFrame:
        """Return a raw table's delivered records that pass schema validation. The rest go to ``rejected_records``."""
        raw_df = records.parse_records(
            self.chunks.filter(F.col("table_name") == FILE_STEMS[table]),
            list(TABLE_SCHEMAS[table]),
        )
        validated_df = self._scratch.enter_context(
            staged(records.validate(raw_df, TABLE_SCHEMAS[table], required))
        )
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            *records.LINEAGE_COLUMNS, "as_delivered.*", "reason"
        )
        self.append("rejected_records", rejected_df)
        return validated_df.filter("reason IS NULL").drop("reason", "as_delivered")

    def load_as_text(self) -> None:
        """Append each well-formed record under its member's table name, and summarise the members in ``files``.

        A single job writes all tables, regardless of their number or width, each to its own partition of ``records``.
        Fields are stored in a map keyed by header, which ``read_delivered_table`` expands into columns.
        """
        files = self.change.append("files", records.summarise_files(self.chunks))
        chunks = self.chunks.filter("size(column_names) > 0").withColumn(
            "column_names", _deduplicate_headers("column_names")
        )
        headers = chunks.selectExpr(
            "table_name", "posexplode(column_names) AS (place, header)"
        )
        self.append("headers", headers.distinct())

        # Each task sorts its output. Records with repeated headers compress so well that Spark, which sizes partitions
        # by shuffle bytes, would assign far too many to a task. Repartition based on the field count instead.
        n_fields = files.selectExpr("sum(n_rows * size(column_names))").first()[0] or 0
        n_tasks = choose_task_count(
            chunks.sparkSession, n_fields // FIELDS_PER_ROW, min_rows=50_000
        )
        repartitioned_df = chunks.repartition(
            n_tasks, "archive_id", "member", "first_record"
        )
        self.append(
            "records",
            records.parse_records_as_maps(repartitioned_df),
            _BY_TABLE,
            rebalance=False,
        )

    def finish(self) -> None:
        """Quarantine unreadable archives and malformed records, and run all queued writes."""
        self.append("unreadable_archives", records.unreadable_archives(self.chunks))
        self.append("bad_records", records.bad_records(self.chunks))
        run_concurrently(self.chunks.sparkSession, self._writes)


@contextmanager
def receive(
    store: TableStore,
    archives: DataFrame,
    identity: Callable[[DataFrame], Column],
    tables: Collection[str] | None = None,
) -> Iterator[Delivery]:
    """Yield a ``Delivery`` of the archives not yet ingested, and commit its writes if the block succeeds.

    Unreadable archives and malformed records are quarantined in the store and never fail the load.
    """
    # Only IDs and digests are aggregated, so duplicate archives cost no more than reading them.
    new_archives = (
        archives.withColumn("identity", identity(archives))
        .groupBy("identity")
        .agg(
            F.min("archive_id").alias("archive_id"),
            F.min_by("exported_at", "archive_id").alias("exported_at"),
        )
    )
    if "ledger" in store:
        new_archives = new_archives.join(store.read("ledger"), "identity", "left_anti")
    with store.change() as transaction, ExitStack() as exit_stack:
        new_archives = transaction.append("ledger", new_archives).drop("identity")
        chunks = unpack(archives.join(new_archives, "archive_id", "left_semi"), tables)
        delivery = Delivery(chunks, new_archives, transaction, exit_stack)
        yield delivery
        delivery.finish()


def _deduplicate_headers(headers: str) -> Column:
    """Make duplicate headers unique by appending the column position to all but the first occurrence."""
    return F.expr(
        f"transform({headers}, (name, i) -> if(array_position({headers}, name) > i, name, name || '#' || i))"
    )


def _unique_column_names(headers: Sequence[str]) -> list[str]:
    """Derive column names from headers, appending a checksum to any that is empty or collides with an earlier name."""
    used_names = dict.fromkeys([*_LINEAGE_COLUMNS, ""])
    return [
        (
            header
            if used_names.setdefault(header.lower(), header) == header
            else f"{header}#{zlib.crc32(header.encode()):08x}"
        )
        for header in headers
    ]
