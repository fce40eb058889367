"""Transactional Parquet tables for incremental and streaming jobs.

Plain Parquet has no transactions, so rows are written to new directories and then committed through
a small manifest file that lists the directories of every table. Uncommitted data is never read, and
all tables in a transaction become visible atomically. A store supports one writer at a time.

A table can be partitioned by its ``split_by`` columns. Each partition has its own subdirectory, and
reads that filter on those columns prune the other partitions.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.operators.reshape import latest_per_key, stack
from cohortwise.sources.files import Location

# Whenever a table has this many directories at the same compaction level, they are compacted into one.
FOLDERS_PER_MERGE = 16
# A read that matches more partitions than this skips partition pruning and scans the whole table.
MAX_SELECTED_PARTITIONS = 1_000


def _partition_key(columns: Sequence[str]) -> Column:
    """Hash the values of ``columns`` into a path-safe partition key."""
    return F.md5(F.to_json(F.struct(*columns)))


class Table(NamedTuple):
    """Table metadata. Reads return the latest row per ``key``, or all rows if the table has no key."""

    key: Sequence[str] = ()
    fields: Sequence[dict] = ()
    folders: Sequence[str] = ()
    n_writes: int = 0
    split_by: Sequence[str] = ()

    def scan(self, root: Location, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, applying the ``matching`` filter before deduplicating by key."""
        schema = StructType.fromJson({"fields": self.fields})
        partitions = self._splits_in(matching)

        def read_dirs(*directories: str) -> DataFrame:
            locations = [root / directory for directory in directories]
            if partitions is not None:
                locations = [
                    loc / name
                    for loc in locations
                    for name in loc.names("_split=*")
                    if name in partitions
                ]
            df = root.spark.read.schema(schema).parquet(
                *[loc.path for loc in locations], recursiveFileLookup=True
            )
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "semi").select(df.columns)
            )

        if not self.key or len(self.folders) == 1:
            return read_dirs(*self.folders)
        # The oldest directory holds most of the data, so drop its updated keys with an anti join to avoid sorting it.
        base_df, *delta_dfs = map(read_dirs, self.folders)
        updates_df = stack(
            df.withColumn("_version", F.lit(version))
            for version, df in enumerate(delta_dfs)
        )
        unchanged_df = base_df.join(
            updates_df.select(*self.key), list(self.key), "anti"
        ).select(base_df.columns)
        return unchanged_df.union(
            latest_per_key(updates_df, self.key, ["_version"]).drop("_version")
        )

    def _splits_in(self, matching: DataFrame | None) -> set[str] | None:
        if matching is None or not self.split_by:
            return None
        partition_keys = (
            matching.select(*self.split_by)
            .distinct()
            .select(_partition_key(self.split_by))
            .take(MAX_SELECTED_PARTITIONS + 1)
        )
        return (
            {f"_split={name}" for (name,) in partition_keys}
            if len(partition_keys) <= MAX_SELECTED_PARTITIONS
            else None
        )


class Transaction:
    """A set of uncommitted writes. Different tables may be written concurrently."""

    def __init__(self, root: Location, tables: dict[str, Table]):
        self.root = root
        self.tables = tables

    def append(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str] = (),
        rebalance: bool = True,
        **options,
    ) -> DataFrame:
        """Append rows and return a DataFrame that reads back only those rows. Schemas are merged by column name.

        Rows of a partitioned table are first rebalanced by partition key. Disable ``rebalance`` to preserve
        the input partitioning.
        """
        return self._add(name, df, Table(split_by=split_by), options, rebalance)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], split_by: Sequence[str] = ()
    ) -> None:
        """Idempotently insert or replace rows, one per non-null key. Only the given rows are written."""
        self._add(name, df, Table(key, split_by=split_by), {})

    def _add(
        self,
        name: str,
        df: DataFrame,
        layout: Table,
        options: dict,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write rows and update the table metadata. ``layout`` takes effect only on the table's first write."""
        previous = self.tables.get(name, layout)
        new_fields = df.schema.jsonValue()["fields"]
        directory = self._write(name, df, previous.split_by, options, rebalance)
        fields = list(
            {field["name"]: field for field in [*previous.fields, *new_fields]}.values()
        )
        table = previous._replace(
            fields=fields,
            folders=[*previous.folders, directory],
            n_writes=previous.n_writes + 1,
        )
        self.tables[name] = self._merge_newest(name, table)
        return Table(fields=new_fields, folders=[directory]).scan(self.root)

    def _merge_newest(self, name: str, table: Table) -> Table:
        """Apply tiered compaction to the newest directories, keeping their count and write amplification low."""
        count = table.n_writes
        while count % FOLDERS_PER_MERGE == 0:
            older_dirs = table.folders[:-FOLDERS_PER_MERGE]
            dirs_to_compact = table.folders[-FOLDERS_PER_MERGE:]
            compacted_dir = self._write(
                name,
                table._replace(folders=dirs_to_compact).scan(self.root),
                table.split_by,
                {},
            )
            table = table._replace(folders=[*older_dirs, compacted_dir])
            count = count // FOLDERS_PER_MERGE
        return table

    def _write(
        self,
        name: str,
        df: DataFrame,
        split_by: Sequence[str],
        options: dict,
        rebalance: bool = True,
    ) -> str:
        directory = f"tables/{name}/{uuid.uuid4().hex}"
        if split_by:
            df = df.withColumn("_split", _partition_key(split_by))
            df = df.hint("rebalance", "_split") if rebalance else df
        df.write.options(**options).parquet(
            (self.root / directory).path, partitionBy="_split" if split_by else None
        )
        return directory


class TableStore:
    """The committed state of the tables in a directory. ``last_batch`` is the ID of the latest committed batch."""

    def __init__(self, root: Location):
        self.root = root
        manifests = (root / "versions").names("*.json")
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        state = json.loads(self._listing(self.version).read_text()) if manifests else {}
        self.tables = {
            name: Table(**table) for name, table in state.get("tables", {}).items()
        }
        self.last_batch = state.get("last_batch", -1)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join with ``matching``.

        ``matching`` must consist of key columns and include all of the table's partition columns.
        """
        if name not in self:
            raise KeyError(
                f"Nothing has been written to the table {name} in {self.root.path}"
            )
        return self.tables[name].scan(self.root, matching)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet directories, oldest first."""
        return [(self.root / directory).path for directory in self.tables[name].folders]

    @contextmanager
    def change(self, batch: int = -1) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        transaction = Transaction(self.root, dict(self.tables))
        yield transaction
        last_batch = max(batch, self.last_batch)
        tables = {name: table._asdict() for name, table in transaction.tables.items()}
        self._listing(self.version + 1).create_text(
            json.dumps({"last_batch": last_batch, "tables": tables})
        )
        self.version, self.tables, self.last_batch = (
            self.version + 1,
            transaction.tables,
            last_batch,
        )

    def _listing(self, version: int) -> Location:
        return self.root / "versions" / f"{version:010d}.json"
