"""Discover the input tables in a location and read them with their declared schemas."""

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.parsing import parse_or_fail, normalize_nulls
from cohortwise.operators.records import unreadable_archives
from cohortwise.runtime import materialise, run_concurrently
from cohortwise.schemas import FILE_STEMS, TABLE_SCHEMAS
from cohortwise.sources.archives import (
    extract_archives,
    read_zip_files,
    split_into_columns,
)
from cohortwise.sources.csv_files import read_exported_csv
from cohortwise.sources.files import Location
from cohortwise.sources.outputs import current_version

# These tables contain only codes and numbers, so their large CSV files can skip the scan for multiline records.
SINGLE_LINE_TABLES = {"student_vle", "student_assessment"}


class InputError(ValueError):
    """An input table is absent, lacks a column or cannot be read."""


class Catalog:
    """A catalog of the tables in one input location.

    A table is a file or directory named ``<name>.parquet`` or ``<name>.csv``, or the union of the
    ``<name>.csv`` members of the location's ZIP files. Export names such as ``studentInfo`` work as
    well as ``student_info``. The location may also be a single ZIP file or another job's output directory.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.location = Location(spark, source)
        self._unzipping = Lock()
        self._pieces: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """Read the declared columns of a table. File-based archives have a ``path`` column instead of ``content``."""
        if (
            name == "csv_archives"
            and not self.find(name, "parquet")
            and self.zip_files()
        ):
            return read_zip_files(self.spark.read, self.location.path)
        return self.as_stored(name).selectExpr(*TABLE_SCHEMAS[name])

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, resolving their files and schemas concurrently."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with all its columns in their stored order. NaN becomes null."""
        if path := self.find(name, "parquet"):
            return self.typed(name, self.spark.read.parquet(path))
        if name in FILE_STEMS and (path := self.find(name, "csv")):
            raw_df = read_exported_csv(
                self.spark,
                path,
                multi_line=False if name in SINGLE_LINE_TABLES else None,
            )
            return self.parsed(name, raw_df)
        if name in FILE_STEMS and self.zip_files():
            return self.parsed(name, self._read_zipped(name))
        raise self._absent(name)

    def find(self, name: str, suffix: str) -> str | None:
        """Return the path of a table stored in the given format, or ``None`` if not found."""
        for stem in _file_stems(name):
            if (table := self.location / f"{stem}.{suffix}").exists():
                output_version = current_version(table) if table.is_folder() else None
                return (output_version or table).path
        return None

    def zip_files(self) -> list[Location]:
        """List the location's ZIP files, or the location itself if it is a ZIP file."""
        is_zip = self.location.path.endswith(".zip") and self.location.exists()
        return [self.location / name for name in self.location.names("*.zip")] or [
            self.location
        ] * is_zip

    def typed(self, name: str, df: DataFrame) -> DataFrame:
        """Check a batch or streaming DataFrame for required columns and cast them to their declared types."""
        source_types = dict(df.dtypes)
        self._require_columns(name, source_types)
        casts = {}
        for column, sql_type in TABLE_SCHEMAS[name].items():
            if "double" in (sql_type, source_types[column]):
                casts[column] = F.expr(
                    f"CAST(nanvl(double({column}), NULL) AS {sql_type})"
                )
            elif source_types[column] != sql_type:
                casts[column] = F.col(column).cast(sql_type)
        return df.withColumns(casts) if casts else df

    def parsed(self, name: str, raw_df: DataFrame) -> DataFrame:
        """Like ``typed``, for a DataFrame whose columns are all strings."""
        self._require_columns(name, raw_df.columns)
        numeric_columns = {
            column: parse_or_fail(F.col(column), sql_type, f"{name}.{column}")
            for column, sql_type in TABLE_SCHEMAS[name].items()
            if sql_type != "string"
        }
        return raw_df.withColumns(numeric_columns)

    def _read_zipped(self, name: str) -> DataFrame:
        columns = list(TABLE_SCHEMAS[name])
        blocks = self._unzipped().filter(F.col("table_name").isin(_file_stems(name)))
        checks = [
            F.bool_and(F.array_contains("column_names", column)) for column in columns
        ]
        n_blocks, *in_all_blocks = blocks.agg(F.count("*"), *checks).first()
        if n_blocks == 0:
            raise self._absent(name)
        self._require_columns(
            name,
            [
                column
                for column, is_present in zip(columns, in_all_blocks)
                if is_present
            ],
        )
        raw_df = materialise(split_into_columns(blocks, columns))
        return raw_df.select(
            [normalize_nulls(F.col(column)).alias(column) for column in columns]
        )

    def _unzipped(self) -> DataFrame:
        """Extract the ZIP files once for all tables. Fail on a corrupt archive, as a full load must not skip data."""
        with self._unzipping:
            if self._pieces is None:
                archives = read_zip_files(self.spark.read, self.location.path)
                blocks = materialise(
                    extract_archives(
                        archives,
                        {*FILE_STEMS, *FILE_STEMS.values()},
                        all_or_nothing=False,
                    )
                )
                if corrupt_archive := unreadable_archives(blocks).first():
                    raise InputError(
                        f"The ZIP file {corrupt_archive.path} cannot be read ({corrupt_archive.reason})"
                    )
                self._pieces = blocks
            return self._pieces

    def _require_columns(self, name: str, actual_columns) -> None:
        if missing := [
            column for column in TABLE_SCHEMAS[name] if column not in actual_columns
        ]:
            raise InputError(
                f"Table {name} in {self.location.path} lacks the columns {', '.join(missing)}"
            )

    def _absent(self, name: str) -> InputError:
        return InputError(
            f"Table {name} was not found in {self.location.path} as Parquet, CSV or zipped CSV"
        )


def _file_stems(name: str) -> list[str]:
    return list(dict.fromkeys([name, FILE_STEMS.get(name, name)]))
