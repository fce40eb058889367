"""Write versioned job outputs to an output directory."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql_text import literal
from cohortwise.operators.reshape import stack
from cohortwise.sources.csv_files import write_csv
from cohortwise.sources.files import Location, ScratchFolder
from cohortwise.sources.store import TableStore

log = logging.getLogger(__name__)

_VERSION_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_SUCCESS_MARKER = "_SUCCESS"
_POINTER_FILE = "_CURRENT"


def current_version(output_dir: Location) -> Location | None:
    """Return the directory of an output's latest committed version, or ``None`` if there is none."""
    versions = (output_dir / name for name in reversed(output_dir.names(_VERSION_GLOB)))
    return next(
        (version for version in versions if (version / _SUCCESS_MARKER).exists()), None
    )


class Outputs:
    """Named, versioned job outputs. Writing to an existing name replaces that output atomically.

    Each write goes to a new directory (``<name>/v000001``, ``v000002`` and so on) and supersedes the
    previous version once its ``_SUCCESS`` marker exists. A job that fails mid-write therefore leaves
    the previous version intact, and nothing in the output directory is ever deleted. If ``output``
    is ``None``, outputs go to a new directory in the shared scratch space.

    For external readers, the file ``<name>/_CURRENT`` contains the name of the current version.
    """

    def __init__(self, spark: SparkSession, output: str | None):
        self.spark = spark
        self.folder = (
            ScratchFolder(spark, "output")
            if output is None
            else Location(spark, output)
        )
        self.written: dict[str, DataFrame] = {}

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of an output as CSV with headers, and return a DataFrame that reads it back."""
        version = self._next_version(name)
        return self._publish(name, version, write_csv(df, version.path))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of an output as Parquet, and return a DataFrame that reads it back."""
        version = self._next_version(name)
        df.write.parquet(version.path)
        return self._publish(
            name, version, self.spark.read.schema(df.schema).parquet(version.path)
        )

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Count the rows in the files of the named outputs, defaulting to all outputs written so far."""
        return stack(
            self.written[name].selectExpr(
                f"{literal(name)} AS output", "count(*) AS n_rows"
            )
            for name in names or self.written
        )

    def path(self, name: str) -> str:
        """Return the path of an output's current version, written by this run or an earlier one."""
        version = current_version(self.folder / name)
        if version is None:
            raise FileNotFoundError(
                f"{self.folder.path} holds no complete result named {name}"
            )
        return version.path

    def store(self, name: str) -> TableStore:
        """Open an output as a ``TableStore``, which is updated incrementally instead of being replaced."""
        return TableStore(self.folder / name)

    def _next_version(self, name: str) -> Location:
        latest_version = max(
            (int(version[1:]) for version in (self.folder / name).names(_VERSION_GLOB)),
            default=0,
        )
        return self.folder / name / f"v{latest_version + 1:0{_VERSION_DIGITS}d}"

    def _publish(
        self, name: str, version: Location, written_df: DataFrame
    ) -> DataFrame:
        # Spark writes the marker itself unless that is disabled in the cluster configuration.
        if not (version / _SUCCESS_MARKER).exists():
            (version / _SUCCESS_MARKER).create_text("")
        (self.folder / name / _POINTER_FILE).write_text(version.path.rpartition("/")[2])
        log.info("Wrote %s", version.path)
        self.written[name] = written_df
        return written_df
