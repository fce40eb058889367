"""Load CSV files whose names and schemas are not known in advance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.parsing import narrowest_type, parse_as
from cohortwise.functions.sql_text import quoted
from cohortwise.runtime import run_concurrently
from cohortwise.sources.catalog import Catalog, InputError
from cohortwise.sources.csv_files import read_exported_csv


def load_csv_folder(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each ``<name>.csv`` file, or directory of part files, as a table of that name.

    Each column's type is inferred as the narrowest of bigint, double and string that fits its values in all files.
    """
    catalog = Catalog(spark, path)
    names = [name.removesuffix(".csv") for name in catalog.location.names("*.csv")]
    if not names:
        raise InputError(f"There is no CSV file in {path}")
    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                [
                    partial(_read_with_inferred_types, spark, catalog.find(name, "csv"))
                    for name in names
                ],
            ),
        )
    )


def _read_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    raw_df = read_exported_csv(spark, path)
    columns = {name: F.col(quoted(name)) for name in raw_df.columns}
    _, *types = raw_df.agg(F.count("*"), *map(narrowest_type, columns.values())).first()
    return raw_df.select(
        [
            parse_as(columns[name], sql_type).alias(name)
            for name, sql_type in zip(columns, types)
        ]
    )
