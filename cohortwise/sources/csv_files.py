"""Read and write CSV directories with headers and RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import AtomicType, StructType

from cohortwise.functions.parsing import normalize_nulls
from cohortwise.functions.sql_text import quoted
from cohortwise.sources.files import list_data_files

# By default Spark escapes with a backslash and trims whitespace on write, both of which lose data.
DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}

# With any other line separator, Spark also rewrites the line breaks inside values.
LINE_END = "\n"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a CSV directory and return a typed DataFrame that reads it back.

    Nulls and empty strings are both written as empty fields. Nested columns are serialised as JSON.
    """
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    flat_df = df.withColumns({name: F.to_json(quoted(name)) for name in nested_columns})
    flat_df.write.options(**DIALECT_OPTIONS).csv(
        path, lineSep=LINE_END, nullValue="", emptyValue=""
    )
    return read_csv(df.sparkSession, path, flat_df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields are null, so the string ``NA`` is preserved."""
    reader = spark.read.schema(schema).options(**DIALECT_OPTIONS)
    return reader.csv(path, lineSep=LINE_END, multiLine=True, mode="FAILFAST")


def read_exported_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read an external CSV export as string columns, converting missing-value markers to null.

    Files are splittable only when ``multi_line`` is false. If unspecified, it is detected by scanning for
    lines with unbalanced quotes. Records with the wrong field count and mismatched headers fail the job.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path)
            .filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
            .isEmpty()
        )
    return _normalise_text_columns(
        spark.read.options(**DIALECT_OPTIONS, **STRICT_READ_OPTIONS).csv(
            path, multiLine=multi_line
        )
    )


def stream_exported_csv(
    spark: SparkSession, reader: DataStreamReader, path: str, header: Sequence[str]
) -> DataFrame:
    """Stream single-line records like ``read_exported_csv``. The header of any existing files overrides ``header``."""
    header = (
        spark.read.options(**DIALECT_OPTIONS).csv(path).columns
        if list_data_files(spark, path)
        else header
    )
    schema = ", ".join(f"{quoted(name)} string" for name in header)
    return _normalise_text_columns(
        reader.schema(schema)
        .options(**DIALECT_OPTIONS, **STRICT_READ_OPTIONS)
        .csv(path)
    )


def _normalise_text_columns(df: DataFrame) -> DataFrame:
    return df.select(
        [
            normalize_nulls(F.col(quoted(name))).alias(_clean_header(name))
            for name in df.columns
        ]
    )


def _clean_header(name: str) -> str:
    """Strip the byte order mark and quotes that Spark leaves in the first column name in multiline mode."""
    return name[1:].strip('"') if name.startswith(BYTE_ORDER_MARK) else name
