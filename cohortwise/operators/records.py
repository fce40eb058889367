"""Validation, profiling and type casting for the chunked CSV records from ``sources.archives.unpack``.

A record with more fields than its header is malformed. All others are well-formed, and short records
are padded with nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.parsing import (
    NULL_TOKENS,
    narrowest_type,
    parse_as,
    parse_decimal,
)
from cohortwise.functions.sql_text import array_literal, literal

# Identify a record's source. Within an archive, records are ordered by member_index and record.
LINEAGE_COLUMNS = ["archive_id", "member", "member_index", "record"]

_IS_WELL_FORMED = "size(fields) <= size(column_names)"
_WELL_FORMED_RECORDS = f"filter(records, fields -> {_IS_WELL_FORMED})"


def unreadable_archives(chunks: DataFrame) -> DataFrame:
    """Return the unreadable archives with their raw content and failure reason."""
    return chunks.filter("problem IS NOT NULL").selectExpr(
        "archive_id", "problem AS reason", "content", "path"
    )


def bad_records(chunks: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header."""
    records = _explode_records(chunks).filter(f"NOT {_IS_WELL_FORMED}")
    return records.select(*LINEAGE_COLUMNS, "table_name", "column_names", "fields")


def parse_records(chunks: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Parse well-formed records into ``LINEAGE_COLUMNS`` and one string column per header.

    Fields are matched by header name, regardless of column order. Missing fields and null tokens become null.
    """
    position_exprs = [
        f"int(array_position(column_names, {literal(header)})) - 1 AS place_{index}"
        for index, header in enumerate(headers)
    ]
    field_exprs = [
        _nullify_markers_sql(f"get(fields, place_{index})")
        for index in range(len(headers))
    ]
    records = _explode_records(chunks.selectExpr("*", *position_exprs)).filter(
        _IS_WELL_FORMED
    )
    return records.selectExpr(*LINEAGE_COLUMNS, *field_exprs).toDF(
        *LINEAGE_COLUMNS, *headers
    )


def parse_records_as_maps(chunks: DataFrame) -> DataFrame:
    """Return ``LINEAGE_COLUMNS``, ``table_name`` and a map from header to field. Headers must be unique."""
    values_sql = f"transform(column_names, (name, place) -> {_nullify_markers_sql('get(fields, place)')})"
    records = _explode_records(chunks).filter(_IS_WELL_FORMED)
    return records.selectExpr(
        *LINEAGE_COLUMNS,
        "table_name",
        f"map_from_arrays(column_names, {values_sql}) AS fields",
    )


def _nullify_markers_sql(field: str) -> str:
    return f"if({field} IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, {field})"


def _explode_records(chunks: DataFrame) -> DataFrame:
    exploded = chunks.selectExpr("*", "posexplode(records) AS (offset, fields)")
    return exploded.withColumn("record", F.expr("first_record + offset"))


def validate(
    records: DataFrame, types: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Cast string fields to ``types``. Invalid records get a ``reason`` and keep their raw fields in ``as_delivered``."""
    numeric_columns = [name for name, sql_type in types.items() if sql_type != "string"]
    parsed = records.withColumns(
        {f"typed_{name}": parse_as(F.col(name), types[name]) for name in types}
    )
    null_checks = [f"WHEN {name} IS NULL THEN '{name} is missing'" for name in required]
    type_checks = [
        f"WHEN {name} IS NOT NULL AND typed_{name} IS NULL THEN '{name} is not a valid {types[name]}'"
        for name in numeric_columns
    ]
    return parsed.selectExpr(
        "*", f"CASE {' '.join(null_checks + type_checks)} END AS reason"
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *[f"typed_{name} AS {name}" for name in types],
        "reason",
        f"if(reason IS NULL, NULL, struct({', '.join(types)})) AS as_delivered",
    )


def coerce_to_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. ``n_failed`` counts each row's non-null fields that failed to parse."""
    parsed_columns = {column: parse_decimal(F.col(column)) for column in columns}
    failure_flags = [
        (F.isnotnull(column) & parsed.isNull()).cast("int")
        for column, parsed in parsed_columns.items()
    ]
    return df.withColumns({**parsed_columns, "n_failed": sum(failure_flags, F.lit(0))})


def summarise_files(chunks: DataFrame) -> DataFrame:
    """Return one row per CSV member with its header and record counts, plus one per unreadable archive."""
    has_missing_values = f"size(fields) < size(column_names) OR arrays_overlap(fields, {array_literal(NULL_TOKENS)})"
    return (
        chunks.selectExpr(
            "*", "problem IS NULL AS readable", f"{_WELL_FORMED_RECORDS} AS good"
        )
        .groupBy("archive_id", "member", "readable", "table_name", "column_names")
        .agg(
            F.expr("sum(array_size(good)) AS n_rows"),
            F.expr(
                f"sum(array_size(filter(good, fields -> {has_missing_values}))) AS n_missing_rows"
            ),
            F.expr("sum(array_size(records) - array_size(good)) AS n_bad_rows"),
        )
    )


def infer_column_types(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values in each column of each file."""
    cells = (
        chunks.selectExpr("*", f"explode_outer({_WELL_FORMED_RECORDS}) AS fields")
        .selectExpr("*", "posexplode(column_names) AS (place, column_name)")
        .withColumn("text", F.expr(_nullify_markers_sql("get(fields, place)")))
        .withColumn("position", F.col("place") + 1)
    )
    return cells.groupBy(
        "archive_id", "member", "position", "table_name", "column_name"
    ).agg(
        narrowest_type(F.col("text")).alias("inferred_type"),
        F.expr("count(text) AS n_values"),
        F.expr("count(fields) - count(text) AS n_nulls"),
    )
