"""Profile table sizes, missing values and duplicates. Each operator covers all columns in one aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortwise.functions.sql_text import array_literal, literal, quoted
from cohortwise.operators.copies import COPY_COUNT_COLUMN
from cohortwise.operators.reshape import stack

_COLUMN_PROFILE_SCHEMA = (
    "struct<position int, column_name string, inferred_type string, n_nulls bigint,"
    " min_value double, max_value double, max_length int>"
)


def _is_missing(column: str, sql_type: str) -> str:
    name = quoted(column)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if sql_type in ("float", "double")
        else f"{name} IS NULL"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's dimensions, number of rows containing a null or NaN, and column names."""
    return stack(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS n_rows",
            f"{len(df.columns)} AS n_columns",
            f"count_if({' OR '.join(_is_missing(*column) for column in df.dtypes)}) AS n_missing_rows",
            f"{array_literal(df.columns)} AS column_names",
        )
        for name, df in tables.items()
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column, weighting rows by their copy count if present."""
    columns = [column for column in df.columns if column != COPY_COUNT_COLUMN]
    row_weight = COPY_COUNT_COLUMN if COPY_COUNT_COLUMN in df.columns else "1"
    null_counts = ", ".join(
        f"coalesce(sum(if({quoted(column)} IS NULL, {row_weight}, 0)), 0)"
        for column in columns
    )
    return (
        df.selectExpr(
            f"array({null_counts}) AS nulls",
            f"coalesce(sum({row_weight}), 0) AS n_rows",
        )
        .selectExpr("posexplode(nulls) AS (place, n_nulls)", "n_rows")
        .selectExpr(
            f"{array_literal(columns)}[place] AS column_name",
            "n_nulls",
            "n_rows",
            "n_nulls = n_rows AS is_empty",
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its type, null count, and numeric range or maximum string length."""

    def build_profile_sql(position: int, column: str, sql_type: str) -> str:
        number, text = (
            ("NULL", quoted(column))
            if sql_type == "string"
            else (quoted(column), "NULL")
        )
        null_count = f"count_if({quoted(column)} IS NULL)"
        min_max = f"double(min({number})), double(max({number}))"
        fields = f"{position}, {literal(column)}, '{sql_type}', {null_count}, {min_max}, max(length({text}))"
        return f"CAST(struct({fields}) AS {_COLUMN_PROFILE_SCHEMA})"

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        structs = ", ".join(
            build_profile_sql(position, *column)
            for position, column in enumerate(df.dtypes, start=1)
        )
        has_missing = " OR ".join(
            ["false", *(_is_missing(*column) for column in df.dtypes)]
        )
        stats = [
            f"{literal(name)} AS table_name",
            "count(*) AS n_rows",
            f"count_if({has_missing}) AS n_missing_rows",
        ]
        return df.selectExpr(
            *stats,
            f"CAST(array({structs}) AS array<{_COLUMN_PROFILE_SCHEMA}>) AS columns",
        )

    profiles = stack(profile_table(name, df) for name, df in tables.items()).selectExpr(
        "*", "inline(columns)"
    )
    id_columns = ["table_name", "position", "column_name", "inferred_type"]
    return profiles.select(
        *id_columns,
        "n_rows",
        "n_missing_rows",
        "n_nulls",
        "min_value",
        "max_value",
        "max_length",
    )


def count_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the total, distinct and duplicate row counts of tables deduplicated with copy counts."""
    return stack(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"coalesce(sum({COPY_COUNT_COLUMN}), 0) AS n_rows",
            "count(*) AS n_distinct",
            f"coalesce(sum({COPY_COUNT_COLUMN}), 0) - count(*) AS n_duplicates",
        )
        for name, df in tables.items()
    )


def find_duplicate_columns(df: DataFrame) -> dict[str, str]:
    """Map each column to the first column that equals it in every row, which may be itself.

    Numeric columns are compared by value regardless of type. All columns are hashed in one pass, and only
    those with matching hashes are compared row by row, so the cost is not quadratic in the column count.
    """
    dtypes = {
        field.name: (
            "double"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
        for field in df.schema
    }
    hashes = df.selectExpr(
        *[
            f"bit_xor(xxhash64(CAST({quoted(name)} AS {dtype})))"
            for name, dtype in dtypes.items()
        ]
    )
    unresolved = {
        name: (dtypes[name], digest) for name, digest in zip(dtypes, hashes.first())
    }
    canonical_columns = {}
    while unresolved:
        first_by_signature = {}
        candidates = {
            name: first_by_signature.setdefault(signature, name)
            for name, signature in unresolved.items()
        }
        checks = [
            f"count_if(NOT {quoted(name)} <=> {quoted(candidate)})"
            for name, candidate in candidates.items()
        ]
        for name, n_mismatches in zip(candidates, df.selectExpr(*checks).first()):
            if n_mismatches == 0:
                canonical_columns[name] = candidates[name]
                del unresolved[name]
    return {name: canonical_columns[name] for name in df.columns}
