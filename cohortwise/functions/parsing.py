"""Parse numbers and missing values from strings, with identical results whether ANSI mode is on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in delivered CSV files.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "NULL", "null"]

# Additional case-insensitive null tokens that are unambiguous in numeric columns.
NUMERIC_NULL_TOKENS = [
    "",
    "na",
    "n/a",
    "#n/a",
    "<na>",
    "nan",
    "-nan",
    "null",
    "none",
    "?",
]

# Stricter than Spark's casts, which also accept tabs, "Infinity", "1d" and hexadecimal floats.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def normalize_nulls(text: Column) -> Column:
    return F.when(~text.isin(NULL_TOKENS), text)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit ``sql_type``, allowing surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, allowing surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse strings as one of the raw tables' column types. Invalid values become null."""
    if sql_type == "string":
        return text
    return (
        parse_decimal(text) if sql_type == "double" else parse_integer(text, sql_type)
    )


def narrowest_type(text: Column) -> Column:
    """Return an aggregate that infers the narrowest of bigint, double and string. All-null input gives double."""
    type_rank = F.when(F.isnotnull(parse_integer(text)), 1).when(
        F.isnotnull(parse_decimal(text)), 2
    )
    type_rank = type_rank.when(text.isNotNull(), 3)
    return F.elt(
        F.coalesce(F.max(type_rank), F.lit(2)),
        *map(F.lit, ["bigint", "double", "string"]),
    )


def parse_or_fail(text: Column, sql_type: str, description: str) -> Column:
    """Parse a numeric column of a full export, failing the job on invalid values to avoid silent data loss.

    Integers may end in ``.0``, because some tools write them that way in columns with missing values.
    """
    error_message = F.concat(
        F.lit(f"{description} must be {sql_type} but holds: "), text
    )
    number = F.coalesce(
        text.try_cast(sql_type),
        F.regexp_replace(text, r"\.0+\z", "").try_cast(sql_type),
        F.when(
            ~F.lower(F.trim(text)).isin(NUMERIC_NULL_TOKENS),
            F.raise_error(error_message),
        ),
    )
    return F.nanvl(number, F.lit(None)) if sql_type == "double" else number


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
