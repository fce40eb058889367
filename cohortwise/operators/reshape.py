"""Helpers for selecting columns, reshaping between wide and long format, and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, quoted
from cohortwise.runtime import materialise


def match_columns(
    df: DataFrame, names: Iterable[str] = (), prefixes: Iterable[str] = ()
) -> list[str]:
    """List the columns that match any of the names or prefixes, in schema order. Missing names are ignored."""
    names, prefixes = set(names), tuple(prefixes)
    return [
        column
        for column in df.columns
        if column in names or column.startswith(prefixes)
    ]


def select_columns(
    df: DataFrame, names: Iterable[str] = (), prefixes: Iterable[str] = ()
) -> DataFrame:
    """Select the columns returned by ``match_columns``."""
    return df.selectExpr(*map(quoted, match_columns(df, names, prefixes)))


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``variable`` and a double ``value``, preserving nulls."""
    return _melt(df, columns, keep, "value", "double")


def melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``variable`` and a string ``category``, preserving nulls."""
    return _melt(df, columns, keep, "category", "string")


def _melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    value_name: str,
    sql_type: str,
) -> DataFrame:
    id_columns = [quoted(column) for column in keep]
    if not columns:
        return df.filter("false").selectExpr(
            *id_columns, "'' AS variable", f"{sql_type}(NULL) AS {value_name}"
        )
    values_sql = ", ".join(f"{sql_type}({quoted(column)})" for column in columns)
    exploded = df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (_place, {value_name})"
    )
    return exploded.selectExpr(
        *id_columns, f"{array_literal(columns)}[_place] AS variable", value_name
    )


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def add_missing_groups(
    summary: DataFrame, column: str, groups: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return a row for each of ``groups``. Missing groups get 0 in the ``zero`` columns and null elsewhere."""
    groups_df = summary.sparkSession.sql(
        f"SELECT explode({array_literal(groups)}) AS {quoted(column)}"
    )
    return groups_df.join(summary, column, "left").fillna(0, list(zero))


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each group's summary to its rows. The join is null-safe, so null is its own group, as in ``groupBy``.

    The summary is materialised first so that Spark knows its size. With a few large groups, Spark broadcasts
    it and avoids shuffling ``df``. Otherwise it shuffles the rows and splits any skewed partitions.
    """
    aliases = {column: f"_group_{index}" for index, column in enumerate(by)}
    join_condition = " AND ".join(
        f"{quoted(column)} <=> {alias}" for column, alias in aliases.items()
    )
    return df.join(
        materialise(summary).withColumnsRenamed(aliases), F.expr(join_condition)
    ).drop(*aliases.values())


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``order_by`` (nulls sort first). Rows are partially aggregated before the shuffle."""
    value_columns = [quoted(column) for column in df.columns if column not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest.selectExpr(
        *[
            quoted(name) if name in key else f"_latest.{quoted(name)}"
            for name in df.columns
        ]
    )
