"""Master table cleaning: null handling, deduplication and outlier capping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import literal, quoted
from cohortwise.operators import quantiles
from cohortwise.operators.copies import COPY_COUNT_COLUMN, deduplicate_with_counts
from cohortwise.operators.reshape import (
    join_group_summary,
    select_columns,
    melt_numbers,
)
from cohortwise.runtime import materialise

# Long-tailed columns are capped at their 98th percentile.
CAP_QUANTILE = 0.98
CAP_RANK_ERROR = 1e-4


def fill_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0, or with '0' in string columns."""
    dtypes = dict(df.dtypes)
    return _replace(
        df,
        {
            name: f"coalesce({quoted(name)}, CAST(0 AS {dtypes[name]}))"
            for name in columns
        },
    )


def apply_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Clip each column to its upper cap, casting to double and preserving nulls."""
    expressions = {}
    for name, cap in caps.items():
        capped_sql = f"least(double({quoted(name)}), {literal(cap)})"
        expressions[name] = (
            f"if({quoted(name)} IS NULL, NULL, {capped_sql})"
            if df.schema[name].nullable
            else capped_sql
        )
    return _replace(df, expressions)


def _replace(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


class CleaningPipeline:
    """Cleaning stages and reports for one table. Stage outputs are built on first access and reused.

    Order matters, because each stage operates on the output of the previous one:

    1. Mark all-null columns as ``dropped``.
    2. Remove rows that are missing a ``required`` value.
    3. Fill the remaining nulls with 0 and deduplicate, producing ``filled``.
    4. Cap ``skewed`` columns at a percentile that includes the filled zeros, producing ``capped``.

    Dropped columns are retained as nulls so that the schema does not depend on the data; use
    ``without_dropped`` to remove them. Set ``unique`` if the rows have a unique key, to skip the
    deduplication shuffle. Set ``shared_values`` if multiple rows have the same values in all skewed
    columns, to pre-aggregate them before unpivoting.
    """

    def __init__(
        self,
        table: DataFrame,
        required: Sequence[str],
        skewed: Sequence[str],
        *,
        unique: bool = False,
        shared_values: bool = False,
        cap_level: float = CAP_QUANTILE,
    ):
        self.input = materialise(table)
        self.n_input_rows, *non_null_counts = self.input.selectExpr(
            "count(*)", *[f"count({quoted(column)})" for column in table.columns]
        ).first()
        self.dropped = [
            column
            for column, count in zip(table.columns, non_null_counts)
            if count == 0
        ]
        self.skewed = self.kept(skewed)
        self._skewed_or_dropped = list(skewed)
        self._complete = self.input.dropna(subset=list(required))
        self._unique = unique
        self._shared_values = shared_values
        self._cap_level = {"cap": cap_level}

    def kept(self, columns: Iterable[str]) -> list[str]:
        """Return the given columns, excluding any that were dropped."""
        return [column for column in columns if column not in self.dropped]

    def without_dropped(self, df: DataFrame) -> DataFrame:
        """Remove the dropped columns, unless the input was empty: a table with no columns cannot be written."""
        return (
            df.selectExpr(*map(quoted, self.kept(df.columns)))
            if self.n_input_rows
            else df
        )

    @cached_property
    def filled(self) -> DataFrame:
        """The rows that have all required values, null-filled and deduplicated."""
        df = self._complete.drop(COPY_COUNT_COLUMN)
        df = fill_nulls(df, self.kept(df.columns))
        return df if self._unique else materialise(df.distinct())

    @cached_property
    def caps(self) -> dict[str, float]:
        """The exact cap for each skewed column that has non-null values."""
        return (
            dict(self._exact_caps(self._distribution()).collect())
            if self.skewed
            else {}
        )

    @cached_property
    def capped(self) -> DataFrame:
        """``filled`` with the skewed columns capped and cast to double."""
        return apply_caps(
            self.filled,
            dict.fromkeys(self._skewed_or_dropped, float("inf")) | self.caps,
        )

    def count_repeats(self) -> int:
        """Count the duplicate rows removed, including any recorded in the input's copy count column."""
        n_complete = self._complete.agg(
            F.sum(COPY_COUNT_COLUMN)
            if COPY_COUNT_COLUMN in self.input.columns
            else F.count("*")
        ).first()[0]
        return (n_complete or 0) - self.filled.count()

    def cap_report(self) -> DataFrame:
        """Report the exact cap, maximum value and number of capped values for each skewed column."""
        counts_df = materialise(self._distribution())
        return (
            join_group_summary(counts_df, self._exact_caps(counts_df), ["variable"])
            .groupBy("variable", "cap")
            .agg(
                F.expr("max(value) AS max_value"),
                F.expr("sum(if(value > cap, n, 0)) AS n_capped"),
            )
        )

    def estimated_cap_report(self) -> DataFrame:
        """Report an approximate cap and the exact number of values above it for each skewed column.

        Caps are estimated with a quantile sketch to avoid shuffling the values.
        """
        long_df = melt_numbers(self.filled, self.skewed)
        estimates_df = quantiles.approximate_quantiles(
            long_df, ["variable"], self._cap_level, CAP_RANK_ERROR
        )
        caps = dict(estimates_df.select("variable", "cap").collect())
        return (
            long_df.selectExpr("*", f"{_cap_lookup_sql(caps)} AS cap")
            .groupBy("variable")
            .agg(
                F.expr("count(*) AS n"),
                F.expr("max(cap) AS cap"),
                F.expr("count_if(value > cap) AS n_capped"),
            )
        )

    def values_by_stage(self) -> DataFrame:
        """Return value counts for each skewed column before and after capping.

        Counts are aggregated only once, before capping, so a cap value may appear in multiple rows.
        """
        capped_sql = f"least(value, {_cap_lookup_sql(self.caps)})"
        return self._distribution().selectExpr(
            "variable",
            "n",
            f"stack(2, 'before', value, 'after', {capped_sql}) AS (stage, value)",
        )

    def box_report(self) -> DataFrame:
        """Report box plot statistics for each skewed column before and after capping."""
        return quantiles.box_statistics(
            self.values_by_stage(), ["stage", "variable"], self.n_input_rows
        )

    def _distribution(self) -> DataFrame:
        if not self._shared_values:
            return quantiles.value_counts(
                melt_numbers(self.filled, self.skewed), ["variable"]
            )
        deduplicated_df = deduplicate_with_counts(
            select_columns(self.filled, self.skewed)
        )
        return quantiles.value_counts(
            melt_numbers(deduplicated_df, self.skewed, [COPY_COUNT_COLUMN]),
            ["variable"],
            COPY_COUNT_COLUMN,
        )

    def _exact_caps(self, counts_df: DataFrame) -> DataFrame:
        quantiles_df = quantiles.exact_quantiles(
            counts_df, ["variable"], self._cap_level, self.n_input_rows
        )
        return quantiles_df.select("variable", "cap")


def _cap_lookup_sql(caps: Mapping[str, float]) -> str:
    entries = ", ".join(
        f"{literal(name)}, {literal(cap)}" for name, cap in caps.items()
    )
    return f"try_element_at(CAST(map({entries}) AS map<string, double>), variable)"
