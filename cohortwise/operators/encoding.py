"""Ordinal and dummy encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import accumulate
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, literal, quoted
from cohortwise.operators.ordering import add_rank
from cohortwise.operators.reshape import melt_categories
from cohortwise.runtime import materialise

# Maximum total number of categories to inline in the query plan. Above this, a lookup table is joined.
MAX_INLINE_CATEGORIES = 1_000


class OrdinalEncoder:
    """Encodes the categories of string columns as their 0-based rank in code point order."""

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit an encoder on the categories found in ``df``."""
        return cls(melt_categories(df, columns), columns)

    def __init__(self, categories: DataFrame, columns: Sequence[str]):
        """Initialise from ``variable`` and ``category`` pairs, such as those in ``table``. Duplicates are allowed."""
        self.columns = list(columns)
        self._distinct = (
            categories.select("variable", "category")
            .filter("category IS NOT NULL")
            .distinct()
        )
        rows = self._distinct.limit(MAX_INLINE_CATEGORIES + 1).collect()
        self._inline: dict[str, list[str]] | None = None
        if len(rows) <= MAX_INLINE_CATEGORIES:
            self._inline = {
                name: sorted(row.category for row in rows if row.variable == name)
                for name in columns
            }

    @cached_property
    def table(self) -> DataFrame:
        """The lookup table that maps each ``variable`` and ``category`` to its ``code``."""
        is_inline = self._inline is not None
        ranked = add_rank(
            self._distinct,
            ["variable"],
            ["category"],
            MAX_INLINE_CATEGORIES if is_inline else None,
        )
        codes = ranked.selectExpr("variable", "category", "int(rank - 1) AS code")
        return codes if is_inline else materialise(codes)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The number of categories in each column."""
        if self._inline is not None:
            return {
                column: len(categories) for column, categories in self._inline.items()
            }
        return dict.fromkeys(self.columns, 0) | dict(
            self.table.groupBy("variable").count().collect()
        )

    def encode(
        self, df: DataFrame, targets: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Replace categories with their codes, or write the codes to ``targets``. Unseen categories map to null."""
        if targets is None:
            targets = {column: column for column in self.columns}
        if self._inline is not None:
            codes = {
                target: f"int(nullif(array_position({array_literal(self._inline[column])}, {quoted(column)}), 0)) - 1"
                for column, target in targets.items()
            }
            return df.withColumns(
                {target: F.expr(code) for target, code in codes.items()}
            )
        for column, target in targets.items():
            # Materialise each column's lookup separately so a small one is broadcast even if the full table is large.
            codes = self.table.filter(F.col("variable") == column).selectExpr(
                "category AS _text", "code AS _code"
            )
            joined = df.join(
                materialise(codes), F.expr(f"{quoted(column)} = _text"), "left"
            )
            df = joined.withColumn(target, F.col("_code")).drop("_text", "_code")
        return df


class DummyEncoder:
    """Encodes categories as 0/1 indicators, dropping each column's first category to avoid collinearity.

    Indicators are indexed from 0, by column and then by category, and named ``<column>_<category>``.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._codebook = OrdinalEncoder.of(df, columns)
        self._sizes = {
            column: size for column, size in self._codebook.sizes.items() if size > 1
        }
        self._codes = {
            column: f"_code_{index}" for index, column in enumerate(self._sizes)
        }
        *start_positions, self.count = accumulate(
            (size - 1 for size in self._sizes.values()), initial=0
        )
        self._offsets = {
            column: start - 1 for column, start in zip(self._sizes, start_positions)
        }

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each indicator."""
        offsets = ", ".join(
            f"{literal(column)}, {offset}" for column, offset in self._offsets.items()
        )
        return self._codebook.table.filter("code > 0").selectExpr(
            f"code + CAST(map({offsets}) AS map<string, int>)[variable] AS position",
            "variable || '_' || category AS name",
        )

    def with_lists(self, df: DataFrame) -> DataFrame:
        """Add ``n_indicators``, and list each row's non-zero indicators in ``hot_positions`` and ``hot_names``."""
        code_columns = self._codes.items()
        positions = [
            f"if({code} > 0, {code} + {self._offsets[column]}, NULL)"
            for column, code in code_columns
        ]
        names = [
            f"if({code} > 0, {literal(column + '_')} || {quoted(column)}, NULL)"
            for column, code in code_columns
        ]
        return self._codebook.encode(df, self._codes).selectExpr(
            *map(quoted, df.columns),
            f"{self.count} AS n_indicators",
            f"array_compact(CAST(array({', '.join(positions)}) AS array<int>)) AS hot_positions",
            f"array_compact(CAST(array({', '.join(names)}) AS array<string>)) AS hot_names",
        )

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Add an ``indicator_<position>`` column for each indicator."""
        indicator_exprs = [
            f"int({self._codes[column]} <=> {code}) AS indicator_{code + self._offsets[column]}"
            for column, size in self._sizes.items()
            for code in range(1, size)
        ]
        return self._codebook.encode(df, self._codes).selectExpr(
            *map(quoted, df.columns), *indicator_exprs
        )

    def with_weighted_sum(
        self, df: DataFrame, weights: Sequence[float], name: str
    ) -> DataFrame:
        """Add the weighted sum of each row's indicators, using one lookup per column rather than per indicator."""
        terms = ["0D"]
        for column, size in self._sizes.items():
            column_weights = [
                0.0,
                *(weights[code + self._offsets[column]] for code in range(1, size)),
            ]
            terms.append(
                f"{array_literal(column_weights)}[coalesce({self._codes[column]}, 0)]"
            )
        encoded = self._codebook.encode(df, self._codes)
        return encoded.selectExpr(
            *map(quoted, df.columns), f"{' + '.join(terms)} AS {name}"
        )

    def with_vector(self, df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
        """Add the MLlib ``features`` vector: the sparse indicators followed by ``numeric_columns``."""
        # MLlib drops the last category, so rotate the codes to put the first category last.
        rotated_codes = [
            F.expr(f"pmod({self._codes[column]} - 1, {size})").alias(
                self._codes[column],
                metadata={"ml_attr": {"type": "nominal", "num_vals": size}},
            )
            for column, size in self._sizes.items()
        ]
        encoded = self._codebook.encode(df, self._codes).select(
            *map(quoted, df.columns), *rotated_codes
        )
        code_columns = list(self._codes.values())
        vector_columns = [f"{code}_vector" for code in code_columns]
        if code_columns:
            encoded = (
                OneHotEncoder(inputCols=code_columns, outputCols=vector_columns)
                .fit(encoded)
                .transform(encoded)
            )
        assembler = VectorAssembler(
            inputCols=[*vector_columns, *numeric_columns], outputCol="features"
        )
        return assembler.transform(encoded).drop(*code_columns, *vector_columns)
