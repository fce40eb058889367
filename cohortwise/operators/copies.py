"""Represent duplicate rows as copy counts.

Each distinct row is stored once, with its count in ``n_copies``. Joins multiply these counts instead
of fanning out the rows, so a row that was exported a million times does not become a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import quoted
from cohortwise.runtime import materialise

COPY_COUNT_COLUMN = "n_copies"

# Rows with more copies than this are split into chunks of this size and expanded across multiple tasks.
COPIES_PER_PORTION = 1_000


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their copy counts. Nulls are treated as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias(COPY_COUNT_COLUMN)
    )


def join_with_counts(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join two deduplicated DataFrames and multiply their copy counts."""
    joined_df = left_df.join(
        right_df.withColumnRenamed(COPY_COUNT_COLUMN, "_other_copies"), list(key)
    )
    columns = [
        quoted(column)
        for column in joined_df.columns
        if column not in (COPY_COUNT_COLUMN, "_other_copies")
    ]
    return joined_df.selectExpr(
        *columns, f"{COPY_COUNT_COLUMN} * _other_copies AS {COPY_COUNT_COLUMN}"
    )


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Restore duplicates by repeating each row ``n_copies`` times."""
    df = materialise(df)
    chunks_df = (
        df.filter(f"{COPY_COUNT_COLUMN} > {COPIES_PER_PORTION}")
        .selectExpr(
            "*",
            f"explode(sequence(0, {COPY_COUNT_COLUMN} - 1, {COPIES_PER_PORTION})) AS _first",
        )
        .withColumn(
            COPY_COUNT_COLUMN,
            F.expr(f"least({COPY_COUNT_COLUMN} - _first, {COPIES_PER_PORTION})"),
        )
        .drop("_first")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    combined_df = df.filter(f"{COPY_COUNT_COLUMN} <= {COPIES_PER_PORTION}").unionByName(
        chunks_df
    )
    return combined_df.selectExpr(
        "*", f"explode(array_repeat(true, int({COPY_COUNT_COLUMN}))) AS _copy"
    ).drop(COPY_COUNT_COLUMN, "_copy")
