"""Exact sets of days as fixed-width bitmaps.

``count(DISTINCT day)`` shuffles one row per distinct day, and ``collect_set`` lacks whole-stage codegen.
A bitmap is a few longs that ``bit_or`` partially aggregates before the shuffle, and that can be stored
and merged later. One block covers days -64 to 319, enough for a whole course. Any other day falls
in another block, so the sets are exact for every integer: group by ``BLOCK_COLUMN``, then sum the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMN = "day_block"
BITMAP_COLUMNS = [f"day_bits_{index}" for index in range(6)]


def _word_index(day_col: str) -> str:
    return f"(shiftright({day_col}, 6) + 1)"


def _word_index_in_block(day_col: str) -> str:
    return f"pmod({_word_index(day_col)}, {len(BITMAP_COLUMNS)})"


def day_block_index(day_col: str) -> Column:
    """Return the grouping key for ``collect_day_bitmaps``. Null days map to block 0 and set no bits."""
    return F.expr(
        f"coalesce({_word_index(day_col)} - {_word_index_in_block(day_col)}, 0) AS {BLOCK_COLUMN}"
    )


def collect_day_bitmaps(day_col: str) -> list[Column]:
    """Aggregate one block's days into a bitmap. Relies on shift distances for longs being taken modulo 64."""
    return [
        F.expr(
            f"bit_or(if({_word_index_in_block(day_col)} = {index}, shiftleft(1L, {day_col}), 0L)) AS {word}"
        )
        for index, word in enumerate(BITMAP_COLUMNS)
    ]


def count_days() -> Column:
    """Count the days in each row's bitmap."""
    return F.expr(" + ".join(f"bit_count({word})" for word in BITMAP_COLUMNS))


def count_union_days() -> Column:
    """Return an aggregate that counts the distinct days across one block's bitmaps."""
    return F.expr(" + ".join(f"bit_count(bit_or({word}))" for word in BITMAP_COLUMNS))


def union_new_days(is_new: str) -> list[Column]:
    """Aggregate one block's bitmaps, keeping the days that appear only in rows matching ``is_new``."""
    return [
        F.expr(
            f"bit_or(if({is_new}, {word}, 0L)) & ~bit_or(if({is_new}, 0L, {word})) AS {word}"
        )
        for word in BITMAP_COLUMNS
    ]


def explode_days(
    bitmaps_df: DataFrame, keep_cols: Sequence[str], day_col: str
) -> DataFrame:
    """Explode each bitmap into one row per day."""
    return (
        bitmaps_df.selectExpr(
            *keep_cols,
            BLOCK_COLUMN,
            f"posexplode(array({', '.join(BITMAP_COLUMNS)})) AS (word, bits)",
        )
        .filter("bits != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(bits, bit) = 1")
        .selectExpr(
            *keep_cols, f"shiftleft({BLOCK_COLUMN} + word - 1, 6) + bit AS {day_col}"
        )
    )
