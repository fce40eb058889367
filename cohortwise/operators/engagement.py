"""Aggregate the click log into engagement metrics per enrolment.

The click log is by far the largest table, and a single shared login can skew it heavily. Each operator
therefore scans it once and computes *partial aggregates* before any shuffle: a set of days and three
sums per group. Each task shuffles one row per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions import day_sets
from cohortwise.functions.sql_text import array_literal
from cohortwise.operators.ordering import add_rank
from cohortwise.schemas import (
    ACTIVITY_TYPES,
    CLICKS_PREFIX,
    DAYS_PREFIX,
    ENROLMENT_KEY,
    PRESENTATION_KEY,
    SITE_KEY,
    TOTAL_COLUMNS,
    activity_columns,
)

_MEAN_CLICKS = "try_divide(sum(clicks), sum(n_counted))"


def add_activity_type(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the site's ``activity_type`` to each click record, dropping records with no matching site.

    Spark broadcasts ``sites`` when its files are small, and otherwise splits skewed partitions.
    """
    return clicks.join(sites.select(*SITE_KEY, "activity_type"), SITE_KEY).selectExpr(
        *clicks.columns, "activity_type"
    )


def get_student_clicks(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the click records that have a student ID, with their activity type."""
    return add_activity_type(clicks, sites).filter("id_student IS NOT NULL")


def active_enrolments(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the enrolment keys of ``build_wide_features`` without the cost of computing the features."""
    return (
        get_student_clicks(clicks, sites)
        .filter("activity_type IS NOT NULL")
        .select(ENROLMENT_KEY)
        .distinct()
    )


def index_clicks_by_activity(
    clicks: DataFrame, sites: DataFrame, activities: Sequence[str]
) -> DataFrame:
    """Return the ``get_student_clicks`` records with the activity type encoded as a cheaper integer ``slot``.

    ``slot`` is the type's 1-based index in ``activities``. Unlisted types map to 0, and null types stay null.
    """
    slot_sql = (
        f"int(array_position({array_literal(activities)}, activity_type)) AS slot"
    )
    site_lookup = sites.selectExpr(
        "id_site", *[f"{key} AS _site_{key}" for key in PRESENTATION_KEY], slot_sql
    )
    # BETWEEN leaves id_site as the only join key, which is faster. With "=", Spark would also hash
    # both presentation key columns for every record.
    same_presentation = " AND ".join(
        f"{key} BETWEEN _site_{key} AND _site_{key}" for key in PRESENTATION_KEY
    )
    records = (
        clicks.filter("id_student IS NOT NULL")
        .join(site_lookup, "id_site")
        .filter(same_presentation)
    )
    return records.drop(*[f"_site_{key}" for key in PRESENTATION_KEY])


def tally(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial aggregates of click records. Results from separate loads can be unioned and re-aggregated."""
    return records.groupBy(*by, day_sets.day_block_index("date")).agg(
        *day_sets.collect_day_bitmaps("date"),
        F.expr("count(*) AS n_records"),
        F.expr("count(sum_click) AS n_counted"),
        F.expr("sum(sum_click) AS clicks"),
    )


def aggregate_engagement(
    partial_aggs: DataFrame, by: Sequence[str], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_records``, the sums of ``sum_columns``, ``n_days`` and ``avg_sum_clicks`` for each group."""
    count_columns = ["n_records", *sum_columns]
    return (
        partial_aggs.repartition(*by)
        .groupBy(*by, day_sets.BLOCK_COLUMN)
        .agg(
            day_sets.count_union_days().alias("n_days"),
            *_sum_exprs([*count_columns, "n_counted", "clicks"]),
        )
        .groupBy(*by)
        .agg(
            *_sum_exprs([*count_columns, "n_days"]),
            F.expr(f"{_MEAN_CLICKS} AS avg_sum_clicks"),
        )
    )


def _sum_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def enrolment_totals(
    partial_aggs: DataFrame, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each enrolment's record count, active days and mean clicks per record across all activities."""
    totals = aggregate_engagement(partial_aggs, ENROLMENT_KEY, sum_columns)
    return totals.withColumnsRenamed(
        {"n_days": "total_n_days", "avg_sum_clicks": "avg_total_sum_clicks"}
    )


def aggregate_by_activity(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute active days and mean clicks per record for each enrolment and non-null activity type."""
    group_keys = [*ENROLMENT_KEY, "activity_type"]
    activity_clicks = get_student_clicks(clicks, sites).filter(
        "activity_type IS NOT NULL"
    )
    return (
        tally(activity_clicks, group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum(day_sets.count_days()).alias("n_days"),
            F.expr(f"{_MEAN_CLICKS} AS avg_sum_clicks"),
        )
    )


def build_wide_features(
    clicks: DataFrame, sites: DataFrame, activities: Sequence[str] = ACTIVITY_TYPES
) -> DataFrame:
    """Build one row per enrolment with active days and mean clicks, for each of ``activities`` and in total.

    Features are null for activities with no records. The totals cover all records, so a day with two
    activities counts once. Enrolments whose records all have a null activity type are dropped.
    """
    slots = range(1, len(activities) + 1)
    pivot_exprs = [
        F.expr(f"sum({measure}) FILTER (WHERE slot = {slot}) AS {measure}_{slot}")
        for slot in slots
        for measure in ("days", "clicks", "n_counted")
    ]
    block_totals = (
        tally(
            index_clicks_by_activity(clicks, sites, activities),
            [*ENROLMENT_KEY, "slot"],
        )
        .withColumn("days", day_sets.count_days())
        .repartition(*ENROLMENT_KEY)
        .groupBy(*ENROLMENT_KEY, day_sets.BLOCK_COLUMN)
        .agg(
            *pivot_exprs,
            *_sum_exprs(["clicks", "n_counted"]),
            day_sets.count_union_days().alias("all_days"),
            F.expr("count(slot) AS n_typed"),
        )
    )
    features = block_totals.groupBy(ENROLMENT_KEY).agg(
        *[F.expr(f"sum(days_{slot})") for slot in slots],
        *[
            F.expr(f"try_divide(sum(clicks_{slot}), sum(n_counted_{slot}))")
            for slot in slots
        ],
        F.expr("sum(all_days)"),
        F.expr(_MEAN_CLICKS),
        F.expr("sum(n_typed) > 0 AS is_typed"),
    )
    return (
        features.filter("is_typed")
        .drop("is_typed")
        .toDF(*ENROLMENT_KEY, *activity_columns(activities), *TOTAL_COLUMNS)
    )


def activity_totals(engagement: DataFrame) -> DataFrame:
    """Summarise ``aggregate_by_activity`` output per type, with its ``rank`` and each measure's count and sum."""
    agg_exprs = [
        F.expr(
            f"struct(count({column}) AS n, double(sum({column})) AS total) AS {name}"
        )
        for name, column in {"days": "n_days", "clicks": "avg_sum_clicks"}.items()
    ]
    return add_rank(
        engagement.groupBy("activity_type").agg(*agg_exprs), [], ["activity_type"]
    )


def describe_pivot(
    totals: DataFrame, n_types: int, n_enrolments: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive each pivoted column's 1-based position, non-null count, null count and sum from ``activity_totals``."""
    days_row_sql = f"rank, '{DAYS_PREFIX}', days"
    clicks_row_sql = f"rank + {n_types}, '{CLICKS_PREFIX}', clicks"
    return totals.selectExpr(
        "*", f"stack(2, {days_row_sql}, {clicks_row_sql}) AS (place, prefix, cells)"
    ).selectExpr(
        "int(place) AS position",
        "prefix || activity_type AS column_name",
        "cells.n AS n_filled",
        f"{n_enrolments} - cells.n AS n_nulls",
        "cells.total",
        *keep,
    )


def pivot_activities(engagement: DataFrame, activities: Sequence[str]) -> DataFrame:
    """Pivot ``aggregate_by_activity`` output into two columns for each of ``activities``, keeping all enrolments."""
    slots = range(1, len(activities) + 1)
    pivoted = (
        engagement.selectExpr(
            "*",
            f"int(array_position({array_literal(activities)}, activity_type)) AS slot",
        )
        .repartition(*ENROLMENT_KEY)
        .groupBy(ENROLMENT_KEY)
        .pivot("slot", list(slots))
        .agg(F.max("n_days").alias("days"), F.max("avg_sum_clicks").alias("clicks"))
    )
    pivot_columns = [
        f"`{slot}_{measure}`" for measure in ("days", "clicks") for slot in slots
    ]
    return pivoted.selectExpr(*ENROLMENT_KEY, *pivot_columns).toDF(
        *ENROLMENT_KEY, *activity_columns(activities)
    )
