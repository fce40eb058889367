"""Reports on how students use the virtual learning environment."""

import math

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.derived import overall_total_clicks
from cohortwise.operators import engagement, joins, usage
from cohortwise.operators.correlation import correlations
from cohortwise.operators.quantiles import QUARTILES, approximate_quantiles
from cohortwise.runtime import freeing_intermediates, materialise, clone_session
from cohortwise.schemas import ACTIVITY_COLUMNS, ENROLMENT_KEY, TOTAL_COLUMNS
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.outputs import Outputs

CLICK_TABLES = ["student_vle", "vle"]
QUARTILE_RANK_ERROR = 1e-3

# A pivot with more activity types than this is split across several tables that share the enrolment key.
TYPES_PER_TABLE = 500


def click_activity_join(spark: SparkSession, source: str) -> DataFrame:
    """Add the site's activity type to each click record that matches a known site."""
    return engagement.add_activity_type(*Catalog(spark, source).tables(*CLICK_TABLES))


def activity_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Compute active days and mean clicks per record for each enrolment and activity type."""
    return engagement.aggregate_by_activity(
        *Catalog(spark, source).tables(*CLICK_TABLES)
    )


def engagement_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each enrolment's record count, active days and mean clicks across all activities."""
    clicks = engagement.get_student_clicks(
        *Catalog(spark, source).tables(*CLICK_TABLES)
    )
    totals = engagement.enrolment_totals(engagement.tally(clicks, ENROLMENT_KEY))
    return totals.withColumn("overall_total_clicks", overall_total_clicks())


def engagement_features(spark: SparkSession, source: str) -> DataFrame:
    """Build one wide row per enrolment: active days and mean clicks for each standard activity and in total."""
    return engagement.build_wide_features(*Catalog(spark, source).tables(*CLICK_TABLES))


@freeing_intermediates()
def activity_pivot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Pivot engagement on the activity types in the data, save the wide table, and return a summary of its columns.

    Types beyond ``TYPES_PER_TABLE`` are written to ``activity_pivot_1``, ``activity_pivot_2`` and so on. The
    summary is saved as ``activity_pivot_columns``, where ``part`` identifies the table that holds each column.
    """
    # Activity types that differ only in case are distinct, and each needs its own columns.
    case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    outputs = Outputs(case_sensitive_spark, output)
    long_df = materialise(activity_engagement(case_sensitive_spark, source))
    type_totals = engagement.activity_totals(long_df).selectExpr(
        "*", f"(rank - 1) div {TYPES_PER_TABLE} AS part"
    )
    type_totals = materialise(type_totals)
    n_types = type_totals.count()
    for part in range(max(1, math.ceil(n_types / TYPES_PER_TABLE))):
        activities = sorted(
            row.activity_type for row in type_totals.filter(f"part = {part}").collect()
        )
        table_name = f"activity_pivot_{part}" if part else "activity_pivot"
        wide_df = outputs.write_table(
            table_name, engagement.pivot_activities(long_df, activities)
        )
    outputs.write_table(
        "activity_pivot_columns",
        engagement.describe_pivot(type_totals, n_types, wide_df.count(), ["part"]),
    )
    return spark.read.parquet(outputs.path("activity_pivot_columns")).drop("part")


def assessment_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Join each submission to its enrolment's whole-course engagement features."""
    *assessment_tables, clicks, sites = Catalog(spark, source).tables(
        "student_assessment", "assessments", *CLICK_TABLES
    )
    return joins.join_submission_engagement(
        *assessment_tables, engagement.build_wide_features(clicks, sites)
    )


def engagement_before_deadline(spark: SparkSession, source: str) -> DataFrame:
    """Compute engagement before each submission's deadline, to avoid leaking later clicks into score analysis."""
    *assessment_tables, clicks, sites = Catalog(spark, source).tables(
        "student_assessment", "assessments", "courses", *CLICK_TABLES
    )
    return usage.aggregate_pre_deadline_engagement(
        usage.get_submission_deadlines(*assessment_tables), clicks, sites
    )


def weekly_engagement_by_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Report weekly engagement by presentation and final result, to show when students disengage."""
    return usage.weekly_engagement(
        *Catalog(spark, source).tables("student_info", *CLICK_TABLES)
    )


def utilisation_by_presentation(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of each presentation's students who use each activity type that it offers."""
    return usage.activity_uptake(
        *Catalog(spark, source).tables("student_info", *CLICK_TABLES)
    )


def engagement_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations between all engagement columns, using pairwise-complete observations."""
    return correlations(
        engagement_features(spark, source), [*ACTIVITY_COLUMNS, *TOTAL_COLUMNS]
    )


def approx_activity_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct students and student days for each module and activity type."""
    return usage.estimate_reach(*Catalog(spark, source).tables(*CLICK_TABLES))


def approx_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of the enrolments' mean clicks for each module and activity type."""
    mean_clicks = activity_engagement(spark, source).withColumnRenamed(
        "avg_sum_clicks", "value"
    )
    return approximate_quantiles(
        mean_clicks, ["code_module", "activity_type"], QUARTILES, QUARTILE_RANK_ERROR
    )
