"""Enrolment progress during a course: point-in-time engagement, coursework and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.derived import finite_or_null, overall_total_clicks
from cohortwise.operators import engagement
from cohortwise.operators.reshape import melt_categories
from cohortwise.schemas import (
    CLICK_FEATURES,
    ENROLMENT_KEY,
    PRESENTATION_KEY,
    SUBMISSION_KEY,
)


def engagement_at_cutoffs(
    clicks: DataFrame, sites: DataFrame, cutoff_days: Sequence[int]
) -> DataFrame:
    """Compute each enrolment's click features as of each ``cutoff_day``, inclusive.

    The log is scanned once and pre-aggregated by the earliest cutoff that includes each record.
    Only the partial aggregates are replicated across cutoffs.
    """
    days = sorted(set(cutoff_days))
    period = F.coalesce(*[F.when(F.col("date") <= day, day) for day in days])
    records = engagement.get_student_clicks(
        clicks.filter(F.col("date") <= days[-1]), sites
    ).withColumn("period", period)
    partial_aggs = engagement.tally(records, [*ENROLMENT_KEY, "period"]).withColumn(
        "cutoff_day", F.explode(F.lit(days))
    )
    totals = engagement.aggregate_engagement(
        partial_aggs.filter("period <= cutoff_day"), [*ENROLMENT_KEY, "cutoff_day"]
    )
    totals = totals.withColumnsRenamed(
        {"n_days": "total_n_days", "avg_sum_clicks": "avg_total_sum_clicks"}
    )
    totals = totals.withColumn("overall_total_clicks", overall_total_clicks())
    return totals.select(*ENROLMENT_KEY, "cutoff_day", *CLICK_FEATURES)


def add_coursework_features(
    enrolments: DataFrame, assessments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Add submitted, missed and late coursework counts, mean score and weighted mark to distinct enrolments.

    Coursework is any non-exam assessment. Missed submissions and those without a finite score count as 0 in
    ``weighted_mark`` and are excluded from ``mean_score``. Only finite, positive weights are used.
    """
    weight = F.when(F.col("weight") > 0, finite_or_null(F.col("weight")))
    coursework = assessments.filter("NOT assessment_type <=> 'Exam'").withColumn(
        "weight", weight
    )
    totals = coursework.groupBy(PRESENTATION_KEY).agg(
        F.expr("count(*) AS n_set"), F.expr("sum(weight) AS full_weight")
    )
    submitted = submissions.select(
        *SUBMISSION_KEY, "date_submitted", finite_or_null(F.col("score")).alias("score")
    ).distinct()
    submission_stats = (
        submitted.join(coursework, "id_assessment")
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.expr("count(*) AS n_submitted"),
            F.expr("count_if(date_submitted > date) AS n_late"),
            F.expr("avg(score) AS mean_score"),
            F.expr("sum(score * weight) AS earned"),
        )
    )
    joined = enrolments.join(submission_stats, ENROLMENT_KEY, "left").join(
        totals, PRESENTATION_KEY, "left"
    )
    count_exprs = ["n_submitted", "n_set - n_submitted AS n_missed", "n_late"]
    score_exprs = ["mean_score", "coalesce(earned, 0) / full_weight AS weighted_mark"]
    return joined.fillna(0, ["n_set", "n_submitted", "n_late"]).selectExpr(
        *enrolments.columns, *count_exprs, *score_exprs
    )


def retention_curves(durations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Kaplan-Meier curves per category of ``columns`` from each row's last ``day`` and ``left`` event flag.

    Each curve has one row per day with a withdrawal. Rows are pre-aggregated by day, so the size of a
    window partition is bounded by the number of days, however large the group.
    """
    keys = ["variable", "category"]
    daily = (
        melt_categories(durations, columns, keep=["day", "left"])
        .fillna({"category": "0"})
        .groupBy(*keys, "day")
    )
    daily = daily.agg(F.expr("count(*) AS n_ended"), F.expr("count_if(left) AS n_left"))
    at_risk = (
        F.sum("n_ended")
        .over(Window.partitionBy(keys).orderBy(F.desc("day")))
        .alias("n_at_risk")
    )
    event_days = daily.select(*keys, "day", at_risk, "n_left").filter("n_left > 0")
    retention = F.product(F.expr("(n_at_risk - n_left) / n_at_risk")).over(
        Window.partitionBy(keys).orderBy("day")
    )
    return event_days.withColumn("retention", retention)
