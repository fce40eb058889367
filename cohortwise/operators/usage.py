"""Usage metrics for the virtual learning environment, over time and by activity type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.operators.engagement import aggregate_by_activity, get_student_clicks
from cohortwise.schemas import ENROLMENT_KEY, OUTCOME, PRESENTATION_KEY, SUBMISSION_KEY

RECENT_DAYS = 14

# Sketches with 2**14 registers have a standard error of 0.8%.
HLL_PRECISION = 14


def weekly_engagement(
    enrolments: DataFrame, clicks: DataFrame, sites: DataFrame
) -> DataFrame:
    """Aggregate active students, mean active days and mean clicks by presentation, final result and week."""
    cohort_key = [*PRESENTATION_KEY, OUTCOME]
    enrolled = (
        enrolments.select(*ENROLMENT_KEY, OUTCOME).dropna(subset=OUTCOME).distinct()
    )
    student_weeks = (
        get_student_clicks(clicks, sites)
        .filter("date IS NOT NULL")
        .groupBy(*ENROLMENT_KEY, F.expr("int(floor(date / 7)) AS week"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1, pmod(date, 7)))) AS n_days"),
            F.expr("sum(sum_click) AS clicks"),
            F.expr("count(sum_click) AS n_counted"),
        )
    )
    cohort_weeks = (
        student_weeks.join(enrolled, ENROLMENT_KEY)
        .groupBy(*cohort_key, "week")
        .agg(
            F.expr("count(*) AS n_active"),
            F.expr("avg(n_days) AS mean_days"),
            F.expr("try_divide(sum(clicks), sum(n_counted)) AS avg_sum_clicks"),
        )
    )
    enrolment_counts = enrolled.groupBy(cohort_key).agg(
        F.count("*").alias("n_enrolled")
    )
    weekly_stats = cohort_weeks.join(enrolment_counts, cohort_key).withColumn(
        "active_share", F.expr("n_active / n_enrolled")
    )
    return weekly_stats.select(
        *cohort_key,
        "week",
        "n_enrolled",
        "n_active",
        "active_share",
        "mean_days",
        "avg_sum_clicks",
    )


def activity_uptake(
    enrolments: DataFrame, clicks: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute the share of each presentation's students who used each activity type that it offers."""
    activity_key = [*PRESENTATION_KEY, "activity_type"]
    enrolled = enrolments.select(ENROLMENT_KEY).distinct()
    site_counts = (
        sites.filter("activity_type IS NOT NULL")
        .groupBy(activity_key)
        .agg(F.count("*").alias("n_sites"))
    )
    enrolment_counts = enrolled.groupBy(PRESENTATION_KEY).agg(
        F.count("*").alias("n_enrolled")
    )
    # Use an inner join: Spark would push a semi join below the aggregation, shuffling and sorting the whole click log.
    usage_counts = (
        aggregate_by_activity(clicks, sites)
        .join(enrolled, ENROLMENT_KEY)
        .groupBy(activity_key)
        .agg(F.expr("count_if(n_days > 0) AS n_users"), F.expr("sum(n_days) AS n_days"))
    )
    return (
        site_counts.join(enrolment_counts, PRESENTATION_KEY, "left")
        .join(usage_counts, activity_key, "left")
        .fillna(0, ["n_enrolled", "n_users", "n_days"])
        .selectExpr(
            *activity_key,
            "n_sites",
            "n_enrolled",
            "n_users",
            "try_divide(n_users, n_enrolled) AS pct_utilized",
            "try_divide(n_days, n_enrolled) AS average_days",
        )
    )


def estimate_reach(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """Estimate distinct students and student days per module and activity type. Only HLL sketches are shuffled."""
    student_day = F.expr(
        "if(date IS NULL, NULL, xxhash64(code_presentation, id_student, date))"
    )
    return (
        get_student_clicks(clicks, sites)
        .filter("activity_type IS NOT NULL")
        .withColumn("student_day", student_day)
        .groupBy("code_module", "activity_type")
        .agg(
            F.count("*").alias("n_records"),
            _estimate_distinct("id_student").alias("n_students"),
            _estimate_distinct("student_day").alias("n_active_days"),
        )
    )


def _estimate_distinct(column: str) -> Column:
    """Estimate the distinct count with a HyperLogLog sketch.

    An unmerged sketch's estimate depends on input order, so the sketch is unioned with itself.
    """
    sketch = F.hll_sketch_agg(column, HLL_PRECISION)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def get_submission_deadlines(
    submissions: DataFrame, assessments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return distinct submissions with their enrolment key and ``due_day``, which defaults to the course end."""
    deadlines = assessments.join(courses, PRESENTATION_KEY, "left").selectExpr(
        *PRESENTATION_KEY,
        "id_assessment",
        "coalesce(date, module_presentation_length) AS due_day",
    )
    return (
        submissions.select(SUBMISSION_KEY).distinct().join(deadlines, "id_assessment")
    )


def aggregate_pre_deadline_engagement(
    deadlines: DataFrame,
    clicks: DataFrame,
    sites: DataFrame,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Aggregate engagement before each deadline, both cumulatively and over the preceding ``recent_days``.

    ``deadlines`` comes from ``get_submission_deadlines``. Joining it to the click log would fan out the
    records, so it is unioned with the daily totals and aggregated over trailing windows instead. Each
    window partition holds one enrolment, so its size is bounded by the course length.
    """
    daily_clicks = (
        get_student_clicks(clicks, sites)
        .filter("date IS NOT NULL")
        .groupBy(*ENROLMENT_KEY, F.expr("bigint(date) AS day"))
        .agg(
            F.expr("sum(sum_click) AS clicks"), F.expr("count(sum_click) AS n_counted")
        )
    )
    timeline = daily_clicks.unionByName(
        deadlines.selectExpr("*", "bigint(due_day) AS day"), allowMissingColumns=True
    )
    enrolment_window = Window.partitionBy(ENROLMENT_KEY).orderBy("day")
    metrics = []
    for period, start in {
        "before": Window.unboundedPreceding,
        "recent": -recent_days,
    }.items():
        frame = enrolment_window.rangeBetween(start, -1)
        metrics += [
            F.count("n_counted").over(frame).alias(f"n_days_{period}"),
            F.try_divide(
                F.sum("clicks").over(frame), F.sum("n_counted").over(frame)
            ).alias(f"avg_clicks_{period}"),
        ]
    return timeline.select(*SUBMISSION_KEY, "due_day", *metrics).filter(
        "id_assessment IS NOT NULL"
    )
