"""Join the raw tables into master tables and audit the rows those joins drop.

Clicks are always aggregated before they are joined to students, and master tables are deduplicated
with copy counts (see ``copies``), so no enrolment is a hot key. There are no broadcast hints: Spark
broadcasts a side only when it is small, and otherwise shuffles it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.copies import (
    COPY_COUNT_COLUMN,
    deduplicate_with_counts,
    join_with_counts,
)
from cohortwise.schemas import ENROLMENT_KEY, PRESENTATION_KEY, SITE_KEY, SUBMISSION_KEY

SUBMISSION_COLUMNS = ["id_assessment", "assessment_type", "date_submitted", "score"]


def join_registrations(students: DataFrame, registrations: DataFrame) -> DataFrame:
    """Deduplicate and join students and registrations, multiplying the copy counts of matching rows."""
    return join_with_counts(
        deduplicate_with_counts(students),
        deduplicate_with_counts(registrations),
        ENROLMENT_KEY,
    )


def build_enrolment_master(
    students: DataFrame, registrations: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Join registered enrolments to their engagement, with copy counts. Enrolments with no engagement are dropped."""
    return join_registrations(students, registrations).join(engagement, ENROLMENT_KEY)


def enrich_submissions(submissions: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add the assessment's presentation and type to each submission, dropping unmatched submissions."""
    return submissions.join(
        assessments.select("id_assessment", *PRESENTATION_KEY, "assessment_type"),
        "id_assessment",
    )


def build_submission_master(
    submissions: DataFrame, assessments: DataFrame, master: DataFrame
) -> DataFrame:
    """Join each submission to its enrolment's row from ``build_enrolment_master``, with copy counts."""
    joined = join_with_counts(
        master,
        enrich_submissions(deduplicate_with_counts(submissions), assessments),
        ENROLMENT_KEY,
    )
    columns = [
        column
        for column in [*master.columns, *SUBMISSION_COLUMNS]
        if column in joined.columns
    ]
    return joined.selectExpr(
        *[column for column in columns if column != COPY_COUNT_COLUMN],
        COPY_COUNT_COLUMN
    )


def join_submission_engagement(
    submissions: DataFrame, assessments: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Join each distinct submission to its enrolment's engagement over the whole course."""
    enriched = enrich_submissions(
        submissions.select(SUBMISSION_KEY).distinct(), assessments
    )
    return enriched.select(*ENROLMENT_KEY, "id_assessment").join(
        engagement, ENROLMENT_KEY
    )


def audit_dropped_rows(
    students: DataFrame, registrations: DataFrame, clicks: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count each presentation's enrolments and click records by the first drop reason that applies, if any."""
    site_lookup = sites.selectExpr(*SITE_KEY, "activity_type IS NOT NULL AS is_typed")
    click_counts = (
        clicks.join(site_lookup, SITE_KEY, "left")
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.expr("count(*) AS n_all"),
            F.expr("count(is_typed) AS n_known"),
            F.expr("bool_or(is_typed) AS active"),
        )
    )
    enrolled = students.groupBy(ENROLMENT_KEY).agg(
        F.expr("count(imd_band) > 0 AS has_band")
    )
    registered = (
        registrations.select(ENROLMENT_KEY)
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    enrolments = (
        enrolled.withColumn("enrolled", F.lit(True))
        .join(registered, ENROLMENT_KEY, "left")
        .join(click_counts, ENROLMENT_KEY, "full")
        .fillna(False)
        .fillna(0, ["n_all", "n_known"])
    )
    return enrolments.groupBy(PRESENTATION_KEY).agg(
        F.expr("count_if(enrolled AND NOT registered) AS n_unregistered"),
        F.expr("count_if(registered AND NOT active) AS n_inactive"),
        F.expr("count_if(registered AND active AND NOT has_band) AS n_no_imd_band"),
        F.expr("count_if(registered AND active AND has_band) AS n_kept"),
        F.expr("sum(if(id_student IS NULL, n_all, 0)) AS n_records_no_student"),
        F.expr(
            "sum(if(id_student IS NULL, 0, n_all - n_known)) AS n_records_unknown_site"
        ),
        F.expr(
            "sum(if(id_student IS NULL OR enrolled, 0, n_known)) AS n_records_unenrolled"
        ),
        F.expr("sum(if(enrolled, n_known, 0)) AS n_records_matched"),
    )
