"""DuckDB SQL equivalents of the ``scores`` jobs that do not depend on a fitted model."""

from cohortwise.plans.cleaning_sql import box_stats_sql, capped, filled, melt_sql
from cohortwise.plans.engagement_sql import pearson_sql
from cohortwise.plans.master_sql import MASTER_COLUMNS, SUBMISSION_MASTER
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    GROUP_COLUMNS,
    INDICATOR_COLUMNS,
    MAIN_NUMERIC,
)

_COLUMNS = [
    *MASTER_COLUMNS,
    "id_assessment",
    "assessment_type",
    "date_submitted",
    "score",
]

CLEANED_SUBMISSIONS = f"""
SELECT *, total_n_days * avg_total_sum_clicks AS overall_total_clicks
FROM ({capped(filled(SUBMISSION_MASTER, _COLUMNS, "imd_band IS NOT NULL AND isfinite(score)"))})
"""

SCORE_BOX_STATS = box_stats_sql(
    f"""
    SELECT variable, value AS category, score AS value
    FROM ({melt_sql(CLEANED_SUBMISSIONS, [*GROUP_COLUMNS, "final_result", "assessment_type"], "VARCHAR", "score")})
    """,
    "variable, category",
)

SCORE_CORRELATIONS = f"""
SELECT variable, count(*) AS n, {pearson_sql("value", "score")} AS r
FROM ({melt_sql(CLEANED_SUBMISSIONS, [*MAIN_NUMERIC, "overall_total_clicks", *ACTIVITY_COLUMNS], keep="score")})
GROUP BY variable
"""

SCORE_SCATTER_POINTS = f"""
SELECT variable, value AS x, score, count(*) AS n
FROM ({melt_sql(CLEANED_SUBMISSIONS, MAIN_NUMERIC, keep="score")})
GROUP BY ALL
"""

SUBMISSION_INDICATORS = f"""
WITH long AS ({melt_sql(CLEANED_SUBMISSIONS, INDICATOR_COLUMNS, "VARCHAR", "id_assessment, id_student")}),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({INDICATOR_COLUMNS}, variable), value) - 1)::INT AS place
    FROM (SELECT DISTINCT variable, value FROM long QUALIFY value > min(value) OVER (PARTITION BY variable))
)
SELECT id_assessment, id_student, (SELECT count(*) FROM indicators)::INT AS n_indicators,
    coalesce(list(place ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_positions,
    coalesce(list(variable || '_' || value ORDER BY place) FILTER (place IS NOT NULL), []) AS hot_names
FROM long LEFT JOIN indicators USING (variable, value)
GROUP BY id_assessment, id_student
"""

BASELINE_ERRORS = """
SELECT code_module, count(*) AS n, avg((score - prediction) ** 2) AS mse,
    CASE WHEN min(score) < max(score) THEN 1 - avg((score - prediction) ** 2) / var_pop(score) END AS r2
FROM (
    SELECT code_module, score, avg(score) OVER (PARTITION BY assessment_type) AS prediction
    FROM (SELECT DISTINCT * FROM student_assessment WHERE isfinite(score)) JOIN assessments USING (id_assessment)
)
GROUP BY code_module
"""
