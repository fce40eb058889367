"""DuckDB SQL equivalents of the ``engagement`` plans."""

from cohortwise.schemas import ACTIVITY_COLUMNS, ACTIVITY_TYPES, TOTAL_COLUMNS

KEY = "code_module, code_presentation, id_student"

ENRICHED_CLICKS = """
SELECT student_vle.*, activity_type
FROM student_vle JOIN vle USING (code_module, code_presentation, id_site)
"""

ACTIVITY_ENGAGEMENT = f"""
SELECT {KEY}, activity_type, count(DISTINCT date) AS n_days, avg(sum_click) AS avg_sum_clicks
FROM ({ENRICHED_CLICKS})
WHERE id_student IS NOT NULL AND activity_type IS NOT NULL
GROUP BY ALL
"""

ENGAGEMENT_TOTALS = f"""
SELECT {KEY}, count(*) AS n_records, count(DISTINCT date) AS total_n_days, avg(sum_click) AS avg_total_sum_clicks,
    count(DISTINCT date) * avg(sum_click) AS overall_total_clicks
FROM ({ENRICHED_CLICKS})
WHERE id_student IS NOT NULL
GROUP BY ALL
"""

_DAY_COLUMNS = ", ".join(
    f"""CASE WHEN bool_or(activity_type = '{name}') THEN count(DISTINCT date) FILTER (activity_type = '{name}') END
    AS n_days_{name}"""
    for name in ACTIVITY_TYPES
)
_CLICK_COLUMNS = ", ".join(
    f"avg(sum_click) FILTER (activity_type = '{name}') AS avg_sum_clicks_{name}"
    for name in ACTIVITY_TYPES
)

ENGAGEMENT_FEATURES = f"""
SELECT {KEY}, {_DAY_COLUMNS}, {_CLICK_COLUMNS},
    count(DISTINCT date) AS total_n_days, avg(sum_click) AS avg_total_sum_clicks
FROM ({ENRICHED_CLICKS})
WHERE id_student IS NOT NULL
GROUP BY {KEY}
HAVING count(activity_type) > 0
"""

PIVOT_COLUMNS = f"""
WITH long AS ({ACTIVITY_ENGAGEMENT}),
cells AS (
    SELECT 1 AS half, 'n_days_' || activity_type AS column_name, n_days::DOUBLE AS value FROM long
    UNION ALL
    SELECT 2, 'avg_sum_clicks_' || activity_type, avg_sum_clicks FROM long
)
SELECT (row_number() OVER (ORDER BY half, column_name))::INT AS position, column_name, count(value) AS n_filled,
    (SELECT count(DISTINCT ({KEY})) FROM long) - count(value) AS n_nulls, sum(value) AS total
FROM cells
GROUP BY half, column_name
"""

_SUBMISSIONS = """
SELECT DISTINCT code_module, code_presentation, id_student, id_assessment, date AS due_date
FROM student_assessment JOIN assessments USING (id_assessment)
"""

ASSESSMENT_ENGAGEMENT = f"""
SELECT * EXCLUDE (due_date) FROM ({_SUBMISSIONS}) JOIN ({ENGAGEMENT_FEATURES}) USING ({KEY})
"""

ENGAGEMENT_BEFORE_DEADLINE = f"""
WITH due AS (
    SELECT {KEY}, id_assessment, coalesce(due_date, module_presentation_length) AS due_day
    FROM ({_SUBMISSIONS}) LEFT JOIN courses USING (code_module, code_presentation)
)
SELECT id_assessment, due.id_student, due_day,
    count(DISTINCT date) AS n_days_before,
    avg(sum_click) AS avg_clicks_before,
    count(DISTINCT date) FILTER (date >= due_day::BIGINT - 14) AS n_days_recent,
    avg(sum_click) FILTER (date >= due_day::BIGINT - 14) AS avg_clicks_recent
FROM due LEFT JOIN ({ENRICHED_CLICKS}) AS clicks
    ON clicks.code_module = due.code_module AND clicks.code_presentation = due.code_presentation
    AND clicks.id_student = due.id_student AND date < due_day
GROUP BY id_assessment, due.id_student, due_day
"""

WEEKLY_ENGAGEMENT = f"""
WITH enrolled AS (
    SELECT {KEY}, final_result, count(*) OVER (PARTITION BY code_module, code_presentation, final_result) AS n_enrolled
    FROM (SELECT DISTINCT * FROM student_info WHERE final_result IS NOT NULL)
)
SELECT code_module, code_presentation, final_result, floor(date / 7)::INT AS week, n_enrolled,
    count(DISTINCT id_student) AS n_active,
    count(DISTINCT id_student) / n_enrolled AS active_share,
    count(DISTINCT (id_student, date)) / count(DISTINCT id_student) AS mean_days,
    avg(sum_click) AS avg_sum_clicks
FROM ({ENRICHED_CLICKS}) JOIN enrolled USING ({KEY})
WHERE date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

UTILISATION_BY_PRESENTATION = f"""
WITH offered AS (
    SELECT code_module, code_presentation, activity_type, count(*) AS n_sites
    FROM vle WHERE activity_type IS NOT NULL GROUP BY ALL
),
chances AS (
    SELECT * FROM offered LEFT JOIN (SELECT DISTINCT {KEY} FROM student_info) USING (code_module, code_presentation)
)
SELECT code_module, code_presentation, activity_type, n_sites, count(id_student) AS n_enrolled,
    count(*) FILTER (n_days > 0) AS n_users,
    count(*) FILTER (n_days > 0) / nullif(count(id_student), 0) AS pct_utilized,
    coalesce(sum(n_days), 0) / nullif(count(id_student), 0) AS average_days
FROM chances LEFT JOIN ({ACTIVITY_ENGAGEMENT}) USING ({KEY}, activity_type)
GROUP BY 1, 2, 3, 4
"""


def pearson_sql(x: str, y: str) -> str:
    """Build a SQL expression for Pearson's r over non-null pairs, which is null if either column is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def correlation_matrix_sql(values_table: str, variables_table: str) -> str:
    """Build a query for the pairwise correlations of the variables in ``variables_table``.

    ``values_table`` holds each enrolment's values in long format.
    """
    return f"""
    SELECT x.variable AS x, y.variable AS y, coalesce(n, 0) AS n, r
    FROM (SELECT unnest(list(variable)) AS variable, list(variable) AS partners FROM {variables_table}) AS x,
        LATERAL (SELECT unnest(partners) AS variable) AS y,
        LATERAL (
            SELECT max(n) AS n, max(r) AS r
            FROM (
                SELECT a.variable AS a_name, b.variable AS b_name, count(*) AS n, {pearson_sql("a.value", "b.value")} AS r
                FROM {values_table} AS a JOIN {values_table} AS b USING ({KEY})
                GROUP BY 1, 2
            )
            WHERE a_name = x.variable AND b_name = y.variable
        )
    """


_ENGAGEMENT_COLUMNS = [*ACTIVITY_COLUMNS, *TOTAL_COLUMNS]

ENGAGEMENT_CORRELATIONS = f"""
WITH long AS (
    UNPIVOT (SELECT {KEY}, COLUMNS(* EXCLUDE ({KEY}))::DOUBLE FROM ({ENGAGEMENT_FEATURES}))
    ON {", ".join(_ENGAGEMENT_COLUMNS)} INTO NAME variable VALUE value
),
names AS (SELECT unnest({_ENGAGEMENT_COLUMNS}) AS variable)
{correlation_matrix_sql("long", "names")}
"""
