"""DuckDB reference query for the table in ``daily`` after the full click log has been processed."""

from cohortwise.plans.engagement_sql import ENRICHED_CLICKS

DAILY_ACTIVITY = f"""
SELECT code_module, code_presentation, activity_type, date, count(*) AS n_records,
    coalesce(sum(sum_click), 0)::BIGINT AS n_clicks, count(DISTINCT id_student) AS n_students
FROM ({ENRICHED_CLICKS})
WHERE date IS NOT NULL AND activity_type IS NOT NULL
GROUP BY ALL
"""
