"""DuckDB SQL equivalents of the ``progress`` plans that do not depend on a fitted model."""

from cohortwise.schemas import GROUP_COLUMNS

COURSEWORK_PROGRESS = """
SELECT code_module, code_presentation, id_student, final_result,
    count(handed_in) AS n_submitted, count(id_assessment) - count(handed_in) AS n_missed,
    count(*) FILTER (date_submitted > date) AS n_late, avg(score) FILTER (isfinite(score)) AS mean_score,
    sum(if(isfinite(score), score, 0) * weight) FILTER (counts) / sum(weight) FILTER (counts) AS weighted_mark
FROM (SELECT DISTINCT * FROM student_info)
LEFT JOIN (
    SELECT *, isfinite(weight) AND weight > 0 AS counts FROM assessments WHERE assessment_type IS DISTINCT FROM 'Exam'
) USING (code_module, code_presentation)
LEFT JOIN (SELECT DISTINCT *, true AS handed_in FROM student_assessment) USING (id_assessment, id_student)
GROUP BY ALL
"""

WITHDRAWAL_CURVES = f"""
WITH spells AS (
    SELECT unnest({GROUP_COLUMNS}) AS variable,
        unnest([{", ".join(f"coalesce({name}, '0')" for name in GROUP_COLUMNS)}]) AS category,
        date_unregistration <= module_presentation_length AS leaves,
        if(leaves, date_unregistration, module_presentation_length) AS last_day
    FROM (SELECT DISTINCT * FROM student_info NATURAL JOIN student_registration NATURAL JOIN courses)
    WHERE module_presentation_length IS NOT NULL
)
SELECT *, product(1 - n_left / n_at_risk) OVER (PARTITION BY variable, category ORDER BY day) AS retention
FROM (
    SELECT variable, category, day, count(*) AS n_at_risk, count(*) FILTER (leaves AND last_day = day) AS n_left
    FROM (SELECT DISTINCT variable, category, last_day AS day FROM spells WHERE leaves)
    JOIN spells USING (variable, category)
    WHERE last_day >= day
    GROUP BY ALL
)
"""
