"""DuckDB SQL equivalents of the ``master`` plans."""

from cohortwise.plans.engagement_sql import ENGAGEMENT_FEATURES, KEY
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    RAW_TABLES,
    TABLE_SCHEMAS,
    TOTAL_COLUMNS,
)

MASTER_COLUMNS = [
    *(TABLE_SCHEMAS["student_info"] | TABLE_SCHEMAS["student_registration"]),
    *ACTIVITY_COLUMNS,
    *TOTAL_COLUMNS,
]

REGISTERED_ENROLMENTS = (
    f"SELECT * FROM student_info JOIN student_registration USING ({KEY})"
)

ENROLMENT_MASTER = f"SELECT * FROM ({REGISTERED_ENROLMENTS}) JOIN ({ENGAGEMENT_FEATURES}) USING ({KEY})"

SUBMISSION_MASTER = f"""
SELECT enrolments.*, id_assessment, assessment_type, date_submitted, if(isnan(score), NULL, score) AS score
FROM student_assessment
JOIN assessments USING (id_assessment)
JOIN ({ENROLMENT_MASTER}) AS enrolments USING ({KEY})
"""


def _nan_to_null_exprs(table: str) -> list[str]:
    return [
        f"if(isnan({name}), NULL, {name})" if dtype == "double" else name
        for name, dtype in TABLE_SCHEMAS[table].items()
    ]


RAW_TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(TABLE_SCHEMAS[table])} AS n_columns,
        count(*) FILTER ({" OR ".join(f"{expr} IS NULL" for expr in _nan_to_null_exprs(table))}) AS n_missing_rows,
        {list(TABLE_SCHEMAS[table])} AS column_names
    FROM {table}
    """ for table in RAW_TABLES)

_EMPTY_TEXT_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name, dtype in TABLE_SCHEMAS["student_info"].items()
    if dtype == "string"
)
EXPORTED_STUDENTS = f"SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM student_info"

_NORMALISED_TABLE_QUERIES = {
    table: f"SELECT {', '.join(_nan_to_null_exprs(table))} FROM {table}"
    for table in RAW_TABLES
}
DUPLICATE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, *, n_rows - n_distinct AS n_duplicates
    FROM (
        WITH everything AS ({query})
        SELECT (SELECT count(*) FROM everything) AS n_rows,
            (SELECT count(*) FROM (SELECT DISTINCT * FROM everything)) AS n_distinct
    )
    """
    for table, query in {
        **_NORMALISED_TABLE_QUERIES,
        "master": ENROLMENT_MASTER,
    }.items()
)

NULL_COUNTS = f"""
SELECT column_name, n_rows - n_values AS n_nulls, n_rows, n_values = 0 AS is_empty
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({ENROLMENT_MASTER}))
    ON {", ".join(MASTER_COLUMNS)} INTO NAME column_name VALUE n_values
)
"""

DISTINCT_CLICKS = "SELECT *, count(*) AS n_copies FROM student_vle GROUP BY ALL"

_AUDIT_COUNT_COLUMNS = [
    "n_unregistered",
    "n_inactive",
    "n_no_imd_band",
    "n_kept",
    "n_records_no_student",
    "n_records_unknown_site",
    "n_records_unenrolled",
    "n_records_matched",
]

JOIN_LOSSES = f"""
WITH fates AS (
    SELECT code_module, code_presentation,
        CASE
            WHEN registered IS NULL THEN 'n_unregistered'
            WHEN total_n_days IS NULL THEN 'n_inactive'
            WHEN imd_band IS NULL THEN 'n_no_imd_band'
            ELSE 'n_kept'
        END AS fate
    FROM (SELECT DISTINCT * FROM student_info)
    LEFT JOIN (SELECT DISTINCT {KEY}, true AS registered FROM student_registration) USING ({KEY})
    LEFT JOIN ({ENGAGEMENT_FEATURES}) USING ({KEY})
    UNION ALL
    SELECT code_module, code_presentation,
        CASE
            WHEN id_student IS NULL THEN 'n_records_no_student'
            WHEN known IS NULL THEN 'n_records_unknown_site'
            WHEN enrolled IS NULL THEN 'n_records_unenrolled'
            ELSE 'n_records_matched'
        END
    FROM student_vle
    LEFT JOIN (SELECT *, true AS known FROM vle) USING (code_module, code_presentation, id_site)
    LEFT JOIN (SELECT DISTINCT {KEY}, true AS enrolled FROM student_info) USING ({KEY})
)
SELECT code_module, code_presentation, {", ".join(f"count(*) FILTER (fate = '{column}') AS {column}" for column in _AUDIT_COUNT_COLUMNS)}
FROM fates
GROUP BY 1, 2
"""
