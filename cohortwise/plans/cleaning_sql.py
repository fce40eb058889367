"""DuckDB reference queries for ``cleaning``, and query builders shared with the other SQL modules."""

from collections.abc import Sequence

from cohortwise.plans.engagement_sql import KEY
from cohortwise.plans.master_sql import ENROLMENT_MASTER, MASTER_COLUMNS
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    ORDINAL_ENCODED_COLUMNS,
    OUTCOME_FEATURES,
    STUDY_COLUMNS,
)

SKEWED_COLUMNS = [*STUDY_COLUMNS, *ACTIVITY_COLUMNS]

_TRIMMED_PRESENTATION = (
    r"regexp_replace(code_presentation, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
)


def filled(query: str, columns: Sequence[str], is_complete: str) -> str:
    """Build SQL that selects the distinct complete rows and fills nulls with 0, except in all-null columns."""
    fill_exprs = ", ".join(
        f"if(count({name}) OVER () > 0, coalesce({name}, '0'), NULL) AS {name}"
        for name in columns
    )
    return f"SELECT DISTINCT * EXCLUDE (stays) FROM (SELECT {is_complete} AS stays, {fill_exprs} FROM ({query})) WHERE stays"


def capped(query: str) -> str:
    """Build SQL that caps the skewed columns at their 98th percentile and adds year and semester."""
    cap_exprs = ", ".join(
        f"least({name}, quantile_cont({name}::DOUBLE, 0.98::DOUBLE) OVER ()) AS {name}"
        for name in SKEWED_COLUMNS
    )
    return f"SELECT * REPLACE ({cap_exprs}), left({_TRIMMED_PRESENTATION}, 4) AS year, right({_TRIMMED_PRESENTATION}, 1) AS semester FROM ({query})"


def melt_sql(
    query: str, columns: Sequence[str], sql_type: str = "DOUBLE", keep: str = KEY
) -> str:
    """Build SQL that unpivots ``columns``. Nulls are filtered out, which also excludes columns dropped by cleaning."""
    value_exprs = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"""
    SELECT * FROM (SELECT {keep}, unnest({list(columns)}) AS variable, unnest([{value_exprs}]) AS value FROM ({query}))
    WHERE value IS NOT NULL
    """


def box_stats_sql(query: str, by: str) -> str:
    """Build SQL that computes box plot statistics of ``value`` per group."""
    return f"""
    SELECT {by}, count(*) AS n, q1, median, q3,
        least(q1, min(value) FILTER (inside)) AS whisker_low,
        greatest(q3, max(value) FILTER (inside)) AS whisker_high,
        count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM (
            SELECT *, quantile_cont(value, 0.25) OVER peers AS q1, quantile_cont(value, 0.5) OVER peers AS median,
                quantile_cont(value, 0.75) OVER peers AS q3
            FROM ({query})
            WINDOW peers AS (PARTITION BY {by})
        )
    )
    GROUP BY {by}, q1, median, q3
    """


def ordinal_code_sql(column: str) -> str:
    """Build a SQL expression that encodes a category as its 0-based dense rank, preserving nulls."""
    return f"CASE WHEN {column} IS NOT NULL THEN (dense_rank() OVER (ORDER BY {column}) - 1)::INT END"


FILLED_ENROLMENTS = filled(ENROLMENT_MASTER, MASTER_COLUMNS, "imd_band IS NOT NULL")

CLEANED_ENROLMENTS = capped(FILLED_ENROLMENTS)

ENCODED_ENROLMENTS = f"""
SELECT * REPLACE ({", ".join(f"{ordinal_code_sql(name)} AS {name}" for name in ORDINAL_ENCODED_COLUMNS)}),
    total_n_days * avg_total_sum_clicks AS overall_total_clicks
FROM ({CLEANED_ENROLMENTS})
"""

MELTED_NUMBERS = melt_sql(FILLED_ENROLMENTS, SKEWED_COLUMNS)

OUTLIER_CAPS = f"""
SELECT variable, cap, max(value) AS max_value, count(*) FILTER (value > cap) AS n_capped
FROM (SELECT *, quantile_cont(value, 0.98::DOUBLE) OVER (PARTITION BY variable) AS cap FROM ({MELTED_NUMBERS}))
GROUP BY variable, cap
"""

OUTLIER_BOX_STATS = box_stats_sql(
    f"""
    SELECT 'before' AS stage, * FROM ({MELTED_NUMBERS})
    UNION ALL
    SELECT 'after', * FROM ({melt_sql(CLEANED_ENROLMENTS, SKEWED_COLUMNS)})
    """,
    "stage, variable",
)

_CLEANED_COLUMNS = [*MASTER_COLUMNS, "year", "semester"]
_COMPARABLE_VALUES = ", ".join(
    f"list(if(typeof({name}) = 'VARCHAR', 'text ' || {name}, TRY_CAST({name} AS DOUBLE)::VARCHAR) ORDER BY {KEY})"
    for name in _CLEANED_COLUMNS
)

DUPLICATE_COLUMNS = f"""
SELECT column_name, first(column_name) OVER (PARTITION BY cells ORDER BY place) AS same_as,
    column_name = same_as AS kept
FROM (
    SELECT unnest({_CLEANED_COLUMNS}) AS column_name, unnest(range({len(_CLEANED_COLUMNS)})) AS place,
        unnest([{_COMPARABLE_VALUES}]) AS cells
    FROM ({CLEANED_ENROLMENTS})
)
WHERE cells[1] IS NOT NULL
"""

CODEBOOK = f"""
SELECT variable, value AS category, (row_number() OVER (PARTITION BY variable ORDER BY value) - 1)::INT AS code
FROM ({melt_sql(CLEANED_ENROLMENTS, ORDINAL_ENCODED_COLUMNS, "VARCHAR")})
GROUP BY variable, value
"""

_FEATURE_VALUES = {
    **{name: ordinal_code_sql(name) for name in ORDINAL_ENCODED_COLUMNS},
    "year": "if(regexp_full_match(year, '[0-9]{4}'), year, '0')",
    "overall_total_clicks": "total_n_days * avg_total_sum_clicks",
}

FEATURE_MATRIX = f"""
SELECT {KEY},
    {", ".join(f"coalesce(({_FEATURE_VALUES.get(name, name)})::DOUBLE, 0) AS x_{name}" for name in OUTCOME_FEATURES)},
    if(final_result IN ('Fail', 'Withdrawn'), 1, 0) AS dv
FROM ({CLEANED_ENROLMENTS})
"""
