"""DuckDB SQL equivalents of the ``statistics`` jobs."""

from cohortwise.plans.cleaning_sql import CLEANED_ENROLMENTS, box_stats_sql, melt_sql
from cohortwise.plans.engagement_sql import correlation_matrix_sql
from cohortwise.plans.master_sql import NULL_COUNTS
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    GROUP_COLUMNS,
    MAIN_NUMERIC,
    OUTCOMES,
    TOTAL_COLUMNS,
)

_OUTCOME = "final_result AS outcome"

ENGAGEMENT_BY_OUTCOME = f"""
SELECT final_result, count(*) AS n_enrolments, avg(total_n_days) AS mean_total_n_days,
    avg(avg_total_sum_clicks) AS mean_avg_total_sum_clicks
FROM ({CLEANED_ENROLMENTS})
WHERE final_result IS NOT NULL
GROUP BY final_result
"""

COHORT_SUMMARY = f"""
SELECT count(*) AS n_enrolments, count(DISTINCT id_student) AS n_students, count(DISTINCT code_module) AS n_modules,
    count(DISTINCT semester) AS n_semesters, count(DISTINCT year) AS n_years,
    {", ".join(f"avg(if(final_result = '{name}', 1, 0)) AS share_{name.lower()}" for name in OUTCOMES)},
    avg(if(final_result IN {tuple(OUTCOMES)}, 0, 1)) AS share_other
FROM ({CLEANED_ENROLMENTS})
"""

HISTOGRAMS = f"""
WITH long AS ({melt_sql(CLEANED_ENROLMENTS, MAIN_NUMERIC)}),
ranges AS (
    SELECT variable, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
        max(value) + margin AS high, unnest(range(10))::INT AS bin
    FROM long GROUP BY variable
),
bins AS (
    SELECT variable, bin, low + bin * ((high - low) / 10) AS lo,
        if(bin = 9, high, low + (bin + 1) * ((high - low) / 10)) AS hi
    FROM ranges
)
SELECT variable, bin, lo, hi, count(*) FILTER (value >= lo AND (value < hi OR bin = 9)) AS n
FROM bins JOIN long USING (variable)
GROUP BY 1, 2, 3, 4
"""

CATEGORY_COUNTS = f"""
SELECT variable, value AS category, count(*) AS n,
    (row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value))::INT AS rank
FROM ({melt_sql(CLEANED_ENROLMENTS, [*GROUP_COLUMNS, "final_result"], "VARCHAR")})
GROUP BY variable, value
"""

_CORRELATION_COLUMNS = [*MAIN_NUMERIC, "final_result"]
_NUMERIC_RESULTS = f"SELECT * REPLACE (TRY_CAST(final_result AS DOUBLE) AS final_result) FROM ({CLEANED_ENROLMENTS})"

CORRELATIONS = f"""
WITH long AS ({melt_sql(_NUMERIC_RESULTS, _CORRELATION_COLUMNS)}),
names AS (SELECT column_name AS variable FROM ({NULL_COUNTS}) WHERE NOT is_empty AND column_name IN {_CORRELATION_COLUMNS})
{correlation_matrix_sql("long", "names")}
"""

OUTCOME_CROSSTABS = f"""
WITH long AS ({melt_sql(CLEANED_ENROLMENTS, GROUP_COLUMNS, "VARCHAR", "final_result")})
SELECT variable, value AS category, outcome, count(*) FILTER (final_result = outcome) AS n,
    avg(if(final_result = outcome, 1, 0)) AS share
FROM (SELECT *, unnest((SELECT list(DISTINCT final_result) FROM long)) AS outcome FROM long)
WHERE outcome IS NOT NULL
GROUP BY 1, 2, 3
"""

_WITH_OUTCOME = f"SELECT * FROM ({CLEANED_ENROLMENTS}) WHERE final_result IS NOT NULL"

BOX_STATS_BY_OUTCOME = box_stats_sql(
    melt_sql(_WITH_OUTCOME, MAIN_NUMERIC, keep=_OUTCOME), "variable, outcome"
)

UTILISATION = f"""
SELECT variable AS vle_var, avg(value) AS average, avg(if(value > 0, 1, 0)) AS pct_utilized
FROM ({melt_sql(CLEANED_ENROLMENTS, [*TOTAL_COLUMNS, *ACTIVITY_COLUMNS])})
GROUP BY variable
"""

_BOX_STAT_COLUMNS = ["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
_REPORTS = [
    ("histogram", HISTOGRAMS, "variable", "bin::VARCHAR", "''", ["lo", "hi", "n"]),
    ("category_counts", CATEGORY_COUNTS, "variable", "category", "''", ["n"]),
    ("correlation_matrix", CORRELATIONS, "x", "y", "''", ["r"]),
    (
        "outcome_crosstab",
        OUTCOME_CROSSTABS,
        "variable",
        "category",
        "outcome",
        ["share"],
    ),
    (
        "grouped_box_stats",
        BOX_STATS_BY_OUTCOME,
        "variable",
        "''",
        "outcome",
        _BOX_STAT_COLUMNS,
    ),
    (
        "utilisation_summary",
        UTILISATION,
        "vle_var",
        "''",
        "''",
        ["average", "pct_utilized"],
    ),
]

ALL_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{report}' AS report, {variable} AS variable, {item} AS item, {outcome} AS outcome,
        unnest({stat_columns}) AS statistic, unnest([{", ".join(f"{column}::DOUBLE" for column in stat_columns)}]) AS value
    FROM ({query})
    """ for report, query, variable, item, outcome, stat_columns in _REPORTS)

CHI_SQUARE = f"""
WITH cells AS (
    SELECT *, sum(n) OVER (PARTITION BY variable, category) * sum(n) OVER (PARTITION BY variable, outcome)
        / sum(n) OVER (PARTITION BY variable) AS expected
    FROM ({OUTCOME_CROSSTABS})
),
sums AS (
    SELECT variable, sum(n)::BIGINT AS n_all, sum((n - expected) ** 2 / expected) AS chi_square,
        count(DISTINCT category) - 1 AS free_rows, count(DISTINCT outcome) - 1 AS free_columns
    FROM cells GROUP BY variable
)
SELECT variable, n_all AS n, chi_square, free_rows * free_columns AS dof,
    sqrt(chi_square / nullif(n_all * least(free_rows, free_columns), 0)) AS cramers_v
FROM sums
"""

ANOVA = f"""
WITH centred AS (
    SELECT *, avg(value) OVER peers AS group_mean, avg(value) OVER (PARTITION BY variable) AS overall_mean,
        value > min(value) OVER peers AS differs
    FROM ({melt_sql(_WITH_OUTCOME, [*MAIN_NUMERIC, *ACTIVITY_COLUMNS], keep=_OUTCOME)})
    WINDOW peers AS (PARTITION BY variable, outcome)
),
sums AS (
    SELECT variable, count(DISTINCT outcome) - 1 AS df_between, count(*) - count(DISTINCT outcome) AS df_within,
        sum((group_mean - overall_mean) ** 2) AS b, sum((value - group_mean) ** 2) AS w,
        bool_or(differs) AS varies_within, min(value) < max(value) AS varies
    FROM centred GROUP BY variable
)
SELECT variable, df_between, df_within,
    CASE WHEN df_between > 0 AND varies_within THEN (b / df_between) / (w / df_within) END AS f_statistic,
    CASE WHEN varies THEN b / (b + w) END AS eta_squared
FROM sums
"""
