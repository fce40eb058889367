"""DuckDB SQL equivalents of the ``risk`` jobs."""

from cohortwise.plans.cleaning_sql import CLEANED_ENROLMENTS, FEATURE_MATRIX, melt_sql
from cohortwise.plans.engagement_sql import KEY
from cohortwise.schemas import GROUP_COLUMNS, OUTCOME_FEATURES

# ``patterns`` holds a bitmask per enrolment and leaf, with a bit set for each feature within the leaf's bounds.
_WITH_SCORES = f"""
WITH matrix AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY {KEY}) AS row_id FROM ({FEATURE_MATRIX})),
long AS (
    SELECT row_id, {KEY}, dv, unnest({OUTCOME_FEATURES}) AS feature,
        unnest([{", ".join(f"x_{name}" for name in OUTCOME_FEATURES)}]) AS value
    FROM matrix
),
limits AS (
    SELECT leaf_id, risk_permille, bound.feature AS feature, max(bound.above) AS above, min(bound.at_most) AS at_most,
        1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY bound.feature) - 1) AS bit
    FROM (SELECT *, unnest(bounds) AS bound FROM forest_leaves)
    WHERE bound.feature IN {OUTCOME_FEATURES}
    GROUP BY 1, 2, 3
),
patterns AS (
    SELECT row_id, leaf_id, risk_permille, bit_or(bit) AS all_bits,
        bit_or(if(value <= above OR value > at_most, 0, bit)) AS bits
    FROM long JOIN limits USING (feature)
    GROUP BY 1, 2, 3
),
points AS (
    SELECT row_id, {KEY}, dv, (coalesce(sum(risk_permille) FILTER (bits = all_bits), 0) + (
        SELECT coalesce(sum(risk_permille), 0) FROM forest_leaves ANTI JOIN limits USING (leaf_id)
    ))::BIGINT AS risk_points
    FROM matrix LEFT JOIN patterns USING (row_id)
    GROUP BY row_id, {KEY}, dv
),
scale AS (SELECT nullif(1000 * count(DISTINCT tree_id), 0) FROM forest_leaves),
scores AS (
    SELECT *, if(probability > 0.5, 1, 0) AS prediction
    FROM (SELECT {KEY}, dv, risk_points, risk_points / (FROM scale) AS probability FROM points)
)
"""

_ACCURACY_AND_F1 = """
count(*) AS n, avg(if(dv = prediction, 1, 0)) AS accuracy,
coalesce(2 * sum(dv * prediction) / nullif(sum(dv + prediction), 0), 0) AS f1_score
"""

# ROC AUC from the Mann-Whitney U statistic, using average ranks for ties.
_AUC = "(sum(dv * place) - sum(dv) * (sum(dv) + 1) / 2) / nullif(sum(dv) * sum(1 - dv), 0) AS auc"


def _mean_rank_sql(keys: str, value: str) -> str:
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {value}) + (count(*) OVER (PARTITION BY {keys}, {value}) - 1) / 2"


RISK_SCORES = f"{_WITH_SCORES} SELECT * FROM scores"

CONFUSION_MATRIX = f"""
{_WITH_SCORES}
SELECT dv, prediction, cell, count(id_student) AS n
FROM (VALUES (0, 0, 'tn'), (0, 1, 'fp'), (1, 0, 'fn'), (1, 1, 'tp')) AS cells (dv, prediction, cell)
LEFT JOIN scores USING (dv, prediction)
GROUP BY 1, 2, 3
"""

CLASSIFICATION_METRICS = f"""
{_WITH_SCORES}
SELECT {_ACCURACY_AND_F1}, (avg(prediction) FILTER (dv = 1) + avg(1 - prediction) FILTER (dv = 0)) / 2 AS label_auc
FROM scores
"""

RANKER_AUCS = f"""
{_WITH_SCORES},
rankings AS (
    SELECT ranker, dv, {_mean_rank_sql("ranker", "round(value, 9)")} AS place
    FROM (SELECT feature AS ranker, dv, value FROM long UNION ALL SELECT 'forest', dv, probability FROM scores)
)
SELECT ranker, count(*) FILTER (dv = 1) AS n_positive, count(*) FILTER (dv = 0) AS n_negative, {_AUC}
FROM (SELECT unnest({["forest", *OUTCOME_FEATURES]}) AS ranker) LEFT JOIN rankings USING (ranker)
GROUP BY ranker
"""

ROC_CURVE = f"""
{_WITH_SCORES}
SELECT DISTINCT risk_points, probability AS threshold,
    (sum(dv) OVER flagged)::BIGINT AS tp, (sum(1 - dv) OVER flagged)::BIGINT AS fp,
    sum(dv) OVER flagged / nullif(sum(dv) OVER (), 0) AS tpr,
    sum(1 - dv) OVER flagged / nullif(sum(1 - dv) OVER (), 0) AS fpr
FROM scores
WINDOW flagged AS (ORDER BY risk_points DESC)
"""

RISK_CALIBRATION = f"""{_WITH_SCORES}
SELECT band::INT AS band, band / 10 AS lo, (band + 1) / 10 AS hi,
    count(dv) AS n, count(*) FILTER (dv = 1) AS n_positive,
    avg(probability) AS mean_probability, avg(dv) AS observed_rate, avg(dv) - avg(probability) AS gap
FROM range(10) AS bands(band)
LEFT JOIN (SELECT *, least(9, greatest(0, risk_points * 10 // (FROM scale))) AS band FROM scores) USING (band)
GROUP BY band
"""

METRICS_BY_GROUP = f"""
{_WITH_SCORES}
SELECT variable, value AS category, {_ACCURACY_AND_F1}, {_AUC}
FROM (
    SELECT *, {_mean_rank_sql("variable, value", "risk_points")} AS place
    FROM scores JOIN ({melt_sql(CLEANED_ENROLMENTS, GROUP_COLUMNS, "VARCHAR")}) USING ({KEY})
)
GROUP BY variable, value
"""

# Suppose a row and a background row jointly satisfy all of a leaf's conditions, with ``a`` features satisfied
# only by the row and ``b`` only by the background row. Each of the former contributes (a - 1)! b! / (a + b)!
# times the leaf value, and each of the latter contributes -a! (b - 1)! / (a + b)! times the leaf value.
SHAPLEY_VALUES = f"""
{_WITH_SCORES},
shares AS (
    SELECT leaf_id, bits, all_bits, sum(risk_permille) / (FROM scale) / (SELECT count(*) FROM matrix) AS worth
    FROM patterns GROUP BY 1, 2, 3
),
meetings AS (
    SELECT leaf_id, own.bits, other.bits AS other_bits, other.worth,
        bit_count(own.bits & ~other.bits) AS a, bit_count(other.bits & ~own.bits) AS b
    FROM shares AS own JOIN shares AS other USING (leaf_id)
    WHERE (own.bits | other.bits) = own.all_bits
),
gains AS (
    SELECT leaf_id, bits, feature,
        sum(worth * gamma(a + 1) * gamma(b + 1) / gamma(a + b + 1) / if(bits & bit > 0, a, -b)) AS gain
    FROM meetings JOIN limits USING (leaf_id)
    WHERE xor(bits, other_bits) & bit > 0
    GROUP BY 1, 2, 3
),
summed AS (SELECT row_id, feature, sum(gain) AS shap FROM patterns JOIN gains USING (leaf_id, bits) GROUP BY 1, 2)
SELECT {KEY}, feature, value AS feature_value, coalesce(shap, 0) AS shap,
    (SELECT avg(probability) FROM scores) AS base_value
FROM long LEFT JOIN summed USING (row_id, feature)
"""

SHAPLEY_WATERFALLS = f"""
SELECT {KEY}, feature, (row_number() OVER steps)::INT AS step, feature_value, -shap AS contribution,
    1 - base_value - sum(shap) OVER steps + shap AS value_before, 1 - base_value - sum(shap) OVER steps AS value_after
FROM ({SHAPLEY_VALUES})
WINDOW steps AS (PARTITION BY {KEY} ORDER BY round(abs(shap), 12), feature)
"""

TOP_FEATURES = f"""
SELECT feature, (row_number() OVER (ORDER BY round(avg(abs(shap)), 12) DESC, feature))::INT AS rank,
    avg(abs(shap)) AS mean_abs_shap, min(shap) AS min_shap, median(shap) AS median_shap, max(shap) AS max_shap,
    CASE WHEN least(max(shap) - min(shap), max(feature_value) - min(feature_value)) >= 1e-12
        THEN corr(feature_value, shap) END AS r
FROM ({SHAPLEY_VALUES})
GROUP BY feature
QUALIFY rank <= 11
"""
