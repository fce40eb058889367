"""DuckDB reference queries for the tables in ``clicks`` after the full click log has been processed."""

from cohortwise.plans.cleaning_sql import FILLED_ENROLMENTS
from cohortwise.plans.engagement_sql import KEY
from cohortwise.plans.master_sql import ENROLMENT_MASTER
from cohortwise.plans.risk_sql import RISK_SCORES

CURRENT_MASTER = f"SELECT DISTINCT * FROM ({ENROLMENT_MASTER})"

CURRENT_RISKS = f"""
SELECT {KEY}, total_n_days, coalesce(avg_total_sum_clicks, 0) AS avg_total_sum_clicks, probability, prediction
FROM ({RISK_SCORES}) JOIN ({FILLED_ENROLMENTS}) USING ({KEY})
"""
