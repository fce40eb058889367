"""Compare every job that has a SQL equivalent with its DuckDB reference query on typical, edge-case and empty inputs."""

import pytest

from cohortwise.plans import (
    cleaning,
    cleaning_sql,
    engagement,
    engagement_sql,
    master,
    master_sql,
    progress,
    progress_sql,
    risk,
    risk_sql,
    scores,
    scores_sql,
    statistics,
    statistics_sql,
)
from cohortwise.streaming import clicks, clicks_sql, daily, daily_sql
from tests.support import assert_rows, run_sql, make_result_fixture

SQL_BY_JOB = {
    master.etl_job: master_sql.ENROLMENT_MASTER,
    master.score_etl_job: master_sql.SUBMISSION_MASTER,
    master.enrolment_join: master_sql.REGISTERED_ENROLMENTS,
    master.raw_table_profile: master_sql.RAW_TABLE_PROFILE,
    master.csv_table_sink: master_sql.EXPORTED_STUDENTS,
    master.duplicate_count: master_sql.DUPLICATE_COUNTS,
    master.null_counts: master_sql.NULL_COUNTS,
    master.drop_duplicate_rows: master_sql.DISTINCT_CLICKS,
    master.join_loss_audit: master_sql.JOIN_LOSSES,
    engagement.click_activity_join: engagement_sql.ENRICHED_CLICKS,
    engagement.activity_engagement: engagement_sql.ACTIVITY_ENGAGEMENT,
    engagement.engagement_totals: engagement_sql.ENGAGEMENT_TOTALS,
    engagement.engagement_features: engagement_sql.ENGAGEMENT_FEATURES,
    engagement.activity_pivot: engagement_sql.PIVOT_COLUMNS,
    engagement.assessment_engagement: engagement_sql.ASSESSMENT_ENGAGEMENT,
    engagement.engagement_before_deadline: engagement_sql.ENGAGEMENT_BEFORE_DEADLINE,
    engagement.weekly_engagement_by_outcome: engagement_sql.WEEKLY_ENGAGEMENT,
    engagement.utilisation_by_presentation: engagement_sql.UTILISATION_BY_PRESENTATION,
    engagement.engagement_correlation_matrix: engagement_sql.ENGAGEMENT_CORRELATIONS,
    cleaning.clean_job: cleaning_sql.ENCODED_ENROLMENTS,
    cleaning.missing_value_cleanup: cleaning_sql.FILLED_ENROLMENTS,
    cleaning.basic_clean: cleaning_sql.CLEANED_ENROLMENTS,
    cleaning.outlier_caps: cleaning_sql.OUTLIER_CAPS,
    cleaning.outlier_box_stats: cleaning_sql.OUTLIER_BOX_STATS,
    cleaning.melt_numeric: cleaning_sql.MELTED_NUMBERS,
    cleaning.drop_duplicate_columns: cleaning_sql.DUPLICATE_COLUMNS,
    cleaning.label_codebook: cleaning_sql.CODEBOOK,
    cleaning.feature_matrix: cleaning_sql.FEATURE_MATRIX,
    statistics.eda_job: statistics_sql.ALL_STATISTICS,
    statistics.engagement_by_outcome: statistics_sql.ENGAGEMENT_BY_OUTCOME,
    statistics.cohort_summary: statistics_sql.COHORT_SUMMARY,
    statistics.histogram: statistics_sql.HISTOGRAMS,
    statistics.category_counts: statistics_sql.CATEGORY_COUNTS,
    statistics.correlation_matrix: statistics_sql.CORRELATIONS,
    statistics.outcome_crosstab: statistics_sql.OUTCOME_CROSSTABS,
    statistics.grouped_box_stats: statistics_sql.BOX_STATS_BY_OUTCOME,
    statistics.utilisation_summary: statistics_sql.UTILISATION,
    statistics.outcome_chi_square: statistics_sql.CHI_SQUARE,
    statistics.outcome_anova: statistics_sql.ANOVA,
    progress.coursework_progress: progress_sql.COURSEWORK_PROGRESS,
    progress.withdrawal_curve: progress_sql.WITHDRAWAL_CURVES,
    risk.forest_scoring: risk_sql.RISK_SCORES,
    risk.confusion_matrix: risk_sql.CONFUSION_MATRIX,
    risk.classification_metrics: risk_sql.CLASSIFICATION_METRICS,
    risk.probability_auc: risk_sql.RANKER_AUCS,
    risk.roc_curve: risk_sql.ROC_CURVE,
    risk.risk_calibration: risk_sql.RISK_CALIBRATION,
    risk.metrics_by_group: risk_sql.METRICS_BY_GROUP,
    risk.shap_values: risk_sql.SHAPLEY_VALUES,
    risk.shap_waterfall: risk_sql.SHAPLEY_WATERFALLS,
    risk.shap_summary: risk_sql.TOP_FEATURES,
    scores.score_clean_job: scores_sql.CLEANED_SUBMISSIONS,
    scores.score_box_stats: scores_sql.SCORE_BOX_STATS,
    scores.score_correlation: scores_sql.SCORE_CORRELATIONS,
    scores.score_scatter_points: scores_sql.SCORE_SCATTER_POINTS,
    scores.one_hot_encode: scores_sql.SUBMISSION_INDICATORS,
    scores.regression_metrics: scores_sql.BASELINE_ERRORS,
    clicks.stream_engagement_totals: engagement_sql.ENGAGEMENT_TOTALS,
    clicks.stream_master_refresh: clicks_sql.CURRENT_MASTER,
    daily.stream_daily_activity: daily_sql.DAILY_ACTIVITY,
    clicks.stream_risk_scores: clicks_sql.CURRENT_RISKS,
}


@pytest.mark.parametrize("source", ["small", "awkward", "gaps", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(job, source, result, sources):
    expected = run_sql(SQL_BY_JOB[job], sources[source])
    assert result.column_names == expected.column_names
    assert [field.type.id for field in result.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows(result, expected)


@make_result_fixture(scores.score_eda_job, "awkward", "empty")
def test_saved_score_table_row_counts_match_sql(job, source, result, sources):
    score_jobs = [
        scores.score_box_stats,
        scores.score_correlation,
        scores.score_scatter_points,
    ]
    assert_rows(
        result,
        [
            (
                score_job.__name__,
                run_sql(SQL_BY_JOB[score_job], sources[source]).num_rows,
            )
            for score_job in score_jobs
        ],
    )
