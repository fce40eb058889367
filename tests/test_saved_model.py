import numpy as np
import pandas as pd
import pytest

from cohortwise.models.forest import ForestSettings
from cohortwise.plans import outcomes, risk
from cohortwise.plans.cleaning_sql import FILLED_ENROLMENTS
from cohortwise.schemas import ENROLMENT_KEY
from cohortwise.sources.catalog import InputError
from cohortwise.sources.outputs import Outputs
from tests.datasets import (
    make_edge_case_dataset,
    make_five_student_dataset,
    make_student,
)
from tests.support import (
    assert_rows,
    frame,
    pairwise_auc,
    run_sql,
    make_result_fixture,
    write_tables,
)

SETTINGS = ForestSettings(n_trees=20, min_split_rows=2)


def test_removing_module_does_not_change_other_risk_scores(spark, sources, tmp_path):
    model_path = str(tmp_path / "model")
    tables = make_edge_case_dataset()
    outcomes.forest_classifier(spark, sources["awkward"], model_path, SETTINGS)
    tables["student_info"] = [row for row in tables["student_info"] if row[0] != "AAA"]
    expected = risk.forest_scoring(spark, sources["awkward"], model=model_path).where(
        "code_module != 'AAA'"
    )
    assert_rows(
        risk.forest_scoring(
            spark, write_tables(tmp_path / "fewer", **tables), model=model_path
        ),
        expected,
    )


def test_scoring_rejects_encodings_from_different_forest(spark, sources, tmp_path):
    leaves = outcomes.forest_classifier(spark, sources["five"], str(tmp_path), SETTINGS)
    Outputs(spark, str(tmp_path)).write_table("forest_leaves.parquet", leaves.limit(1))
    with pytest.raises(InputError, match="another forest"):
        risk.forest_scoring(spark, sources["five"], model=str(tmp_path))


def test_new_cohort_uses_encodings_and_caps_from_training_data(spark, tmp_path):
    tables = make_five_student_dataset()
    course = ("AAA", "2014J")
    tables["student_info"] += [
        make_student(1, credits=900, region="East", course=course),
        make_student(2, "high", course=course),
    ]
    tables["student_registration"] += [
        (*course, student_id, 0, None) for student_id in (1, 2)
    ]
    tables["vle"] += [(50, *course, "quiz", None, None)]
    tables["student_vle"] += [(*course, student_id, 50, 1, 1) for student_id in (1, 2)]
    scored_df = outcomes.new_cohort_risk_job(
        spark, write_tables(tmp_path, **tables), settings=SETTINGS
    )
    features_df = scored_df.select(
        "id_student", "x_region", "x_imd_band", "x_studied_credits", "x_year"
    )
    assert_rows(
        features_df,
        [
            (1, -1.0, 1.0, np.quantile([60, 120, 600], 0.98), 2014.0),
            (2, 0.0, 0.0, 60.0, 2014.0),
        ],
    )


@make_result_fixture(outcomes.new_cohort_risk_job, "five", "empty")
def test_new_cohort_risk_is_empty_without_prior_years(job, source, result):
    assert result.num_rows == 0 and result.column_names[-3:] == [
        "dv",
        "probability",
        "prediction",
    ]


@make_result_fixture(outcomes.new_cohort_risk_job, "medium")
def test_new_cohort_auc_is_comparable_to_active_days_baseline(
    job, source, result, sources
):
    enrolments = frame(run_sql(FILLED_ENROLMENTS, sources[source]))
    actual = frame(result, ENROLMENT_KEY)
    year = enrolments.code_presentation.str.strip().str[:4]
    pd.testing.assert_index_equal(
        actual.index,
        enrolments[year == year.max()].set_index(ENROLMENT_KEY).sort_index().index,
    )
    assert (
        pairwise_auc(actual.dv, actual.probability)
        > pairwise_auc(actual.dv, -actual.x_total_n_days) - 0.02
    )
