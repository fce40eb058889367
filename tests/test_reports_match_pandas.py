"""Compare reports with pandas results computed from the raw data, independently of the library and its SQL."""

from collections import Counter
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cohortwise.models.forest import ForestSettings
from cohortwise.plans import engagement, master, progress, risk, scores, statistics
from cohortwise.schemas import (
    ACTIVITY_TYPES,
    ENROLMENT_KEY,
    GROUP_COLUMNS,
    MAIN_CATEGORIES,
    MAIN_NUMERIC,
    PRESENTATION_KEY,
    RAW_TABLES,
    SITE_KEY,
    STUDY_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.datasets import COURSE, make_edge_case_dataset, make_student
from tests.support import (
    assert_rows,
    frame,
    pairwise_auc,
    make_result_fixture,
    write_tables,
)


def float_or_none(value: float) -> float | None:
    return None if pd.isna(value) else float(value)


def capped(pdf: pd.DataFrame) -> pd.DataFrame:
    skewed = pdf[[*STUDY_COLUMNS, *pdf.filter(regex="^(n_days|avg_sum_clicks)_")]]
    return pdf.assign(**skewed.clip(upper=skewed.quantile(0.98), axis=1))


def fill_nulls_and_deduplicate(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.fillna(
        {name: "0" if dtype == object else 0 for name, dtype in pdf.dtypes.items()}
    ).drop_duplicates()


@pytest.fixture(scope="module")
def college() -> SimpleNamespace:
    raw = {
        name: pd.DataFrame(
            make_edge_case_dataset()[name], columns=list(TABLE_SCHEMAS[name])
        )
        for name in RAW_TABLES
    }
    students = raw["student_info"].drop_duplicates()
    registrations = raw["student_registration"].drop_duplicates()
    clicks = (
        raw["student_vle"]
        .dropna(subset=["id_student", "id_site"])
        .merge(raw["vle"], on=SITE_KEY)
    )

    def aggregate_clicks(by: list[str], days_col: str, mean_col: str) -> pd.DataFrame:
        return clicks.groupby(by).agg(
            **{days_col: ("date", "nunique"), mean_col: ("sum_click", "mean")}
        )

    wide = aggregate_clicks(
        [*ENROLMENT_KEY, "activity_type"], "n_days", "avg_sum_clicks"
    ).unstack()
    wide = wide.loc[:, wide.columns.get_level_values(1).isin(ACTIVITY_TYPES)]
    wide.columns = wide.columns.map("_".join)
    wide = wide.join(
        aggregate_clicks(ENROLMENT_KEY, "total_n_days", "avg_total_sum_clicks")
    ).reset_index()
    filled = fill_nulls_and_deduplicate(
        students.merge(registrations).merge(wide).dropna(subset="imd_band")
    )
    submissions = raw["student_assessment"].merge(raw["assessments"])
    scored = fill_nulls_and_deduplicate(
        submissions.dropna(subset="score").merge(filled)
    )
    tables = {
        "students": students,
        "registrations": registrations,
        "clicks": clicks,
        "work": submissions,
        "filled": filled,
    }
    return SimpleNamespace(
        raw=raw, cleaned=capped(filled), scored=capped(scored), **tables
    )


@make_result_fixture(master.raw_table_profile, "awkward")
def test_table_profile(job, source, result, college):
    expected = [
        (name, *pdf.shape, int(pdf.isna().any(axis=1).sum()), list(pdf))
        for name, pdf in college.raw.items()
    ]
    assert_rows(result, expected)


@make_result_fixture(master.join_loss_audit, "awkward")
def test_join_losses(job, source, result, college):
    def get_keys(pdf: pd.DataFrame, columns: list[str] = ENROLMENT_KEY) -> list[tuple]:
        return list(pdf[columns].itertuples(index=False, name=None))

    click_log = college.raw["student_vle"]
    counts = Counter()
    keys_by_stage = [
        get_keys(college.registrations),
        get_keys(college.clicks.dropna(subset="activity_type")),
        get_keys(college.filled),
    ]
    for key in get_keys(college.students):
        counts[
            key[:2],
            [*(key in stage_keys for stage_keys in keys_by_stage), False].index(False),
        ] += 1
    site_keys = get_keys(college.raw["vle"], SITE_KEY)
    enrolment_keys = get_keys(college.students)
    for key, site_key in zip(get_keys(click_log), get_keys(click_log, SITE_KEY)):
        counts[
            key[:2],
            4
            + [
                pd.notna(key[2]),
                site_key in site_keys,
                key in enrolment_keys,
                False,
            ].index(False),
        ] += 1
    assert_rows(
        result,
        {
            (*course, *[counts[course, stage] for stage in range(8)])
            for course, _ in counts
        },
    )


@make_result_fixture(engagement.engagement_before_deadline, "awkward")
def test_engagement_before_deadlines(job, source, result, college):
    expected = []
    for row in (
        college.work.drop_duplicates()
        .merge(college.raw["courses"], how="left")
        .itertuples()
    ):
        due_day = row.module_presentation_length if pd.isna(row.date) else row.date
        clicks = college.clicks[
            (
                college.clicks[ENROLMENT_KEY]
                == [getattr(row, name) for name in ENROLMENT_KEY]
            ).all(axis=1)
        ]
        windows = [
            clicks[clicks.date < due_day],
            clicks[clicks.date.between(due_day - 14, due_day - 1)],
        ]
        stats = [
            stat
            for window in windows
            for stat in (window.date.nunique(), float_or_none(window.sum_click.mean()))
        ]
        expected.append(
            (
                row.id_assessment,
                row.id_student,
                None if pd.isna(due_day) else int(due_day),
                *stats,
            )
        )
    assert_rows(result, expected)


@make_result_fixture(engagement.weekly_engagement_by_outcome, "awkward")
def test_weekly_engagement(job, source, result, college):
    group_cols = [*PRESENTATION_KEY, "final_result"]
    clicks = college.clicks.dropna(subset="date").merge(college.students)
    cohort_sizes = college.students.groupby(group_cols).size().to_dict()
    expected = []
    for (*key, week), group in clicks.groupby([*group_cols, clicks.date // 7]):
        active_days = group.groupby("id_student").date.nunique()
        cohort_size = cohort_sizes[tuple(key)]
        means = active_days.mean(), float_or_none(group.sum_click.mean())
        expected.append(
            (
                *key,
                int(week),
                cohort_size,
                len(active_days),
                len(active_days) / cohort_size,
                *means,
            )
        )
    assert_rows(result, expected)


@make_result_fixture(engagement.utilisation_by_presentation, "awkward")
def test_utilisation_by_presentation(job, source, result, college):
    expected = []
    for key, sites in college.raw["vle"].groupby([*PRESENTATION_KEY, "activity_type"]):
        enrolled = college.students.merge(sites[PRESENTATION_KEY].head(1))
        active_days = (
            college.clicks.merge(sites[SITE_KEY])
            .merge(enrolled)
            .groupby("id_student")
            .date.nunique()
        )
        active_days = active_days.reindex(enrolled.id_student, fill_value=0)
        means = float_or_none((active_days > 0).mean()), float_or_none(
            active_days.mean()
        )
        expected.append(
            (*key, len(sites), len(active_days), int((active_days > 0).sum()), *means)
        )
    assert_rows(result, expected)


@make_result_fixture(statistics.utilisation_summary, "awkward")
def test_utilisation(job, source, result, college):
    columns = college.cleaned.filter(regex="n_days|sum_clicks")
    assert_rows(
        result,
        [
            (name, values.mean(), (values > 0).mean())
            for name, values in columns.items()
        ],
    )


@make_result_fixture(statistics.cohort_summary, "awkward")
def test_cohort_summary(job, source, result, college):
    pdf = college.cleaned
    term = college.cleaned.code_presentation.str.strip()
    distinct_counts = [
        values.nunique()
        for values in (pdf.id_student, pdf.code_module, term.str[-1:], term.str[:4])
    ]
    outcome_rates = [
        (pdf.final_result == name).mean()
        for name in ("Pass", "Fail", "Distinction", "Withdrawn")
    ]
    assert_rows(
        result, [(len(pdf), *distinct_counts, *outcome_rates, 1 - sum(outcome_rates))]
    )


@make_result_fixture(statistics.category_counts, "awkward")
def test_category_counts(job, source, result, college):
    ranked = {
        name: Counter(sorted(college.cleaned[name])).most_common()
        for name in MAIN_CATEGORIES
    }
    assert_rows(
        result,
        [
            (name, *entry, rank)
            for name in ranked
            for rank, entry in enumerate(ranked[name], start=1)
        ],
    )


@make_result_fixture(statistics.outcome_crosstab, "awkward")
def test_crosstabs(job, source, result, college):
    expected = []
    for name in GROUP_COLUMNS:
        crosstab = pd.crosstab(college.cleaned[name], college.cleaned.final_result)
        expected += [
            (name, *cell, n, n / crosstab.loc[cell[0]].sum())
            for cell, n in crosstab.stack().items()
        ]
    assert_rows(result, expected)


@make_result_fixture(statistics.outcome_chi_square, "awkward")
def test_chi_square(job, source, result, college):
    expected, n = [], len(college.cleaned)
    for name in GROUP_COLUMNS:
        observed = pd.crosstab(
            college.cleaned[name], college.cleaned.final_result
        ).to_numpy()
        expected_freq = np.outer(observed.sum(1), observed.sum(0)) / n
        dof = [size - 1 for size in observed.shape]
        chi2 = ((observed - expected_freq) ** 2 / expected_freq).sum()
        cramers_v = (chi2 / n / min(dof)) ** 0.5 if min(dof) else None
        expected.append((name, n, chi2, dof[0] * dof[1], cramers_v))
    assert_rows(result, expected)


@make_result_fixture(statistics.outcome_anova, "awkward")
def test_anova(job, source, result, college):
    expected = []
    outcome = college.cleaned.final_result
    dof = [outcome.nunique() - 1, len(outcome) - outcome.nunique()]
    for name, values in college.cleaned.filter(
        regex="n_days|sum_clicks|attempts|credits"
    ).items():
        means = values.groupby(outcome).transform("mean")
        ss_between = ((means - values.mean()) ** 2).sum()
        ss_within = ((values - means) ** 2).sum()
        expected.append(
            (
                name,
                *dof,
                ss_between / dof[0] / (ss_within / dof[1]),
                ss_between / (ss_between + ss_within),
            )
        )
    assert_rows(result, expected)


@make_result_fixture(statistics.box_outlier_points, "awkward")
def test_box_plot_outliers(job, source, result, college):
    boxes, expected = {}, []
    for stage, pdf in {"before": college.filled, "after": college.cleaned}.items():
        skewed = pdf.filter(regex="^n_days|^avg_sum|attempts|credits")
        boxes |= {(stage, name, ""): values for name, values in skewed.items()}
    for name in MAIN_NUMERIC:
        boxes |= {
            ("outcome", name, key): values
            for key, values in college.cleaned.groupby("final_result")[name]
        }
    for name in [*MAIN_CATEGORIES, "assessment_type"]:
        boxes |= {
            ("score", name, key): values
            for key, values in college.scored.groupby(name).score
        }
    for box, values in boxes.items():
        q1, q3 = values.quantile([0.25, 0.75])
        outliers = values[
            ~values.between(q1 - 1.5 * (q3 - q1) - 1e-9, q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        expected += [
            (*box, float(value), "low" if value < q1 else "high", n)
            for value, n in Counter(outliers).items()
        ]
    assert {row[0] for row in expected} == {"before", "after", "outcome", "score"}
    assert_rows(result, expected)


@make_result_fixture(scores.score_scatter_points, "awkward")
def test_scatter_points(job, source, result, college):
    points = {
        name: Counter(zip(college.scored[name].astype(float), college.scored.score))
        for name in MAIN_NUMERIC
    }
    assert_rows(
        result,
        [(name, *point, n) for name in points for point, n in points[name].items()],
    )


@make_result_fixture(
    partial(
        progress.early_warning_auc,
        cutoff_days=[40, -500, 0, 20],
        settings=ForestSettings(n_trees=3),
    ),
    "awkward",
)
def test_cohorts_and_clicks_at_each_cutoff(job, source, result, college):
    expected = []
    for cutoff_day in (-500, 0, 20, 40):
        still_enrolled = college.registrations[
            ~(college.registrations.date_unregistration <= cutoff_day)
        ]
        cohort = college.cleaned.merge(still_enrolled[ENROLMENT_KEY]).set_index(
            ENROLMENT_KEY
        )
        clicks_to_date = college.clicks[college.clicks.date <= cutoff_day]
        stats = clicks_to_date.groupby(ENROLMENT_KEY).agg(
            {"date": "nunique", "sum_click": "mean"}
        )
        stats = stats.reindex(cohort.index).fillna(0)
        adverse = cohort.final_result.isin(["Fail", "Withdrawn"])
        expected.append(
            (
                cutoff_day,
                len(cohort),
                int(adverse.sum()),
                *stats.mean(),
                pairwise_auc(adverse, -stats.date),
            )
        )
    assert_rows(result.drop(["forest_auc"]), expected)


def test_shap_summary_top_features(spark, sources):
    expected = []
    for name, group in frame(risk.shap_values(spark, sources["awkward"])).groupby(
        "feature"
    ):
        r = (
            group.shap.corr(group.feature_value)
            if min(np.ptp(group.shap), np.ptp(group.feature_value)) >= 1e-12
            else None
        )
        expected.append(
            (
                name,
                group.shap.abs().mean(),
                group.shap.min(),
                group.shap.median(),
                group.shap.max(),
                r,
            )
        )
    expected.sort(key=lambda row: (-round(row[1], 12), row[0]))
    ranked = [
        (name, rank, *stats)
        for rank, (name, *stats) in enumerate(expected[:11], start=1)
    ]
    assert_rows(risk.shap_summary(spark, sources["awkward"]), ranked)


def test_coursework_and_withdrawals_match_hand_computed_values(spark, tmp_path):
    assessment_specs = [
        ("Essay", 10, 25.0),
        (None, None, 75.0),
        ("Essay", 30, float("nan")),
        ("Exam", 40, 100.0),
    ]
    submissions = [(1, 1, 11, 0, 80.0)] * 2 + [
        (2, 1, 99, 1, float("inf")),
        (3, 1, 30, 0, 40.0),
        (4, 1, 50, 0, 9.0),
    ]
    source = write_tables(
        tmp_path,
        courses=[(*COURSE, 50)],
        student_info=[make_student(student_id) for student_id in (1, 1, 2, 3, 4)],
        student_registration=[
            (*COURSE, student_id, -9, day)
            for student_id, day in enumerate([-3, 50, 51, None], start=1)
        ],
        assessments=[
            (*COURSE, assessment_id, *spec)
            for assessment_id, spec in enumerate(assessment_specs, start=1)
        ],
        student_assessment=submissions,
    )
    coursework_df = progress.coursework_progress(spark, source).drop(
        *PRESENTATION_KEY, "final_result"
    )
    assert_rows(
        coursework_df,
        [
            (1, 3, 0, 1, 60.0, 20.0),
            *[(student_id, 0, 3, 0, None, 0.0) for student_id in (2, 3, 4)],
        ],
    )
    curve_df = progress.withdrawal_curve(spark, source).where("variable = 'gender'")
    assert_rows(
        curve_df, [("gender", "F", -3, 4, 1, 0.75), ("gender", "F", 50, 3, 1, 0.5)]
    )
