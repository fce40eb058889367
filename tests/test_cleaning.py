import pytest
from pyspark.sql import functions as F

from cohortwise.functions import derived
from cohortwise.operators import profiling
from cohortwise.operators.cleaning import CleaningPipeline, apply_caps
from cohortwise.operators.reshape import select_columns, melt_numbers
from cohortwise.plans import cleaning
from cohortwise.plans.cleaning_sql import MELTED_NUMBERS
from cohortwise.plans.cohort import enrolment_cohort
from tests.support import (
    assert_near_quantile,
    assert_rows,
    frame,
    read_output,
    run_sql,
    make_result_fixture,
)


def test_caps_and_model_input_match_hand_computed_values(spark, sources):
    cohort = enrolment_cohort(spark, sources["five"])
    assert cohort.caps == pytest.approx(
        {
            "num_of_prev_attempts": 0.96,
            "studied_credits": 580.8,
            "n_days_homepage": 1.0,
            "n_days_quiz": 1.96,
            "avg_sum_clicks_homepage": 7.72,
            "avg_sum_clicks_quiz": 4.96,
        }
    )
    # No Distinction rows remain after cleaning, which shifts the final_result codes but not the label.
    assert_rows(
        cohort.encoded.select("id_student", "final_result"), [(1, 1), (2, 2), (3, 0)]
    )
    model_input_df = cohort.outcome_input().select(
        "id_student", "x_year", "x_overall_total_clicks", "dv"
    )
    assert_rows(
        model_input_df, [(1, 2013.0, 10.0, 0), (2, 2013.0, 1.0, 1), (3, 2013.0, 5.0, 1)]
    )


def test_cleaning_stages_run_in_order(spark):
    rows = [
        ("a", None, None, None, None),
        ("a", 0, "0", None, None),
        (None, 1, "x", None, 7),
        ("", 2, " ", None, None),
    ]
    df = spark.createDataFrame(
        rows, "band string, number int, text string, empty int, only_in_removed int"
    )
    pipeline = CleaningPipeline(df, required=["band"], skewed=["empty"])
    assert pipeline.dropped == ["empty"]
    assert_rows(pipeline.capped, [("a", 0, "0", None, 0), ("", 2, " ", None, 0)])
    assert pipeline.count_repeats() == 1
    assert pipeline.without_dropped(pipeline.filled).columns == [
        "band",
        "number",
        "text",
        "only_in_removed",
    ]


def test_capping_preserves_nulls_and_values_below_cap(spark):
    df = spark.createDataFrame([(-500,), (4,), (100,), (None,)], "`a b` int")
    assert_rows(apply_caps(df, {"a b": 92.32}), [(-500.0,), (4.0,), (92.32,), (None,)])


def test_clean_job_writes_encoded_table_and_reports(spark, sources, tmp_path):
    encoded = frame(cleaning.clean_job(spark, sources["gaps"], str(tmp_path)))
    saved = read_output(tmp_path / "encoded")
    null_counts = read_output(tmp_path / "null_counts").set_index("column_name")
    assert len(saved) == len(encoded)
    assert list(saved.columns) == list(encoded.dropna(axis=1, how="all").columns)
    assert null_counts.is_empty["gender"] and not null_counts.is_empty["region"]
    n_complete = null_counts.n_rows["imd_band"] - null_counts.n_nulls["imd_band"]
    assert read_output(tmp_path / "repeated_rows").n_dropped.tolist() == [
        n_complete - len(encoded)
    ]
    assert set(read_output(tmp_path / "outlier_box_stats").stage) == {"before", "after"}


@make_result_fixture(cleaning.approx_outlier_caps, "medium", "awkward", "empty")
def test_approx_caps_are_within_rank_error_with_exact_counts(
    job, source, result, sources
):
    values_by_variable = (
        frame(run_sql(MELTED_NUMBERS, sources[source])).groupby("variable").value
    )
    actual = frame(result, ["variable"])
    assert len(actual) == len(values_by_variable)
    for name, values in values_by_variable:
        assert_near_quantile(actual.cap[name], values, 0.98, rank_error=0.001)
        assert (actual.n[name], actual.n_capped[name]) == (
            len(values),
            (values > actual.cap[name]).sum(),
        )


def test_presentation_codes_are_trimmed_before_splitting(spark):
    codes_df = spark.createDataFrame(
        [("\t2013J ",), ("\u00a0２０１４Ü\u3000\n",), (" ",), ("7",), (None,)],
        "code string",
    )
    year = derived.presentation_year(F.col("code"))
    assert_rows(
        codes_df.select(
            year,
            derived.presentation_semester(F.col("code")),
            derived.year_number(year),
        ),
        [
            ("2013", "J", 2013.0),
            ("２０１４", "Ü", 0.0),
            ("", "", 0.0),
            ("7", "7", 0.0),
            (None, None, 0.0),
        ],
    )


def test_duplicate_columns_must_match_row_wise_with_compatible_types(spark):
    rows = [(1, 2, 1.0, "1", 2, None, None), (2, 1, 2.0, "2", 1, 5, 5)]
    df = spark.createDataFrame(
        rows,
        "a int, swapped int, real double, text string, again long, gap int, gap2 int",
    )
    expected = {
        "a": "a",
        "swapped": "swapped",
        "real": "a",
        "text": "text",
        "again": "swapped",
    }
    assert profiling.find_duplicate_columns(df) == {
        **expected,
        "gap": "gap",
        "gap2": "gap",
    }


def test_select_preserves_column_order_and_melt_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, 3, 4)], "`n_days_a.b` int, credits int, other int, n_days_c int"
    )
    selected_df = select_columns(df, ["absent", "credits"], ["n_days"])
    assert selected_df.columns == ["n_days_a.b", "credits", "n_days_c"]
    assert_rows(
        melt_numbers(df, selected_df.columns),
        [("n_days_a.b", 1.0), ("credits", None), ("n_days_c", 4.0)],
    )
