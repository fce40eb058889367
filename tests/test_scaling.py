"""Scalability tests for job cost and memory use. Size thresholds are lowered so small inputs are treated as large."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from cohortwise import runtime
from cohortwise.models import tuning
from cohortwise.models.forest import ForestSettings, TrainingSpec
from cohortwise.plans import cohort, engagement, outcomes, progress, scores
from cohortwise.streaming.archives import stream_archive_ingest
from tests.support import (
    make_arrow_table,
    assert_rows,
    frame,
    get_query_plan,
    make_zip_bytes,
)

STUMP_SETTINGS = ForestSettings(max_depth=1, n_trees=4)
DAYS_PROBLEM = TrainingSpec(["id"], ["days"], "y")


@pytest.fixture
def folded(spark):
    return spark.range(60, numPartitions=1).selectExpr(
        "id", "id div 4 AS x_days", "int(id > 19) y", "id % 2 AS fold"
    )


def test_large_fits_run_in_parallel_with_low_storage_memory(spark, monkeypatch):
    monkeypatch.setattr(runtime, "storage_bytes", lambda _: 2**20)
    assert tuning.choose_fit_parallelism(spark, [ForestSettings()], [10**7] * 5) > 1
    assert tuning.choose_fit_parallelism(spark, [ForestSettings()], [10**7, 10**5]) == 1
    assert (
        tuning.choose_fit_parallelism(spark, [ForestSettings(max_depth=20)], [10**7])
        == 1
    )


def test_fold_metrics_skip_range_partitioning_when_each_fold_fits_one_task(
    folded, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(
        "cohortwise.operators.ordering._sum_in_ranges",
        lambda *_: pytest.fail("Cut into ranges"),
    )
    grid = {"bootstrap": [False], "max_depth": [1], "n_trees": range(1, 10)}
    trials = tuning.cross_validate_classifiers(folded, DAYS_PROBLEM, grid, n_folds=2)
    assert all(
        trials.mean(trials.best(metric), metric) == 1
        for metric in tuning.CLASSIFIER_METRICS
    )


def test_grid_search_scores_every_candidate_and_fold_on_large_input(folded, many_rows):
    search = tuning.search_by_auc(
        folded,
        DAYS_PROBLEM,
        {"bootstrap": [False], "max_depth": [0, 2], "n_trees": [3]},
        2,
    )
    assert_rows(
        search.table.select("max_depth", "fold_aucs", "is_best"),
        [(0, [0.5] * 2, False), (2, [1] * 2, True)],
    )


def test_score_tuning_applies_wide_row_config_without_changing_caller_session(
    spark, sources, many_rows, monkeypatch
):
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    seen_limits = []
    original_search = tuning.search_by_mse

    def spy_search(df, *args):
        seen_limits.append(df.sparkSession.conf.get(limit_key))
        return original_search(df, *args)

    monkeypatch.setattr(tuning, "search_by_mse", spy_search)
    caller_session = runtime.clone_session(spark, {limit_key: "65535"})
    report = scores.score_model_job(
        caller_session, sources["awkward"], grid={"max_depth": [0, 1], "n_trees": [4]}
    )
    assert seen_limits == ["8000"] and caller_session.conf.get(limit_key) == "65535"
    assert report.sparkSession is caller_session and report.count() == 57


def test_prediction_plus_residual_equals_score_on_large_input(
    spark, sources, many_rows
):
    actual = frame(scores.score_residuals(spark, sources["awkward"], STUMP_SETTINGS))
    assert len(actual) and (
        actual.mean_prediction + actual.mean_residual
    ).to_numpy() == pytest.approx(actual.mean_score)


def test_out_of_fold_predictions_cover_every_fold_on_large_input(
    spark, sources, many_rows
):
    actual = frame(
        outcomes.cross_validate_outcome(
            spark, sources["awkward"], settings=ForestSettings(False, 0)
        )
    )
    expected = {fold: actual.dv[actual.fold != fold].mean() for fold in range(5)}
    assert set(actual.fold) == set(
        expected
    ) and actual.probability.to_numpy() == pytest.approx(actual.fold.map(expected))


def test_folds_use_high_cardinality_config_without_changing_caller_session(
    spark, sources, many_rows, monkeypatch
):
    seen_settings = []
    original_out_of_fold = tuning.out_of_fold

    def get_settings(session):
        return {
            key: session.conf.get(key, None)
            for key in runtime.HIGH_CARDINALITY_SETTINGS
        }

    def spy_out_of_fold(df, *args):
        seen_settings.append(get_settings(df.sparkSession))
        return original_out_of_fold(df, *args)

    monkeypatch.setattr(tuning, "out_of_fold", spy_out_of_fold)
    original_settings = get_settings(spark)
    risks = outcomes.cross_validate_outcome(
        spark, sources["awkward"], settings=STUMP_SETTINGS
    )
    assert (
        seen_settings == [runtime.HIGH_CARDINALITY_SETTINGS]
        and get_settings(spark) == original_settings
    )
    assert risks.sparkSession is spark and set(frame(risks).fold) == set(range(5))


def test_large_enrolment_tables_are_not_broadcast_despite_small_files(
    spark, sources, small_tasks, monkeypatch
):
    monkeypatch.setattr(cohort, "Cohort", lambda master, unique: master)
    plan = get_query_plan(
        cohort.enrolment_cohort(spark, sources["small"], cohort.OUTCOME_SOURCE_COLUMNS)
    )
    joins = [
        line for line in plan.splitlines() if "Join" in line and "id_student" in line
    ]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_utilisation_aggregates_clicks_before_joining_enrolments(spark, sources):
    plan = get_query_plan(
        engagement.utilisation_by_presentation(spark, sources["awkward"])
    ).splitlines()
    join_indices = [
        index
        for index, line in enumerate(plan)
        if "Join" in line and "id_student" in line
    ]
    assert max(join_indices) < min(
        index for index, line in enumerate(plan) if "bit_or" in line
    )


def test_forest_is_trained_for_every_cutoff_on_large_input(spark, sources, many_rows):
    actual = frame(
        progress.early_warning_auc(spark, sources["small"], [28, 112], STUMP_SETTINGS)
    )
    assert len(actual) == 2 and actual.forest_auc.between(0, 1).all()


def test_cutoffs_are_binned_once_and_evaluated_independently(spark, sources, binnings):
    combined = frame(
        progress.early_warning_auc(spark, sources["small"], [28, 112], STUMP_SETTINGS),
        ["cutoff_day"],
    )
    assert len(binnings) == 1
    single = frame(
        progress.early_warning_auc(spark, sources["small"], [28], STUMP_SETTINGS),
        ["cutoff_day"],
    )
    assert combined.forest_auc[28] == pytest.approx(single.forest_auc[28], rel=1e-12)


def test_predicted_scores_stay_within_training_range_on_large_input(
    spark, sources, many_rows
):
    predictions = scores.predict_score(
        spark, sources["awkward"], settings=STUMP_SETTINGS
    )
    actual = frame(predictions)
    train_scores = actual.score[actual.split == "train"]
    assert (
        len(train_scores)
        and actual.prediction.between(train_scores.min(), train_scores.max()).all()
    )
    assert predictions.sparkSession is spark


def test_archive_ingest_writes_one_table_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    # Synthetic archives for this test.
    contents = [
        make_zip_bytes({"marks.csv": "a,b,c\n" + f"{index},1,2\n" * 10})
        for index in range(60)
    ]
    archives = [
        (index, "a.zip", datetime(2024, 1, 1, tzinfo=UTC), content)
        for index, content in enumerate(contents)
    ]
    archive_dir = tmp_path / "in" / "csv_archives.parquet"
    archive_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("csv_archives", archives), archive_dir / "all.parquet"
    )
    assert_rows(
        stream_archive_ingest(spark, str(archive_dir.parent), str(tmp_path / "out")),
        [("marks", 60, 600, 0, 0)],
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/**/tables/records/**/*.parquet")
    ]
    assert sum(row_counts) == 600 and max(row_counts) <= 200
