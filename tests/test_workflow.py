import json
import logging

import pandas as pd
import pytest

from cohortwise import cli
from cohortwise.plans import workflow
from cohortwise.plans.cleaning_sql import ENCODED_ENROLMENTS
from cohortwise.plans.master_sql import ENROLMENT_MASTER
from cohortwise.plans.statistics_sql import ALL_STATISTICS, UTILISATION
from tests.support import assert_rows, get_current_version_path, read_output, run_sql

GRID = {"max_depth": [2, 3], "n_trees": [10]}


def test_rerun_after_failure_produces_complete_outputs(
    spark, sources, tmp_path, monkeypatch, caplog
):
    source = sources["small"]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(workflow, "run_statistics", lambda *_: 1 / 0)
        workflow.full_run(spark, source, str(tmp_path), GRID)
    # Simulate partial output left by an interrupted write.
    (tmp_path / "encoded" / "v000002").mkdir()
    (tmp_path / "encoded" / "v000002" / "part-00000.csv").write_text("code_module\n1\n")

    with caplog.at_level(logging.INFO, "cohortwise"):
        row_counts = workflow.full_run(spark, source, str(tmp_path), GRID)
    sql_by_output = {
        "master": ENROLMENT_MASTER,
        "encoded": ENCODED_ENROLMENTS,
        "statistics": ALL_STATISTICS,
        "utilisation": UTILISATION,
    }
    expected = {
        name: run_sql(sql, source).num_rows for name, sql in sql_by_output.items()
    }
    expected |= {
        "raw_profile": 7,
        "model_report": 20,
        "waterfall": 14,
        "top_features": 11,
    }
    assert_rows(row_counts, expected.items())
    assert "Started loading" in caplog.text and "Finished modelling in" in caplog.text

    report = (
        read_output(tmp_path / "model_report")
        .fillna({"item": ""})
        .set_index(["metric", "item"])
        .value
    )
    predictions = read_output(tmp_path / "predictions")
    (tn, fp), (fn, tp) = pd.crosstab(predictions.dv, predictions.prediction).to_numpy()
    assert report["confusion_matrix"].to_dict() == {
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
    }
    assert report["f1_score", ""] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert report["roc_auc", ""] == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)
    assert report["importance"].sum() == pytest.approx(1)
    assert read_output(tmp_path / "grid_search").is_best.sum() == 1


def test_cli_runs_job_and_saves_result(spark, sources, tmp_path):
    args = [
        "--input",
        sources["small"],
        "--output",
        str(tmp_path),
        "--settings",
        json.dumps({"n_trees": 3}),
    ]
    assert cli.main(["forest_classifier", *args]) == 0
    assert set(
        pd.read_parquet(
            get_current_version_path(tmp_path / "forest_classifier.parquet")
        ).tree_id
    ) == {1, 2, 3}
    assert (tmp_path / "forest_leaves.parquet").is_dir()


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "engagement_totals",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "Table student_vle was not found" in capsys.readouterr().err


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert {"full_run", "histogram", "stream_risk_scores"} <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())
