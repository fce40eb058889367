"""Stream restart and recovery tests. Final stream outputs are validated against the reference SQL elsewhere."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import csv
from pyspark.errors import StreamingQueryException

from cohortwise.models.forest import ForestSettings
from cohortwise.plans import outcomes, risk
from cohortwise.plans.engagement_sql import ENGAGEMENT_TOTALS
from cohortwise.schemas import ENROLMENT_KEY, TABLE_SCHEMAS
from cohortwise.sources.catalog import Catalog, InputError
from cohortwise.sources.deliveries import read_delivered_table
from cohortwise.sources.files import Location
from cohortwise.sources.outputs import Outputs
from cohortwise.streaming import archives, clicks, daily, feeds
from cohortwise.streaming.clicks_sql import CURRENT_MASTER, CURRENT_RISKS
from cohortwise.streaming.daily_sql import DAILY_ACTIVITY
from tests.datasets import COURSE, make_edge_case_dataset, make_five_student_dataset
from tests.support import (
    make_arrow_table,
    assert_rows,
    run_sql,
    write_tables,
    make_zip_bytes,
)

SQL_BY_STREAM = {
    clicks.stream_engagement_totals: ENGAGEMENT_TOTALS,
    clicks.stream_master_refresh: CURRENT_MASTER,
    clicks.stream_risk_scores: CURRENT_RISKS,
    daily.stream_daily_activity: DAILY_ACTIVITY,
}


def write_tables_with_click_folder(
    folder: Path, tables: dict[str, list], n_files: int
) -> str:
    """Write the tables as Parquet, splitting the click log randomly across `n_files` files in one folder."""
    (folder / "student_vle.parquet").mkdir(parents=True)
    for name in TABLE_SCHEMAS.keys() - {"student_vle"}:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    click_rows = random.Random(0).sample(
        tables["student_vle"], len(tables["student_vle"])
    )
    for file_index in range(n_files):
        add_click_file(folder, file_index, click_rows[file_index::n_files])
    return str(folder)


def add_click_file(folder: Path, file_index: int, rows: list) -> None:
    """Add a click file atomically so a running stream never reads a partial file."""
    pq.write_table(make_arrow_table("student_vle", rows), folder / "arriving")
    (folder / "arriving").rename(
        folder / "student_vle.parquet" / f"{file_index}.parquet"
    )


def fail_in_second_batch(patch, output: Path, once_published: bool) -> None:
    """Inject a failure while publishing the second micro-batch, before Spark commits it to the checkpoint."""
    original_create_text = Location.create_text

    def create_text_or_fail(location, text):
        is_second_batch = any(output.glob("*/checkpoint/offsets/1"))
        if once_published or not is_second_batch:
            original_create_text(location, text)
        if is_second_batch:
            raise InterruptedError("stopped by the test")

    patch.setattr(Location, "create_text", create_text_or_fail)


@pytest.mark.parametrize(
    "once_published", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize("stream", SQL_BY_STREAM, ids=lambda stream: stream.__name__)
def test_restarted_stream_processes_records_exactly_once(
    spark, sources, tmp_path, monkeypatch, stream, once_published
):
    source = write_tables_with_click_folder(
        tmp_path / "in", make_edge_case_dataset(), n_files=2
    )
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_in_second_batch(patch, output, once_published)
        stream(spark, source, str(output))
    assert_rows(
        stream(spark, source, str(output)),
        run_sql(SQL_BY_STREAM[stream], sources["awkward"]),
    )


def test_new_file_upserts_only_affected_enrolments(spark, tmp_path):
    source = write_tables_with_click_folder(
        tmp_path / "in", make_five_student_dataset(), n_files=1
    )
    output = str(tmp_path / "out")
    clicks.stream_engagement_totals(spark, source, output)
    add_click_file(
        tmp_path / "in", 1, [(*COURSE, 2, 3, -2, 4), (*COURSE, 2, 3, -20, None)]
    )
    assert clicks.stream_engagement_totals(spark, source, output).count() == 4

    latest_path = (
        Outputs(spark, output).store("live_engagement").paths("engagement_totals")[-1]
    )
    assert_rows(spark.read.parquet(latest_path), [(*COURSE, 2, 4, 2, 2.0, 4.0)])


def test_running_query_processes_new_files_without_restart(spark, tmp_path):
    catalog = Catalog(
        spark,
        write_tables_with_click_folder(
            tmp_path / "in", make_five_student_dataset(), n_files=1
        ),
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    trigger = {"processingTime": "0 seconds"}
    feed = feeds.read_feed(catalog, "student_vle", outputs.store("days"), trigger)
    query = daily.start_daily_activity_stream(
        feed, catalog.table("vle"), outputs.store("days"), trigger
    )
    try:
        query.processAllAvailable()
        add_click_file(
            tmp_path / "in",
            1,
            [
                (*COURSE, 2, 3, -2, 5),
                (*COURSE, 4, 3, -2, None),
                (*COURSE, None, 3, -2, 1),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    actual = outputs.store("days").read("daily_activity").filter("date = -2")
    assert_rows(actual, [(*COURSE, "homepage", -2, 5, 8, 2)])


def test_partitioned_click_log_with_wider_types_streams_without_staging(
    spark, sources, tmp_path
):
    clicks_df, sites_df = Catalog(spark, sources["five"]).tables("student_vle", "vle")
    sites_df.write.parquet(str(tmp_path / "in" / "vle.parquet"))
    widened_df = clicks_df.withColumn("sum_click", clicks_df.sum_click.cast("bigint"))
    widened_df.write.partitionBy("date").parquet(
        str(tmp_path / "in" / "student_vle.parquet")
    )
    totals = clicks.stream_engagement_totals(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows(totals, run_sql(ENGAGEMENT_TOTALS, sources["five"]))
    assert "feed" not in Outputs(spark, str(tmp_path / "out")).store("live_engagement")


def test_single_file_is_replayed_in_multiple_micro_batches(spark, sources, tmp_path):
    clicks.stream_engagement_totals(spark, sources["small"], str(tmp_path))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3


def test_zip_files_are_ingested_once_despite_restarts_and_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    input_dir.mkdir()
    for name in ("a", "b"):
        (input_dir / f"{name}.zip").write_bytes(
            make_zip_bytes({"notes.csv": f"text\n{name}\n"})
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_in_second_batch(patch, output, once_published=True)
        archives.stream_archive_ingest(spark, str(input_dir), str(output))

    (input_dir / "a again.zip").write_bytes((input_dir / "a.zip").read_bytes())
    (input_dir / "c.zip").write_bytes(make_zip_bytes({"notes.csv": "text\nNA\n"}))
    assert_rows(
        archives.stream_archive_ingest(spark, str(input_dir), str(output)),
        [("notes", 3, 3, 1, 0)],
    )
    notes = read_delivered_table(
        Outputs(spark, str(output)).store("live_deliveries"), "notes"
    )
    assert_rows(notes.select("text"), [("a",), ("b",), (None,)])


@pytest.mark.parametrize("stream", SQL_BY_STREAM, ids=lambda stream: stream.__name__)
def test_every_stream_processes_new_csv_files(spark, tmp_path, stream):
    tables = make_five_student_dataset() | {
        "forest_leaves": make_edge_case_dataset()["forest_leaves"]
    }
    new_rows = [(*COURSE, 2, 3, day, 4) for day in range(9)]
    (tmp_path / "in" / "studentVle.csv").mkdir(parents=True)
    for name in tables.keys() - {"student_vle"}:
        pq.write_table(
            make_arrow_table(name, tables[name]), tmp_path / "in" / f"{name}.parquet"
        )
    for file_index, rows in enumerate([tables["student_vle"], new_rows]):
        reordered = make_arrow_table("student_vle", rows).select([5, 4, 3, 2, 1, 0])
        csv.write_csv(
            reordered, tmp_path / "in" / "studentVle.csv" / f"{file_index}.csv"
        )
        actual = stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    full_source = write_tables(
        tmp_path / "whole", **tables | {"student_vle": tables["student_vle"] + new_rows}
    )
    assert_rows(actual, run_sql(SQL_BY_STREAM[stream], full_source))


@pytest.mark.parametrize(
    ("suffix", "write"), [("csv", csv.write_csv), ("parquet", pq.write_table)]
)
def test_stream_starts_on_empty_folder(spark, sources, tmp_path, suffix, write):
    (click_dir := tmp_path / f"student_vle.{suffix}").mkdir()
    pq.write_table(
        make_arrow_table("vle", make_five_student_dataset()["vle"]),
        tmp_path / "vle.parquet",
    )
    assert (
        clicks.stream_engagement_totals(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert (
        daily.stream_daily_activity(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert (
        archives.stream_archive_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        == []
    )
    write(
        make_arrow_table("student_vle", make_five_student_dataset()["student_vle"]),
        click_dir / f"first.{suffix}",
    )
    for stream in (clicks.stream_engagement_totals, daily.stream_daily_activity):
        assert_rows(
            stream(spark, str(tmp_path), str(tmp_path / "out")),
            run_sql(SQL_BY_STREAM[stream], sources["five"]),
        )


def test_modified_single_file_source_raises_input_error(spark, tmp_path):
    source = write_tables(tmp_path / "in", **make_five_student_dataset())
    output = str(tmp_path / "out")
    for _ in range(2):
        assert clicks.stream_engagement_totals(spark, source, output).count() == 4
    write_tables(
        tmp_path / "in",
        **make_five_student_dataset()
        | {"student_vle": make_five_student_dataset()["student_vle"] * 2},
    )
    with pytest.raises(InputError, match="student_vle has changed"):
        clicks.stream_engagement_totals(spark, source, output)


def test_model_change_rescores_all_enrolments(spark, sources, tmp_path):
    source = sources["awkward"]
    model = str(tmp_path / "model")
    columns = [*ENROLMENT_KEY, "probability", "prediction"]
    clicks.stream_risk_scores(spark, source, str(tmp_path))
    outcomes.forest_classifier(
        spark, sources["small"], model, ForestSettings(n_trees=5)
    )
    streamed = clicks.stream_risk_scores(spark, source, str(tmp_path), model)
    assert_rows(
        streamed.select(columns),
        risk.forest_scoring(spark, source, model=model).select(columns),
    )


def test_micro_batch_prunes_partitions_of_other_presentations(spark, tmp_path):
    source = write_tables_with_click_folder(
        tmp_path / "in", make_edge_case_dataset(), n_files=1
    )
    output = tmp_path / "out"
    daily.stream_daily_activity(spark, source, str(output))
    for file in output.glob("live_days/tables/*/*/*/*.parquet"):
        first_row = pq.ParquetFile(file).read().to_pylist()[0]
        if (first_row["code_module"], first_row["code_presentation"]) != COURSE:
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"not Parquet")
    add_click_file(tmp_path / "in", 1, [(*COURSE, 1, 0, 200, 4)])
    daily.stream_daily_activity(spark, source, str(output))
    latest_path = (
        Outputs(spark, str(output)).store("live_days").paths("daily_activity")[-1]
    )
    assert_rows(
        spark.read.parquet(latest_path).drop("_split"),
        [(*COURSE, "quiz", 200, 1, 4, 1)],
    )
