"""Tests for archive ingestion. All archives built here, including the corrupt ones, are synthetic."""

import csv
import io
import math
import re
import zipfile
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from cohortwise.operators import records
from cohortwise.plans import deliveries
from cohortwise.plans.engagement_sql import ENGAGEMENT_TOTALS
from cohortwise.runtime import session_settings
from cohortwise.schemas import ENROLMENT_KEY, PRESENTATION_KEY, TABLE_SCHEMAS
from cohortwise.sources import archives
from cohortwise.sources import deliveries as loading
from cohortwise.sources.deliveries import read_delivered_table
from cohortwise.sources.outputs import Outputs
from cohortwise.streaming.archives import stream_archive_ingest
from tests.datasets import COURSE, make_five_student_dataset
from tests.support import (
    make_arrow_table,
    assert_rows,
    frame,
    run_sql,
    make_result_fixture,
    write_tables,
    make_zip_bytes,
)

CLICK_HEADER = "code_module,code_presentation,id_student,id_site,date,sum_click\n"


class CsvFile(NamedTuple):
    archive: dict
    member: str
    table: str
    header: list[str]
    good: list[dict]
    n_bad: int


def read_archives_without_spark(source: str) -> tuple[list[CsvFile], list[int]]:
    """Return the parsed CSV files in the ``csv_archives`` table and the IDs of unreadable archives."""
    files, unreadable_ids = [], []
    for archive in pq.read_table(f"{source}/csv_archives.parquet").to_pylist():
        if not zipfile.is_zipfile(content := io.BytesIO(archive["content"] or b"")):
            unreadable_ids.append(archive["archive_id"])
            continue
        zip_file = zipfile.ZipFile(content)
        for member in [name for name in zip_file.namelist() if name.endswith(".csv")]:
            reader = csv.DictReader(
                io.StringIO(
                    zip_file.read(member).decode("utf-8-sig").lstrip("\r\n"), newline=""
                )
            )
            rows = list(reader)
            valid_rows = [
                {
                    name: (
                        None
                        if text in ("", "NA", "N/A", "NaN", "NULL", "null")
                        else text
                    )
                    for name, text in row.items()
                }
                for row in rows
                if None not in row
            ]
            table = member.split("/")[-1][:-4]
            files.append(
                CsvFile(
                    archive,
                    member,
                    table,
                    reader.fieldnames,
                    valid_rows,
                    len(rows) - len(valid_rows),
                )
            )
    return files, unreadable_ids


def deduplicate_by_archive_content(files: list[CsvFile]) -> list[CsvFile]:
    first_seen = {}
    return [
        file
        for file in files
        if first_seen.setdefault(file.archive["content"], file.archive) is file.archive
    ]


def is_integer(text: str, bits: int) -> bool:
    return bool(re.fullmatch(r" *[+-]?[0-9]+ *", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


def parse_float(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except (TypeError, ValueError):
        return None


def to_typed_rows(file: CsvFile, table: str, required: list[str]) -> list[tuple]:
    bits = {
        name: 32 if dtype == "int" else 64
        for name, dtype in TABLE_SCHEMAS[table].items()
        if dtype != "string"
    }
    return [
        tuple(
            int(row[name]) if name in bits and row[name] else row[name]
            for name in TABLE_SCHEMAS[table]
        )
        for row in file.good
        if all(row[name] for name in required)
        and all(is_integer(row[name] or "0", bits[name]) for name in bits)
    ]


def count_records(file: CsvFile) -> tuple[int, int, int]:
    return len(file.good), sum(None in row.values() for row in file.good), file.n_bad


def read_stored_rows(source: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source}/{table}.parquet").to_pylist()
    ]


def archive(archive_id: int, content: bytes | None, day: int = 1) -> tuple:
    return archive_id, "delivery.zip", datetime(2024, 7, day, tzinfo=UTC), content


@make_result_fixture(deliveries.zip_csv_ingest, "medium", "empty")
def test_ingest_reports_every_csv_file_and_unreadable_archive(
    job, source, result, sources
):
    files, unreadable_ids = read_archives_without_spark(sources[source])
    expected = [
        (
            file.archive["archive_id"],
            file.member,
            True,
            *file[2:4],
            *count_records(file),
        )
        for file in files
    ]
    assert_rows(
        result,
        expected
        + [(archive_id, "", False, *[None] * 5) for archive_id in unreadable_ids],
    )


@make_result_fixture(stream_archive_ingest, "medium", "empty")
def test_stream_ingest_deduplicates_archives_by_content(job, source, result, sources):
    totals = {}
    for file in deduplicate_by_archive_content(
        read_archives_without_spark(sources[source])[0]
    ):
        totals[file.table] = [
            a + b
            for a, b in zip(totals.get(file.table, [0] * 4), (1, *count_records(file)))
        ]
    assert_rows(result, [(table, *counts) for table, counts in totals.items()])


@make_result_fixture(deliveries.archive_click_load, "medium", "empty")
def test_click_records_are_cast_to_schema(job, source, result, sources):
    files = [
        file
        for file in read_archives_without_spark(sources[source])[0]
        if file.table == "studentVle"
    ]
    typed_rows = [
        (
            file.archive["archive_id"],
            to_typed_rows(file, "student_vle", PRESENTATION_KEY),
        )
        for file in files
    ]
    assert_rows(
        result, [(archive_id, *row) for archive_id, rows in typed_rows for row in rows]
    )


@make_result_fixture(deliveries.csv_catalog_scan, "medium", "empty")
def test_types_are_inferred_from_all_values(job, source, result, sources):
    expected = []
    for file in read_archives_without_spark(sources[source])[0]:
        for position, name in enumerate(file.header, start=1):
            values = [row[name] for row in file.good if row[name] is not None]
            dtype = (
                "double"
                if all(parse_float(value) is not None for value in values)
                else "string"
            )
            dtype = (
                "bigint"
                if values and all(is_integer(value, 64) for value in values)
                else dtype
            )
            provenance = file.archive["archive_id"], file.member, position, file.table
            expected.append(
                (*provenance, name, dtype, len(values), len(file.good) - len(values))
            )
    assert_rows(result, expected)


@make_result_fixture(deliveries.coerce_numeric, "medium", "empty")
def test_submission_fields_are_coerced_to_numeric(job, source, result, sources):
    expected = []
    for file in read_archives_without_spark(sources[source])[0]:
        for row in file.good if file.table == "studentAssessment" else []:
            raw_values = [row["date_submitted"], row["is_banked"], row["score"]]
            numbers = [parse_float(text) for text in raw_values]
            n_failed = numbers.count(None) - raw_values.count(None)
            expected.append(
                (
                    file.archive["archive_id"],
                    row["id_assessment"],
                    row["id_student"],
                    *numbers,
                    n_failed,
                )
            )
    assert_rows(result, expected)


@make_result_fixture(deliveries.enrolment_upsert, "medium", "empty")
def test_upsert_matches_applying_exports_in_order(job, source, result, sources):
    rows_by_key = {
        row[:3]: (*row, None)
        for row in read_stored_rows(sources[source], "student_info")
    }
    files = [
        file
        for file in read_archives_without_spark(sources[source])[0]
        if file.table == "studentInfo"
    ]
    for file in sorted(
        files,
        key=lambda file: (file.archive["exported_at"], file.archive["archive_id"]),
    ):
        rows_by_key |= {
            row[:3]: (*row, file.archive["archive_id"])
            for row in to_typed_rows(file, "student_info", ENROLMENT_KEY)
        }
    assert_rows(result, rows_by_key.values())


@make_result_fixture(deliveries.engagement_merge, "medium", "empty")
def test_incremental_merge_matches_full_recompute(
    job, source, result, sources, tmp_path
):
    files = [
        file
        for file in deduplicate_by_archive_content(
            read_archives_without_spark(sources[source])[0]
        )
        if file.table == "studentVle"
    ]
    late_clicks = [
        row
        for file in files
        for row in to_typed_rows(file, "student_vle", PRESENTATION_KEY)
    ]
    sites = read_stored_rows(sources[source], "vle")
    stored_clicks = read_stored_rows(sources[source], "student_vle")
    full_totals = run_sql(
        ENGAGEMENT_TOTALS,
        write_tables(
            tmp_path / "all", vle=sites, student_vle=stored_clicks + late_clicks
        ),
    )
    late_totals = run_sql(
        ENGAGEMENT_TOTALS,
        write_tables(tmp_path / "late", vle=sites, student_vle=late_clicks),
    )

    assert_rows(
        result.drop(["n_late_records"]), full_totals.drop(["overall_total_clicks"])
    )
    n_late = frame(result, ENROLMENT_KEY).n_late_records
    assert (
        n_late[n_late > 0].to_dict()
        == frame(late_totals, ENROLMENT_KEY).n_records.to_dict()
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_quarantines_corrupt_data_and_loads_valid_records_by_column_name(
    spark, tmp_path
):
    valid_member = ("notes.csv", "id,text\n9,lost\n")
    rows = [
        archive(
            1,
            make_zip_bytes(
                [
                    valid_member,
                    (
                        "notes.csv",
                        '\ufeff\r\nid,text\r\n1,"a\r\nb"\r\n\r\n2\r\n3,"NA"\r\n4,x,extra',
                    ),
                ]
            ),
        ),
        archive(
            2,
            make_zip_bytes(
                {
                    "x/notes.csv": "text,ID,id,,id\n NA,5,6,7,8\n",
                    "../...csv": "a\n",
                    "blank.csv": "",
                }
            ),
        ),
        archive(3, make_zip_bytes([valid_member, ("latin.csv", b"a\n\xe9\n")])),
        archive(4, make_zip_bytes([valid_member, ("quote.csv", 'a\n"open\n')])),
        archive(5, make_zip_bytes([valid_member])[:-10]),
        archive(6, None),
        archive(7, make_zip_bytes({"about.txt": b"\xff"})),
    ]
    source = write_tables(tmp_path / "in", csv_archives=rows)
    output = str(tmp_path / "out")
    expected = [
        (1, "notes.csv", True, "notes", ["id", "text"], 3, 2, 1),
        (2, "x/notes.csv", True, "notes", ["text", "ID", "id", "", "id"], 1, 0, 0),
        (2, "../...csv", True, "..", ["a"], 0, 0, 0),
        (2, "blank.csv", True, "blank", [], 0, 0, 0),
        *[(archive_id, "", False, *[None] * 5) for archive_id in (3, 4, 5, 6)],
    ]
    for _ in range(2):
        assert_rows(deliveries.zip_csv_ingest(spark, source, output), expected)

    store = Outputs(spark, output).store("deliveries")
    notes_df = read_delivered_table(store, "notes")
    assert_rows(
        notes_df.select("id", "text"),
        [("1", "a\r\nb"), ("2", None), ("3", None), ("6", " NA")],
    )
    assert {"5", "6", "7", "8"} <= set(notes_df.filter("_archive_id = 2").first())
    assert_rows(
        store.read("bad_records").select("archive_id", "record", "fields"),
        [(1, 4, ["4", "x", "extra"])],
    )
    assert_rows(
        store.read("unreadable_archives").drop("reason", "path"),
        [(row[0], row[3]) for row in rows[2:6]],
    )


def test_many_tables_and_wide_table_are_stored_by_table_name(spark, tmp_path):
    header, values = ([f"{prefix}{i}" for i in range(1_500)] for prefix in "cv")
    members = {f"t{i}.csv": f"x{i}\n{i}\n" for i in range(100)}
    members["wide.csv"] = f"{','.join(header)}\n{','.join(values)}\n"
    source = write_tables(
        tmp_path / "in", csv_archives=[archive(1, make_zip_bytes(members))]
    )
    deliveries.zip_csv_ingest(spark, source, str(tmp_path / "out"))

    store = Outputs(spark, str(tmp_path / "out")).store("deliveries")
    assert_rows(
        store.read("records").select("table_name"),
        [(name.removesuffix(".csv"),) for name in members],
    )
    for i in (0, 64, 99):
        df = read_delivered_table(store, f"t{i}")
        assert len(df.inputFiles()) == 1
        assert_rows(df.select(f"x{i}"), [(str(i),)])
    assert list(read_delivered_table(store, "wide").first().asDict().items())[
        4:
    ] == list(zip(header, values))


def test_rejects_misplaced_quotes_and_preserves_bare_carriage_returns(spark, tmp_path):
    lines = ['a"b,c', '"a"b,c', 'a""b,c', ' "a",c', "a\rb,c"]
    rows = [
        archive(i, make_zip_bytes({"t.csv": f"x,y\n{line}\n"}))
        for i, line in enumerate(lines)
    ]
    files_df = deliveries.zip_csv_ingest(
        spark, write_tables(tmp_path / "in", csv_archives=rows), str(tmp_path / "out")
    )
    assert_rows(
        files_df.select("archive_id", "n_rows"),
        [(0, None), (1, None), (2, None), (3, None), (4, 1)],
    )
    loaded_df = read_delivered_table(
        Outputs(spark, str(tmp_path / "out")).store("deliveries"), "t"
    )
    assert_rows(loaded_df.select("x", "y"), [("a\rb", "c")])


def test_zip_files_are_streamed_regardless_of_binary_file_size_limit(spark, tmp_path):
    (tmp_path / "100% whole #1.zip").write_bytes(make_zip_bytes({"t.csv": "x\n1\n"}))
    (tmp_path / "cut.zip").write_bytes(b"PK")
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        files_df = deliveries.zip_csv_ingest(spark, str(tmp_path))
    assert_rows(files_df.select("readable", "n_rows"), [(True, 1), (False, None)])


def test_large_member_is_chunked_and_fully_rejected_if_tail_is_corrupt(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "BYTES_IN_MEMORY", 10_000)
    monkeypatch.setattr(archives, "PIECE_BYTES", 3_000)
    text = "n\n" + "".join(f"{i}\n" for i in range(1, 20_001))
    rows = [
        archive(1, make_zip_bytes({"a.csv": text})),
        archive(2, make_zip_bytes({"a.csv": text + '"'})),
    ]
    rows.append(archive(3, make_zip_bytes({"a.csv": "n\n" + "x" * 500_000})))
    chunks_df = archives.unpack(
        spark.createDataFrame(make_arrow_table("csv_archives", rows))
    )
    parsed_df = records.parse_records(chunks_df, ["n"]).select(
        "archive_id", "record", "n"
    )
    assert_rows(
        parsed_df, [*[(1, i, str(i)) for i in range(1, 20_001)], (3, 1, "x" * 500_000)]
    )


def test_rejected_clicks_include_raw_values_and_rejection_reason(spark, tmp_path):
    text = "sum_click,code_presentation,code_module,extra\n 7 ,p, m,x\n1e2,p,m,x\n3000000000,p,m,x\n1,NULL,m,x\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "centre.zip").write_bytes(
        make_zip_bytes({"studentVle.csv": text})
    )
    accepted_df = deliveries.archive_click_load(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows(accepted_df.drop("archive_id"), [(" m", "p", None, None, None, 7)])
    rejected_df = (
        Outputs(spark, str(tmp_path / "out"))
        .store("delivered_clicks")
        .read("rejected_records")
    )
    assert_rows(
        rejected_df.select("record", "sum_click", "reason"),
        [
            (2, "1e2", "sum_click is not a valid int"),
            (3, "3000000000", "sum_click is not a valid int"),
            (4, "1", "code_presentation is missing"),
        ],
    )


def test_late_arriving_stale_export_does_not_overwrite_newer_records(spark, tmp_path):
    def make_export(*changes):
        lines = "".join(
            f"AAA,2013J,{id_student},{region}\n" for id_student, region in changes
        )
        return make_zip_bytes(
            {
                "studentInfo.csv": "code_module,code_presentation,id_student,region\n"
                + lines
            }
        )

    first_batch = [
        archive(
            5,
            make_export((1, "draft"), (1, "final"), (2, "lower id"), ("x", "rejected")),
            day=9,
        )
    ]
    second_batch = [
        archive(7, make_export((1, "stale"), (8, "new")), day=2),
        archive(6, make_export((2, "higher id")), day=9),
    ]
    for name, rows in {
        "first": first_batch,
        "later": first_batch + second_batch,
    }.items():
        source = write_tables(
            tmp_path / name,
            csv_archives=rows,
            student_info=make_five_student_dataset()["student_info"][:3] * 2,
        )
        upserted_df = deliveries.enrolment_upsert(spark, source, str(tmp_path / "out"))
    assert_rows(
        upserted_df.select("id_student", "region", "gender", "archive_id"),
        [
            (1, "final", None, 5),
            (2, "higher id", None, 6),
            (3, "North", "F", None),
            (8, "new", None, 7),
        ],
    )


def test_interrupted_merge_resumes_without_click_log_and_deduplicates_archives(
    spark, tmp_path, monkeypatch
):
    content = make_zip_bytes(
        {
            "studentVle.csv": CLICK_HEADER
            + "AAA,2013J,2,3,-2,4\nAAA,2013J,2,3,7,\nAAA,2013J,9,1,1,1\n"
        }
    )
    tables = {
        **make_five_student_dataset(),
        "csv_archives": [archive(1, content), archive(2, content)],
    }
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading.Delivery, "finish", lambda _: 1 / 0)
        deliveries.engagement_merge(
            spark, write_tables(tmp_path / "first", **tables), output
        )

    for name, archive_ids in {"resumed": [1, 2], "sent again": [3]}.items():
        tables |= {
            "student_vle": [],
            "csv_archives": [
                archive(archive_id, content) for archive_id in archive_ids
            ],
        }
        merged_df = deliveries.engagement_merge(
            spark, write_tables(tmp_path / name, **tables), output
        )
        totals = [
            (1, 4, 0, 2, 5.0),
            (2, 4, 2, 2, 2.0),
            (3, 1, 0, 1, 5.0),
            (4, 1, 0, 1, 3.0),
            (9, 1, 1, 1, 1.0),
        ]
        assert_rows(merged_df, [(*COURSE, *row) for row in totals])
