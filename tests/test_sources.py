import csv
import io
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortwise.functions.parsing import parse_decimal, parse_integer, parse_or_fail
from cohortwise.functions.sql_text import literal
from cohortwise.plans import master
from cohortwise.plans.master_sql import ENROLMENT_MASTER
from cohortwise.runtime import session_settings
from cohortwise.schemas import FILE_STEMS, TABLE_SCHEMAS
from cohortwise.sources import archives
from cohortwise.sources.catalog import Catalog, InputError
from cohortwise.sources.csv_folder import load_csv_folder
from cohortwise.sources.outputs import Outputs
from tests.datasets import make_five_student_dataset
from tests.support import (
    make_arrow_table,
    assert_rows,
    get_current_version_path,
    read_output,
    run_sql,
    write_tables,
    make_zip_bytes,
)

# Synthetic strings that CSV writers often corrupt, including every pair of these fragments.
FRAGMENTS = [
    "a",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "#",
    "NA",
    "\0",
    "\ufeff",
    "霧😀",
    "'",
]
EDGE_CASE_TEXTS = [
    *FRAGMENTS,
    *map("".join, itertools.product(FRAGMENTS, repeat=2)),
    'a""b',
    "x" * 100_000,
]


def make_export_files() -> dict[str, str]:
    """Render the five-student dataset as a third-party CSV export with quoted fields, reversed columns and a BOM."""
    files = {}
    for name, stem in FILE_STEMS.items():
        buffer = io.StringIO()
        rows = [
            ["NA" if value is None else value for value in row]
            for row in make_five_student_dataset().get(name, [])
        ]
        csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
            row[::-1] for row in [list(TABLE_SCHEMAS[name]), *rows]
        )
        files[f"{stem}.csv"] = "\ufeff" + buffer.getvalue()
    return files


def write_export(folder, files: dict[str, str], form: str) -> str:
    folder.mkdir()
    if form == "plain":
        for name, text in files.items():
            (folder / name).write_bytes(text.encode())
    else:
        (folder / "export.zip").write_bytes(
            make_zip_bytes({f"data/{name}": text for name, text in files.items()})
        )
    return str(folder / "export.zip" if form == "zip file" else folder)


def test_csv_output_round_trips_with_spark_and_python_readers(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(
        [*rows, ("", None, None)], "first string, id int, last string"
    )
    assert_rows(
        Outputs(spark, str(tmp_path)).write_csv("texts", df),
        [*rows, (None, None, None)],
    )

    actual = []
    for part in get_current_version_path(tmp_path / "texts").glob("part-*"):
        with part.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == df.columns
        actual += records
    assert_rows(
        actual,
        [*[(first, str(index), last) for first, index, last in rows], ("", "", "")],
    )


def test_overwrite_replaces_output_without_deleting_files(spark, sources, tmp_path):
    (tmp_path / "student_info.csv").mkdir()
    (tmp_path / "student_info.csv" / "notes.txt").write_text("mine")
    for source in ("small", "five"):
        master.csv_table_sink(spark, sources[source], str(tmp_path))
    assert_rows(
        Catalog(spark, str(tmp_path)).table("student_info"),
        make_five_student_dataset()["student_info"],
    )
    assert (tmp_path / "student_info.csv" / "notes.txt").read_text() == "mine"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        outputs.path("numbers")
    outputs.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken"):
        outputs.write_table(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) AS id"),
        )
    assert (
        spark.read.parquet(outputs.path("numbers")).count()
        == len(pq.read_table(get_current_version_path(tmp_path / "numbers")))
        == 2
    )
    outputs.write_table("numbers", spark.range(3))
    assert (
        spark.read.parquet(outputs.path("numbers")).count()
        == len(pq.read_table(get_current_version_path(tmp_path / "numbers")))
        == 3
    )


@pytest.mark.parametrize("form", ["plain", "zip folder", "zip file"])
def test_csv_and_parquet_inputs_produce_same_master_table(
    spark, sources, tmp_path, form
):
    actual = master.etl_job(
        spark,
        write_export(tmp_path / "in", make_export_files(), form),
        str(tmp_path / "out"),
    )
    assert_rows(actual, run_sql(ENROLMENT_MASTER, sources["five"]))
    assert read_output(tmp_path / "out" / "master").shape == (4, 56)
    profile = read_output(tmp_path / "out" / "raw_profile").set_index("table_name")
    assert profile.loc[
        "student_info", ["n_rows", "n_columns", "n_missing_rows"]
    ].tolist() == [5, 12, 1]


@pytest.mark.parametrize("form", ["plain", "zip file"])
def test_invalid_export_raises_descriptive_errors(spark, tmp_path, form):
    files = make_export_files()
    del files["vle.csv"]
    files["studentInfo.csv"] = files["studentInfo.csv"].replace("imd_band", "band")
    files["studentVle.csv"] = files["studentVle.csv"].replace('"50"', '"many"')
    catalog = Catalog(spark, write_export(tmp_path / "in", files, form))
    with pytest.raises(InputError, match="Table vle was not found"):
        catalog.table("vle")
    with pytest.raises(InputError, match="student_info .* lacks the columns imd_band"):
        catalog.table("student_info")
    with pytest.raises(
        Exception, match="student_vle.sum_click must be int but holds: many"
    ):
        catalog.table("student_vle").collect()


def test_truncated_archive_fails_full_load(spark, tmp_path):
    (tmp_path / "export.zip").write_bytes(make_zip_bytes(make_export_files())[:-30])
    with pytest.raises(InputError, match="cannot be read"):
        Catalog(spark, str(tmp_path)).table("vle")


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    source = write_tables(tmp_path / "in", **make_five_student_dataset())
    pq.write_table(
        make_arrow_table("courses", []).drop(["code_module"]),
        tmp_path / "in" / "courses.parquet",
    )
    with pytest.raises(InputError, match="courses .* lacks the columns code_module"):
        master.etl_job(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_numeric_parsing_is_strict(spark):
    cases = [
        (" 7 ", 7, 7.0),
        ("+007", 7, 7.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
    ]
    cases += [
        ("1e2", None, 100.0),
        (".5", None, 0.5),
        ("5.", None, 5.0),
        ("-1.5E-1", None, -0.15),
    ]
    invalid = [
        "7,5",
        "80%",
        "1d",
        "0x1p3",
        "Infinity",
        "nan",
        "1e999",
        "\t7",
        "7\n",
        "٧",
        ".",
        "-",
        "1 2",
        " ",
    ]
    cases += [(text, None, None) for text in invalid]
    df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows(
        df.select(
            "text", parse_integer(F.col("text"), "int"), parse_decimal(F.col("text"))
        ),
        cases,
    )


def test_parse_or_fail_accepts_common_number_formats_and_null_markers(spark):
    cases = [
        ("3.0", 3, 3.0),
        (" -7 ", -7, -7.0),
        *[(marker, None, None) for marker in ("nan", "None", "?", " ", None)],
    ]
    df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_rows(
        df.select(
            "text",
            *[parse_or_fail(df.text, dtype, "text") for dtype in ("int", "double")],
        ),
        cases,
    )


def test_sql_literals_round_trip_exactly(spark):
    values = [
        *FRAGMENTS,
        "${env:HOME}",
        "",
        0.1 + 0.2,
        -1e-300,
        5e-324,
        float("inf"),
        float("-inf"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_large_zip_member_is_parsed_across_multiple_partitions(spark, tmp_path):
    text = "a,b\n" + "".join(f'{n},"x\n{n}"\n' for n in range(99_999))
    (tmp_path / "export.zip").write_bytes(make_zip_bytes({"log.csv": text}))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        df = archives.split_into_columns(
            archives.extract_archives(
                archives.read_zip_files(spark.read, str(tmp_path))
            ),
            ["b"],
        )
        actual = df.withColumn("task", F.spark_partition_id()).toArrow()
    assert len(set(actual["task"].to_pylist())) > 3
    assert_rows(actual.select(["b"]), [(f"x\n{n}",) for n in range(99_999)])


def test_csv_folder_infers_schema_across_all_part_files(spark, tmp_path):
    (tmp_path / "in" / "room list.csv").mkdir(parents=True)
    files = {
        "room list.csv/1.csv": "id,size.m2,note,gap\n1, 7 ,1,NA\n",
        "room list.csv/2.csv": 'id,size.m2,note,gap\n-9223372036854775808,9223372036854775808," 😀\r\n",\n',
        "empty.csv": "only\n",
        "notes.txt": "ignored",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    tables = load_csv_folder(spark, str(tmp_path / "in"))
    assert_rows(
        tables["room list"], [(1, 7.0, "1", None), (-(2**63), 2.0**63, " 😀\r\n", None)]
    )

    expected = [
        ("empty", 1, "only", "double", 0, 0, 0, None, None, None),
        ("room list", 1, "id", "bigint", 2, 2, 0, -(2.0**63), 1.0, None),
        ("room list", 2, "size.m2", "double", 2, 2, 0, 7.0, 2.0**63, None),
        ("room list", 3, "note", "string", 2, 2, 0, None, None, 4),
        ("room list", 4, "gap", "double", 2, 2, 2, None, None, None),
    ]
    assert_rows(
        master.csv_folder_profile(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        expected,
    )
    assert len(read_output(tmp_path / "out" / "column_profile")) == len(expected)
