"""Helpers for building small inputs and comparing results."""

import contextlib
import io
import math
import os
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cohortwise.schemas import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Sequence]

BOUNDS = pa.list_(
    pa.struct({"feature": pa.string(), "above": pa.float64(), "at_most": pa.float64()})
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    TABLE_SCHEMAS["forest_leaves"]["bounds"]: BOUNDS,
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def get_schema_ddl(table_name: str) -> str:
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in TABLE_SCHEMAS[table_name].items()
    )


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to a folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip_bytes(
    members: Mapping[str, str | bytes] | Iterable[tuple[str, str | bytes]],
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items() if isinstance(members, Mapping) else members:
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(source).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring order. Floats are compared within ``tolerance``, other values exactly."""
    rows = sorted(_to_tuples(actual), key=_sort_key)
    expected = sorted(_to_tuples(expected), key=_sort_key)
    assert len(rows) == len(expected), f"{len(rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(rows, expected):
        if row != expected_row:
            matches = len(row) == len(expected_row) and all(
                _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
            )
            assert matches, f"{row} instead of {expected_row}"


def assert_near_quantile(
    estimate: float, values: Sequence[float], quantile: float, rank_error: float
) -> None:
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def frame(
    rows: DataFrame | pa.Table, index: Sequence[str] | None = None
) -> pd.DataFrame:
    pdf = (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pandas()
    return (
        pdf.set_index(list(index), verify_integrity=True).sort_index() if index else pdf
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def make_result_fixture(job: Callable, *sources: str):
    """Parametrize a test so the ``result`` fixture holds the job's output for each named source."""
    return pytest.mark.parametrize(
        ("job", "source"), [pytest.param(job, source, id=source) for source in sources]
    )


def get_current_version_path(result_dir: Path) -> Path:
    """Resolve a saved result's current version from its ``_CURRENT`` pointer, as an external reader would."""
    return result_dir / (result_dir / "_CURRENT").read_text()


def read_output(result_dir: Path) -> pd.DataFrame:
    """Read a saved CSV result without Spark."""
    return pd.concat(
        [
            pd.read_csv(part)
            for part in sorted(get_current_version_path(result_dir).glob("part-*.csv"))
        ],
        ignore_index=True,
    )


def _to_tuples(rows: Rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(map(tuple, rows))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1_000)
    return a == b
