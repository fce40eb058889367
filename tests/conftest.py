from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cohortwise import runtime
from cohortwise.session import build_session
from tests import datasets, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the rows-per-task limit so that a few dozen rows exercise the large-input code paths."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 20)


@pytest.fixture
def many_rows(monkeypatch):
    """Force the large-input training path, and fail if a forest is fitted by caching rows per tree."""
    monkeypatch.setattr("cohortwise.models.forest.MANY_ROWS", 0)
    monkeypatch.setattr(
        "cohortwise.models.forest._Regressor.fit",
        lambda *_: pytest.fail("Rows were cached per tree"),
    )


@pytest.fixture
def binnings(many_rows, monkeypatch) -> list[DataFrame]:
    """Capture the binned DataFrames staged by the large-input forest training path."""
    binned_dfs = []

    def staged_spy(df):
        if "bins" in df.columns:
            binned_dfs.append(df)
        return runtime.staged(df)

    monkeypatch.setattr("cohortwise.models.histograms.staged", staged_spy)
    return binned_dfs


class Sources(dict):
    """Input paths by name. Sample data directories are resolved lazily."""

    def __missing__(self, name: str) -> str:
        return support.data_folder({"small": "sf0.001", "medium": "sf0.01"}[name])


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> Sources:
    folder = tmp_path_factory.mktemp("sources")
    return Sources(
        five=support.write_tables(
            folder / "five", **datasets.make_five_student_dataset()
        ),
        awkward=support.write_tables(
            folder / "awkward", **datasets.make_edge_case_dataset()
        ),
        gaps=support.write_tables(
            folder / "gaps", **datasets.make_empty_column_dataset()
        ),
        empty=support.write_tables(folder / "empty"),
    )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that use the ``result`` fixture last, so that no test changes a setting while their jobs run."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def started_jobs(request, spark, sources) -> Iterator[dict]:
    """Start the jobs for all selected tests concurrently, since a small job uses only one core."""

    def run_job(job, source):
        return job(spark, sources[source]).toArrow()

    tests = [test for test in request.session.items if "result" in test.fixturenames]
    unique_cases = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["source"]) for test in tests
    )
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_job, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, source) -> pa.Table:
    """Return the output of running the test's ``job`` on its ``source``."""
    return started_jobs[job, source].result()
