from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from cohortwise import runtime
from cohortwise.plans.engagement import activity_pivot
from cohortwise.sources.files import ScratchFolder


def test_materialise_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    df = runtime.materialise(spark.range(3))
    assert all(
        Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
        for file in df.inputFiles()
    )
    assert runtime.materialise(df) is df


def test_staged_table_is_deleted_on_context_exit(spark):
    with runtime.staged(spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert folder.parent.exists() and not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_clone_session_inherits_config_without_modifying_parent(spark):
    clone = runtime.clone_session(spark, {"spark.sql.caseSensitive": "true"})
    assert clone.conf.get("spark.sql.files.openCostInBytes") == spark.conf.get(
        "spark.sql.files.openCostInBytes"
    )
    assert (
        clone.conf.get("spark.sql.caseSensitive"),
        spark.conf.get("spark.sql.caseSensitive"),
    ) == ("true", "false")


def test_session_settings_are_restored_on_context_exit(spark):
    with runtime.session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.sql.pivotMaxValues": 5}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_clone_session_ignores_static_config_set_after_startup(spark, sources):
    SparkSession.builder.config("spark.driver.memory", "3g").getOrCreate()
    clone = runtime.clone_session(spark, {"spark.sql.caseSensitive": "true"})
    assert (
        clone.conf.get("spark.sql.caseSensitive") == "true"
        and spark.conf.get("spark.sql.caseSensitive") == "false"
    )
    assert clone.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert activity_pivot(spark, sources["five"]).count() > 0


def test_cleanup_deletes_only_intermediates_created_in_scope_including_worker_threads(
    spark,
):
    def get_table_folder(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    existing_df = runtime.materialise(spark.range(1))
    with runtime.freeing_intermediates():
        actions = [
            lambda: runtime.materialise(spark.range(2)),
            lambda: runtime.materialise(existing_df),
        ]
        folders = [
            get_table_folder(df) for df in runtime.run_concurrently(spark, actions)
        ]
    assert [folder.exists() for folder in folders] == [False, True]
