import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from cohortwise.llm import frames
from cohortwise.llm.sorting import running_sums, align_batches_to_groups
from cohortwise.llm.steps import CheckpointManager
from tests.support import assert_rows


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_sorted_batches(seed: int) -> tuple[list[int], list[pa.RecordBatch]]:
    rng = random.Random(seed)
    keys = [key for key in range(30) for _ in range(rng.choice([1, 1, 2, 5, 40]))]
    return keys, pa.table({"key": keys}).to_batches(rng.choice([1, 3, 7, 1_000]))


def test_checkpoints_use_shared_dir_and_are_deleted_on_exit_unless_retained(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with CheckpointManager(spark) as checkpoints:
        temp_dir = get_table_folder(checkpoints.write(spark.range(3)))
        retained_df = checkpoints.keep(spark.range(4))
        assert temp_dir.is_relative_to(urlparse(checkpoint_dir).path)
    assert not temp_dir.exists() and retained_df.count() == 4


def test_broadcasting_oversized_model_raises(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        frames.share(spark, bytes(200))


def test_running_sums_accumulate_across_range_partitions(spark, small_tasks):
    with CheckpointManager(spark) as checkpoints:
        sums_df = running_sums(
            checkpoints,
            spark.range(300).selectExpr("id", "id AS total"),
            ["id"],
            ["total"],
        )
        assert_rows(sums_df, [(n, n * (n + 1) // 2) for n in range(300)])


@pytest.mark.parametrize("seed", range(12))
def test_groups_are_not_split_across_batches(seed):
    keys, batches = make_sorted_batches(seed)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(keys_per_batch, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in keys_per_batch
    ) == len(set(keys))


def test_checkpoint_write_precreates_staging_dir_and_leaves_only_part_files(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    staging_dir_existed = []

    def spy_write(writer, path):
        staging_dir_existed.append(
            Path(urlparse(path).path, "_temporary", "0").is_dir()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with CheckpointManager(spark) as checkpoints:
        df = checkpoints.write(spark.range(3))
        assert staging_dir_existed == [True] and df.count() == 3
        assert all("part-" in file.name for file in get_table_folder(df).iterdir())
