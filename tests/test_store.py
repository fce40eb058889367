import pytest

from cohortwise.sources import store as stores
from cohortwise.sources.files import Location
from cohortwise.sources.store import TableStore
from tests.support import assert_rows, get_query_plan


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path))


def test_interrupted_transaction_is_not_visible(spark, root):
    store = TableStore(root)
    with store.change(batch=0) as txn:
        txn.append("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.change(batch=1) as txn:
        txn.append("numbers", spark.range(5, 9))
        txn.append("others", spark.range(1))
        raise InterruptedError

    for reader in (store, TableStore(root)):
        assert_rows(reader.read("numbers"), [(0,), (1,)])
        assert "others" not in reader and reader.last_batch == 0


def test_appended_columns_are_matched_by_name(spark, root):
    with TableStore(root).change() as txn:
        txn.append("notes", spark.sql("SELECT 'a' AS x, 'b' AS y"))
    with TableStore(root).change() as txn:
        txn.append("notes", spark.sql("SELECT 'c' AS z, 'd' AS x"))
    assert_rows(TableStore(root).read("notes"), [("a", "b", None), ("d", None, "c")])


def test_compaction_keeps_latest_row_per_key(spark, root, monkeypatch):
    monkeypatch.setattr(stores, "FOLDERS_PER_MERGE", 2)
    store = TableStore(root)
    for step, (key, value) in enumerate(
        [(1, 1), (2, 2), (1, 3), (3, 4), (2, "NULL"), (1, 6), (1, 7)], start=1
    ):
        with store.change() as txn:
            txn.upsert(
                "latest",
                spark.sql(f"SELECT {key} AS key, int({value}) AS value"),
                ["key"],
            )
            txn.append("log", spark.sql(f"SELECT {step} AS step"))
        assert len(store.paths("latest")) == step.bit_count()

    assert_rows(TableStore(root).read("latest"), [(1, 7), (2, None), (3, 4)])
    assert_rows(store.read("latest", matching=spark.sql("SELECT 1 AS key")), [(1, 7)])
    assert_rows(store.read("log"), [(step,) for step in range(1, 8)])


def test_concurrent_writer_is_rejected(spark, root):
    first_writer = TableStore(root)
    second_writer = TableStore(root)
    with first_writer.change() as txn:
        txn.append("numbers", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.change() as txn:
        txn.append("numbers", spark.range(3))
    assert TableStore(root).read("numbers").count() == 1


def test_read_prunes_partitions_and_does_not_sort_oldest_folder(spark, root):
    store = TableStore(root)
    for df in (
        spark.range(3_000).selectExpr("*", "'old' AS value"),
        spark.sql("SELECT 4L AS id, 'new' AS value"),
    ):
        with store.change() as txn:
            txn.upsert(
                "latest",
                df.selectExpr("string(id % 3) AS course", "*"),
                ["course", "id"],
                ["course"],
            )

    matched_df = store.read(
        "latest",
        matching=spark.sql("SELECT '1' AS course, explode(array(1L, 4L)) AS id"),
    )
    assert (
        len(matched_df.inputFiles()) == 2
        and len(store.read("latest").inputFiles()) == 4
    )
    assert_rows(matched_df, [("1", 1, "old"), ("1", 4, "new")])
    assert (
        store.read("latest", matching=spark.sql("SELECT 'none' AS course")).count() == 0
    )

    oldest_branch = get_query_plan(store.read("latest")).partition("FileScan")[0]
    assert (
        "LeftAnti" in oldest_branch
        and "Sort" not in oldest_branch
        and "Exchange" not in oldest_branch
    )
