from pyspark.sql import functions as F

from cohortwise.operators import copies
from cohortwise.operators.copies import (
    deduplicate_with_counts,
    expand_duplicates,
    join_with_counts,
)
from tests.support import assert_rows


def test_join_with_counts_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_PORTION", 4)
    left = spark.createDataFrame(
        [(1, "a")] * 7 + [(2, None)] * 4 + [(3, "c"), (4, ""), (None, "")],
        "k int, x string",
    )
    right = spark.createDataFrame(
        [(1, 0)] * 3 + [(2, 0), (2, 0), (3, 0), (3, None), (None, 0)], "k int, y int"
    )
    joined_df = join_with_counts(
        deduplicate_with_counts(left), deduplicate_with_counts(right), ["k"]
    )
    assert joined_df.count() == 4
    assert_rows(expand_duplicates(joined_df), left.join(right, "k"))


def test_expand_duplicates_spreads_skewed_row_across_partitions(spark):
    df = expand_duplicates(
        spark.createDataFrame(
            [("hot", 2_000_500), ("rare", 2)], "name string, n_copies bigint"
        )
    )
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_502 and max(partition_sizes) < 500_000
