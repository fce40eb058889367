"""Deterministic splits, folds and samples that depend only on each row's key and a seed.

``randomSplit`` and ``sample`` depend on how rows are partitioned, so their results can change between
runs and on task retries. Hashing the key avoids this.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.ordering import add_rank

# Default study design: an 80/20 train/test split, five folds, and 1500 rows for model explanations.
SEED = 101
TEST_FRACTION = 0.2
N_FOLDS = 5
SAMPLE_SIZE = 1_500


def _uniform_hash(key: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *key), 11) / 2.0**53


def with_split(
    df: DataFrame,
    key: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, which is 'test' with probability ``test_fraction`` and 'train' otherwise."""
    return df.withColumn(
        "split",
        F.when(_uniform_hash(key, seed, "split") < test_fraction, "test").otherwise(
            "train"
        ),
    )


def with_random_folds(
    df: DataFrame, key: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, assigned independently for each row."""
    return df.withColumn(
        "fold", F.floor(_uniform_hash(key, seed, "fold") * n_folds).cast("int")
    )


def with_stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``fold`` round-robin in hash order within each label, so a label's fold sizes differ by at most 1."""
    ranked = add_rank(
        df.withColumn("_draw", _uniform_hash(key, seed, "fold")),
        [label],
        ["_draw", *key],
    )
    return ranked.withColumn("fold", F.expr(f"int((rank - 1) % {n_folds})")).drop(
        "_draw", "rank"
    )


def sample_by_fraction(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return df.filter(_uniform_hash(key, seed, "share") < fraction)


def uniform_sample(
    df: DataFrame, key: Sequence[str], size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer. Each task emits only its rows with the lowest hashes."""
    return df.orderBy(_uniform_hash(key, seed, "sample"), *key).limit(size)
