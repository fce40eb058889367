"""Small synthetic corpora for tests."""

import os
import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.runtime import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "te", "ra", "so", "vi", "pe", "da"],
    "bb": ["sch", "ung", "ö", "ber", "keit", "ach", "ß", "zu", "te", "ra"],
    "cc": ["ра", "до", "ми", "ны", "сти", "ко", "ло", "ве", "жи", "ту"],
}

# Null, empty, whitespace only, single character, punctuation only, unusual Unicode, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!… 12",
    "ẹ́ İ ǅ ΣΟΦΟΣ 😀‍😀 漢字 a\u0000b",
    "z" * 70_000,
]

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "id",
    "digest",
    "key",
    "node",
    "size",
    "origin",
    "label",
    "seed",
    "payload",
    "target",
    "spans",
    "a.b `c`",
]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "aa") -> str:
    return " ".join(words(rng, count, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, insert or delete words."""
    tokens = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def collect_without_colliding_columns(
    df: DataFrame, keep: Iterable[str] = ()
) -> pa.Table:
    """Collect ``df`` to Arrow, assert that the added colliding columns are unchanged, and drop them."""
    table = df.toArrow()
    added_columns = [name for name in COLLIDING_COLUMNS if name not in keep]
    assert all(set(table[name].to_pylist()) <= {"mine"} for name in added_columns)
    return table.drop_columns(added_columns)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
