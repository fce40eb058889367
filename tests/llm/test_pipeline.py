"""Tests for the corpus pipeline. The toxic words and the card number are synthetic."""

import random

import pytest

import corpus_pipeline
from cohortwise.llm import jobs
from cohortwise.runtime import materialise, create_local_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows

CARD_NUMBER = "4111111111111111"
RESULT_NAMES = [
    "score",
    "contaminated",
    "overlaps",
    "pseudonyms",
    "n_links",
    "document",
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    rng = random.Random(8)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(100)}
    texts |= {
        doc_id: f"{generate_text(rng, 80)} grumblefix {generate_text(rng, 9)} snarkwort"
        for doc_id in [*range(100, 130), 200]
    }
    texts |= {
        201: texts[1],
        202: apply_random_edits(rng, texts[2], 1),
        203: f"{generate_text(rng, 9_000)} {benchmark_text}",
        204: f"pay {CARD_NUMBER} now",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=300))
    tables = {
        "documents": make_documents_df(spark, [*texts.items(), (3, texts[3])]),
        "labels": create_local_df(
            spark,
            [(doc_id, int(doc_id >= 100)) for doc_id in range(130)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, source):
    docs_df = corpora.with_clashing_columns(jobs.read_table(spark, source, "documents"))
    docs_df = docs_df.selectExpr("*", *[f"'mine' AS {name}" for name in RESULT_NAMES])
    expected_ids = [row.doc_id for row in docs_df.collect()]
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {
        "toxicity": [*range(100, 130), 200],
        "near_duplicates": [3, 201, 202],
        "decontamination": [203],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, source))
        for doc_id in dropped_ids_by_stage.get(name, []):
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_rows(
            docs_df.select("doc_id", *RESULT_NAMES),
            [(doc_id, *["mine"] * len(RESULT_NAMES)) for doc_id in expected_ids],
        )


def test_pipeline_outputs_tokenized_clean_documents(spark, source):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, source).collect()}
    assert sorted(rows) == [*range(100), 204, *range(300, 300 + len(EDGE_CASE_TEXTS))]
    pseudonym = rows[204].text.split()[1]
    assert pseudonym != CARD_NUMBER and rows[204].decoded == " ".join(
        f"{token}</w>" for token in ["pay", *pseudonym, "now"]
    )
    assert (rows[300].text, rows[300].n_tokens, rows[300].decoded) == (None, 0, "")


def test_toxicity_model_trains_on_labelled_corpus_regardless_of_batch_ids(
    spark, source
):
    rng = random.Random(9)
    texts = {
        doc_id: f"{generate_text(rng, 50)} grumblefix snarkwort"
        for doc_id in (0, 1, 5_000)
    }
    texts |= {doc_id: generate_text(rng, 50) for doc_id in (100, 101, 5_001)}
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, make_documents_df(spark, texts), source
    )
    assert_rows(non_toxic_df.select("doc_id"), [(100,), (101,), (5_001,)])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, source, stage):
    assert stage(spark, make_documents_df(spark, {}), source).collect() == []
