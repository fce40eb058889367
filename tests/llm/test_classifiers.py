"""Tests for the quality and toxicity classifiers. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortwise.llm import jobs
from cohortwise.llm.additive_model import BoostingSettings, fit_additive_model
from cohortwise.llm.quality import fit_quality
from cohortwise.llm.recurrent import RecurrentNetwork
from cohortwise.llm.text_features import text_features
from cohortwise.llm.toxicity import (
    NetworkSettings,
    Windows,
    fit_toxicity,
    train_network,
)
from cohortwise.llm.training import draw_sample
from cohortwise.llm.words import TokenizedTexts
from cohortwise.runtime import create_local_df
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, data_folder, frame, pairwise_auc

TOXIC_WORDS = ["grumblefix", "snarkwort", "blightquib"]
LABEL_SCHEMA = "doc_id bigint, mark int"
FIT_FUNCTIONS = [fit_quality, fit_toxicity]


def insert_words(rng: random.Random, text: str, extra_words: list[str]) -> str:
    words = text.split()
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels where every fifth document is toxic and uppercase."""
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, rng.randint(20, 300)) for doc_id in range(200)}
    texts |= {
        doc_id: insert_words(rng, texts[doc_id], rng.choices(TOXIC_WORDS, k=3)).upper()
        for doc_id in range(0, 200, 5)
    }
    return make_documents_df(spark, texts), create_local_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def classifiers(labelled):
    return {
        fit: fit(*map(corpora.with_clashing_columns, labelled), "mark")
        for fit in FIT_FUNCTIONS
    }


def test_sample_is_bounded_and_ignores_partitioning_and_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in range(100)] * 2 + [(None, "no id")],
    )
    label_rows = [(doc_id, int(doc_id < 3)) for doc_id in range(90)] + [
        (2, 0),
        (None, 1),
        (95, None),
        (96, 7),
    ]
    labels_df = create_local_df(spark, label_rows, LABEL_SCHEMA)
    samples = [
        draw_sample(docs_df.repartition(n), labels_df, "mark", 10, "doc_id", "text")
        for n in (1, 5)
    ]
    assert samples[0].class_sizes == (87, 3)
    assert_rows(samples[0].rows.groupBy("label").count(), [(0, 10), (1, 3)])
    assert_rows(samples[0].rows, samples[1].rows)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_edge_case_and_duplicate_rows_and_treats_null_as_empty(
    spark, classifiers, fit
):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = corpora.collect_without_colliding_columns(
        classifiers[fit].score(docs_df.selectExpr("*", "'old' AS score"))
    ).to_pylist()
    scores = {row["text"]: row["score"] for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= row["score"] <= 1
        and row["score"] == pytest.approx(scores[row["text"]], abs=1e-6)
        for row in rows
    )
    assert classifiers[fit].score(make_documents_df(spark, {})).count() == 0


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    ("chosen", "low", "high"),
    [("false", 0, 0.2), ("mark = 0", 0, 0.01), ("mark = 1", 0.9, 1)],
)
def test_score_is_near_positive_rate_when_a_class_is_missing(
    spark, labelled, fit, chosen, low, high
):
    docs_df, labels_df = labelled
    assert (
        low
        < fit(docs_df, labels_df.filter(chosen), "mark")
        .score(make_documents_df(spark, {1: "word"}))
        .first()
        .score
        < high
    )


def test_text_features_match_hand_computed_values():
    features = {
        name: values[0]
        for name, values in text_features(pa.array(["AB cd!\nAB cd!\nefgh 12"])).items()
    }
    expected = {
        "capitals": 4 / 21,
        "digits": 2 / 21,
        "exclamations": 2 / 21,
        "mean_word_length": 16 / 6,
    }
    expected |= {
        "shouted_words": 2 / 6,
        "plain_words": 3 / 6,
        "repeated_1_grams": 2 / 6,
        "repeated_2_grams": 1 / 5,
    }
    expected |= {"top_2_gram": 2 / 5, "repeated_5_grams": 0, "repeated_lines": 1 / 3}
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    training_args = features[:3_000], labels[:3_000], np.ones(3_000), 0.0
    main_effects_model, pairwise_model = (
        fit_additive_model(*training_args, BoostingSettings(n_pairs=n)) for n in (0, 1)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (4,), (1, 3)]
    accuracies = [
        ((model.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in RecurrentNetwork.random(3, 2, rng).weights.items()
    }
    weights = {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}
    network = RecurrentNetwork(weights)
    inputs = rng.normal(size=(5, 3, 3))
    d_log_odds = rng.normal(size=3)
    mask = np.arange(5)[:, None] < [5, 1, 3]
    gradients, d_inputs = network.backward(network.forward(inputs, mask)[1], d_log_odds)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(network.forward(inputs, mask)[0] @ d_log_odds)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_windows_overlap_and_cover_every_word():
    windows = Windows.over(
        TokenizedTexts.split(pa.array(["w " * n for n in (0, 3, 8, 9, 21)])),
        width=8,
        stride=6,
    )
    assert windows.offsets.tolist() == [0, 0, 1, 2, 4, 8]
    assert windows.starts.tolist() == [0, 3, 11, 12, 20, 26, 32, 33]
    assert windows.lengths.tolist() == [3, *[8] * 7]


def test_detects_toxic_passage_at_any_position_and_with_unseen_spellings(classifiers):
    rng = random.Random(1)
    clean = generate_text(rng, 30_000)
    passage = insert_words(rng, generate_text(rng, 60), TOXIC_WORDS)
    spelling_variant = insert_words(
        rng, generate_text(rng, 60), [f"{word}ers" for word in TOXIC_WORDS * 2]
    )
    texts = [
        clean,
        f"{passage} {clean}",
        f"{clean} {passage} {clean}",
        f"{clean} {passage}",
        spelling_variant,
    ]
    assert (classifiers[fit_toxicity].predict(pa.array(texts)) >= 0.3).tolist() == [
        False,
        True,
        True,
        True,
        True,
    ]


def test_network_learns_word_order():
    rng, labels = random.Random(2), np.arange(600) % 2
    texts = pa.array(
        [
            insert_words(
                rng, generate_text(rng, 6), [["snark wort", "wort snark"][label]]
            )
            for label in labels
        ]
    )
    model = train_network(
        texts[:400],
        labels[:400],
        0.0,
        NetworkSettings(window=8, stride=4, steps_per_search=150),
    )
    assert pairwise_auc(labels[400:], model.predict(texts[400:])) > 0.95


@pytest.mark.parametrize(
    ("scoring_job", "label", "fold"),
    [(jobs.quality_scores, "quality", (5, 0)), (jobs.toxicity_scores, "toxic", (4, 2))],
)
def test_scoring_jobs_are_accurate_on_held_out_documents(
    spark, scoring_job, label, fold
):
    source = data_folder("sf0.1")
    rows = frame(
        scoring_job(spark, source).join(
            jobs.read_table(spark, source, "labels"), "doc_id", "left"
        )
    )
    assert len(rows) == jobs.read_table(spark, source, "documents").count()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.3)).all()
    held_out = rows[rows.held_out].dropna()
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.9
