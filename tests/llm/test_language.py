import math
import random
import unicodedata
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from cohortwise.llm import jobs
from cohortwise.llm.language import (
    MAX_TABLE_BYTES,
    StoredLanguageModel,
    fit_language_model,
)
from cohortwise.runtime import create_local_df
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, data_folder, frame

SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(random.Random(seed), 40, lang), lang)
    for lang in SYLLABLES
    for seed in range(5)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [("unlabelled words", None), (None, "aa"), ("123", "digits only")]
    return fit_language_model(
        corpora.with_clashing_columns(
            create_local_df(spark, TRAINING_ROWS + edge_case_rows, SCHEMA)
        )
    )


def features(word: str, size: int) -> list[str]:
    word = unicodedata.normalize("NFD", word)
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def test_predictions_match_reference_backoff_model(model):
    ngram_sizes, counts = [0, 5, 4, 3, 2, 1], {}
    for size in ngram_sizes:
        for text, lang in TRAINING_ROWS:
            counts.setdefault((size, lang), Counter()).update(
                f for word in text.split() for f in features(word, size)
            )

    def score_word(word: str, lang: str) -> float:
        for size in ngram_sizes:
            if known_features := [
                f
                for f in features(word, size)
                if any(counts[size, candidate][f] for candidate in SYLLABLES)
            ]:
                lang_counts = counts[size, lang]
                return sum(
                    math.log(lang_counts[f] / lang_counts.total() or 1e-7)
                    for f in known_features
                ) / len(known_features)

    rng = random.Random(9)
    mixed_words = [
        generate_text(rng, 1, rng.choice(list(SYLLABLES))) + rng.choice(["", "q"])
        for _ in range(300)
    ]
    texts = [" ".join(rng.sample(mixed_words, 3)) for _ in range(99)]
    for text, lang, score in zip(texts, *model.predict(pa.array(texts))):
        totals = {
            candidate: sum(score_word(word, candidate) for word in text.split())
            for candidate in SYLLABLES
        }
        assert totals[lang] == pytest.approx(max(totals.values()))
        assert 1 / score == pytest.approx(
            sum(math.exp((t - totals[lang]) / 3**0.5) for t in totals.values()),
            rel=1e-4,
        )


def test_edge_case_and_duplicate_rows_get_a_language_only_if_they_contain_a_letter(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "́ 12́", "™ ½ Ⅷ ①", "ª", "ͺ"] * 2
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = corpora.collect_without_colliding_columns(
        model.identify(docs_df)
    ).to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(1)
    text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 400_000, 'bb')}"
    assert model.identify(make_documents_df(spark, {1: text})).first().lang_pred == "bb"


def test_join_fallback_matches_broadcast_model(spark, model):
    stored_model = fit_language_model(
        create_local_df(spark, TRAINING_ROWS, SCHEMA), max_broadcast_bytes=0
    )
    assert isinstance(stored_model, StoredLanguageModel)
    rng = random.Random(4)
    mixed_words = [
        generate_text(rng, 1, rng.choice(list(SYLLABLES)))
        + rng.choice(["", "q", "qaq"])
        for _ in range(300)
    ]
    texts = [
        " ".join(rng.choices(mixed_words, k=rng.choice([1, 2, 5, 900])))
        for _ in range(99)
    ] + [*EDGE_CASE_TEXTS, "qaq"] * 2
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, enumerate(texts))
    ).selectExpr("*", "1 AS owner", "2 AS score")
    actual = corpora.collect_without_colliding_columns(
        stored_model.identify(docs_df)
    ).sort_by("doc_id")
    languages, scores = model.predict(pa.array(texts))
    assert actual["lang_pred"].to_pylist() == languages.tolist()
    assert actual["score"].to_pylist() == pytest.approx(scores.tolist(), abs=1e-4)
    assert stored_model.identify(make_documents_df(spark, {})).count() == 0


@pytest.mark.parametrize("limit", [MAX_TABLE_BYTES, 0], ids=["broadcast", "joined"])
def test_language_ties_are_broken_alphabetically(spark, limit):
    tied_model = fit_language_model(
        create_local_df(spark, [("same", "zz"), ("same", "yy")], SCHEMA),
        max_broadcast_bytes=limit,
    )
    assert_rows(
        tied_model.identify(make_documents_df(spark, {1: "same"})),
        [(1, "same", "yy", 0.5)],
    )


def test_empty_tables(spark, model):
    assert model.identify(make_documents_df(spark, {})).count() == 0
    untrained_model = fit_language_model(create_local_df(spark, [], SCHEMA))
    assert_rows(
        untrained_model.identify(make_documents_df(spark, {1: "word"})),
        [(1, "word", "und", 0.0)],
    )


def test_job_is_accurate_on_held_out_documents(spark):
    source = data_folder("sf0.01")
    rows = frame(
        jobs.document_languages(spark, source).join(
            jobs.read_table(spark, source, "documents"), "doc_id"
        )
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() >= 0.97
