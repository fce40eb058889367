import functools
import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortwise.llm import bpe, jobs
from cohortwise.runtime import create_local_df
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, tokenizer_file
from tests.support import assert_rows, data_folder

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Fragments with context-dependent tokenization: special tokens, contractions, character runs and combining marks.
FRAGMENTS = [
    "<|endoftext|>",
    "<|end",
    "'s",
    "'",
    "ll",
    " ",
    "\n",
    "a",
    "ab",
    "Σ",
    "İ",
    "e",
    "́",
    "̣",
    "7",
    "!",
]
FRAGMENTS += ["ᄀ", "ᅡ", "ᆨ", "😀", " ", "\u001c", "\u0085", "the", "."]
TEXTS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70, 333])),
    max_size=40,
).map(lambda parts: "".join(fragment * n_repeats for fragment, n_repeats in parts))


@functools.cache
def codec(name: str) -> bpe.Codec:
    return bpe.Codec.load(tokenizer_file(name))


def expected_tokenization(name: str, text: str | None) -> tuple[bytes, int, str]:
    ids = codec(name).tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        np.array(ids, "<u4").tobytes(),
        len(ids),
        codec(name).tokenizer.decode(ids, skip_special_tokens=False),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(text=TEXTS, leaf_size=st.integers(20, 300))
def test_chunked_encoding_matches_full_text_encoding(name, text, leaf_size):
    chunks = [
        text[start : start + leaf_size] for start in range(0, len(text) + 1, leaf_size)
    ]
    merged_text, ids = codec(name).concatenate(
        [(chunk, codec(name).encode_text(chunk)) for chunk in chunks]
    )
    assert (merged_text, ids.tobytes()) == (text, expected_tokenization(name, text)[0])


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_cached_word_encoding_matches_full_text_encoding(texts):
    encoded = codec(TOKENIZER_FILES[0]).encode_texts(pa.array(texts))
    [decoded] = codec(TOKENIZER_FILES[0]).decode_texts(encoded)
    assert list(zip(encoded.to_pylist(), decoded.to_pylist())) == [
        expected_tokenization(TOKENIZER_FILES[0], text)[::2] for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_reference_tokenizer_on_edge_cases(spark, name):
    long_text = corpora.generate_text(random.Random(1), 3_000, "bb")
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text,
                "it's<|endoftext|>" * 200,
                " " * 3_000,
            ]
        ),
        (None, long_text),
        (7, long_text),
    ]
    docs = corpora.with_clashing_columns(make_documents_df(spark, rows))
    result = corpora.collect_without_colliding_columns(
        bpe.round_trip(docs, tokenizer_file(name), leaf_size=1_000)
    )
    assert_rows(
        result,
        [(doc_id, text, *expected_tokenization(name, text)) for doc_id, text in rows],
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer_path = tokenizer_file(TOKENIZER_FILES[1])
    texts = dict(enumerate(EDGE_CASE_TEXTS))
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), tokenizer_path), tokenizer_path
    )
    assert_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in texts.items()],
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    ids = create_local_df(
        spark,
        [(None,), (np.array([0, 4_000_000], "<u4").tobytes(),)],
        "token_ids binary",
    )
    assert_rows(bpe.decode(ids, tokenizer_file()).select("decoded"), [("",), ("!",)])


def test_encode_ignores_truncation_and_padding_config(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    assert (
        bpe.encode(make_documents_df(spark, {1: "one two three four"}), tokenizer_path)
        .first()
        .n_tokens
        == 4
    )


def test_encode_handles_empty_input_and_overwrites_existing_output_column(spark):
    encoded = bpe.encode(
        make_documents_df(spark, {}).selectExpr("'old' AS n_tokens", "*"),
        tokenizer_file(),
    )
    assert (
        encoded.count() == 0
        and encoded.dtypes[0] == ("n_tokens", "bigint")
        and len(encoded.columns) == 4
    )


def test_round_trip_job_returns_digests_of_ids_and_decoded_text(spark):
    source, expected = data_folder("sf0.001"), []
    for row in pq.read_table(f"{source}/documents.parquet").to_pylist():
        ids, n_tokens, decoded = expected_tokenization(TOKENIZER_FILES[0], row["text"])
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        expected.append((row["doc_id"], n_tokens, *digests))
    assert_rows(jobs.token_round_trip(spark, source), expected)
