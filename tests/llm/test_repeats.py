import hashlib
import random

import pyarrow.parquet as pq
import pytest

from cohortwise.llm import jobs, suffix_ranks
from cohortwise.llm.repeats import remove_repeats
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows, data_folder

COLUMNS = ["doc_id", "removed_spans", "n_bytes", "kept", "n_removed"]


def expected_rows(texts: dict, min_length: int) -> list[tuple]:
    rows = []
    for doc_id, (spans, retained_bytes) in brute_force.remove_repeated_spans(
        texts, min_length
    ).items():
        n_bytes = len((texts[doc_id] or "").encode())
        rows.append(
            (
                doc_id,
                [{"start": start, "stop": stop} for start, stop in spans],
                n_bytes,
                retained_bytes,
                n_bytes - len(retained_bytes),
            )
        )
    return rows


def test_matches_brute_force_on_duplicate_edited_periodic_and_edge_case_texts(spark):
    rng = random.Random(4)
    base_text = generate_text(rng, 400, "bb")
    passage = generate_text(rng, 200)
    long_text = generate_text(rng, 30_000, "cc")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 5,
        *(apply_random_edits(rng, base_text, 12) for _ in range(20)),
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [
        f"{generate_text(rng, 9)}<{n}{passage[:n]}>{n}"
        for n in (98, 99, 100, 101, 164, 199, 200, 201)
    ]
    texts += [
        "ab" * 50,
        "ab" * 51,
        "q" * 100,
        "w" * 101,
        "abc" * 300,
        "xyz" * 33 + "x",
        "xyz" * 34,
    ]
    texts += [
        " ".join(
            word for word in corpora.words(rng, 9) for _ in range(rng.randint(5, 60))
        )
        for _ in range(9)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    # A string that spans the boundary between two consecutive documents must not count as an occurrence.
    boundary_text = generate_text(rng, 99)[:128]
    texts |= {
        600: generate_text(rng, 30) + boundary_text[:64],
        601: boundary_text[64:] + generate_text(rng, 30),
        602: boundary_text,
    }
    assert_rows(
        remove_repeats(make_documents_df(spark, texts)).select(COLUMNS),
        expected_rows(texts, 100),
    )


@pytest.mark.parametrize(
    ("length", "first_depth", "group_positions"),
    [(13, 1, 1 << 19), (16, 3, 5), (12, 32, 200), (1, 1, 1 << 19)],
)
def test_matches_brute_force_on_two_letter_alphabet(
    spark, monkeypatch, length, first_depth, group_positions
):
    monkeypatch.setattr(suffix_ranks, "GROUP_POSITIONS", group_positions)
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(120))) for doc_id in range(60)
    }
    deduplicated_df = remove_repeats(
        make_documents_df(spark, texts), length, first_depth=first_depth
    )
    assert_rows(deduplicated_df.select(COLUMNS), expected_rows(texts, length))


def test_span_can_end_inside_multibyte_character(spark):
    deduplicated_df = remove_repeats(
        make_documents_df(spark, {1: "abcé", 2: "abcè"}), min_length=4
    )
    assert_rows(
        deduplicated_df.select("doc_id", "kept"), [(1, "abcé".encode()), (2, b"\xa8")]
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rng = random.Random(1)
    text_a = generate_text(rng, 50)
    text_b = generate_text(rng, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (None, text_a + "!"),
        (7, text_b + "a"),
        (7, text_b + "b"),
    ]
    deduplicated = corpora.collect_without_colliding_columns(
        remove_repeats(corpora.with_clashing_columns(make_documents_df(spark, rows)))
    )
    expected = [
        (5, 0),
        (5, 0),
        (6, len(text_a)),
        (None, len(text_a)),
        (7, 0),
        (7, len(text_b)),
    ]
    assert_rows(deduplicated.select(["doc_id", "n_removed"]), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, {})).count() == 0


def test_job_reports_removal_stats_for_every_document(spark):
    source = data_folder("sf0.01")
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    }
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, n_bytes, retained_bytes, n_removed in expected_rows(
            texts, 100
        )
    ]
    assert_rows(jobs.repeated_passages(spark, source), expected)


def test_long_periodic_texts_with_skewed_groups_keep_one_period(spark, monkeypatch):
    monkeypatch.setattr(suffix_ranks, "GROUP_POSITIONS", 10_000)
    deduplicated_df = remove_repeats(
        make_documents_df(spark, {1: "a" * 150_000, 2: "ab " * 50_000, 3: "b a" * 40})
    )
    assert_rows(
        deduplicated_df.select("doc_id", "kept"), [(1, b"a"), (2, b"ab "), (3, b"")]
    )
