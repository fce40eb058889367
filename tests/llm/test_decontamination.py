import itertools
import random

import pyarrow.parquet as pq
import pytest

from cohortwise.llm import jobs, key_filter
from cohortwise.llm.decontamination import OverlapRule, flag_contamination
from cohortwise.runtime import create_local_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, data_folder


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


def test_masks_tolerate_any_three_word_substitutions():
    rule = OverlapRule()
    shifted_masks = [
        int(mask, 2) << shift
        for mask in rule.masks
        for shift in range(rule.window - len(mask) + 1)
    ]
    for mismatches in itertools.combinations(
        range(rule.window), rule.window - rule.min_agreeing
    ):
        assert any(
            mask & sum(1 << position for position in mismatches) == 0
            for mask in shifted_masks
        )


@pytest.mark.parametrize(
    "filter_words", [key_filter.MAX_WORDS, 1], ids=["roomy filter", "full filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(key_filter, "MAX_WORDS", filter_words)
    rng = random.Random(3)
    items = dict(
        enumerate(
            [generate_text(rng, n) for n in (3, 6, 7, 12, 13, 15, 16, 40, 40, 300)]
            + ["la " * 500, "", None]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 20_000,
        f"{generate_text(rng, 50_000)} {items[7]}",
    ]
    for _ in range(300):
        passage = items[rng.randrange(10)].split()[rng.choice([0, 0, 1, 20]) :][:40]
        edit_rate = rng.choice([0, 0.1, 0.2, 0.4])
        passage = ["changed" if rng.random() < edit_rate else word for word in passage]
        passage_text = rng.choice([" ", ", ", "\n", " | "]).join(passage)
        prefix, suffix = (generate_text(rng, rng.randrange(9)) for _ in range(2))
        texts.append(
            f"{prefix} {rng.choice([passage_text, passage_text.upper()])}! {suffix}"
        )

    flagged_df = flag_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [*items.items()] * 2),
    )
    expected = [
        [
            item_id
            for item_id, item in items.items()
            if brute_force.has_overlap(text, item)
        ]
        for text in texts
    ]
    assert 50 < sum(map(bool, expected)) < 250
    actual_df = flagged_df.select("doc_id", "contaminated", "overlaps.item_id")
    assert_rows(
        actual_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in enumerate(expected)
        ],
    )


def test_reports_overlap_positions_and_flags_each_row_independently(spark):
    item = generate_text(random.Random(1), 20)
    rows = [(1, f"one two {item} three"), (1, "clean"), (None, item), (None, item)]
    docs_df = corpora.with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS contaminated"
    )
    flagged = corpora.collect_without_colliding_columns(
        flag_contamination(docs_df, make_benchmark_df(spark, [(9, item)]))
    )
    full_match = [{"item_id": 9, "first_word": 0, "last_word": 19, "agreeing": 16}]
    offset_match = [full_match[0] | {"first_word": 2, "last_word": 21}]
    assert_rows(
        flagged,
        [
            (*row, bool(overlaps), overlaps)
            for row, overlaps in zip(rows, [offset_match, [], full_match, full_match])
        ],
    )


def test_empty_tables(spark):
    text = generate_text(random.Random(1), 20)
    assert (
        flag_contamination(
            make_documents_df(spark, {}), make_benchmark_df(spark, [(1, text)])
        ).count()
        == 0
    )
    assert_rows(
        flag_contamination(
            make_documents_df(spark, {1: text}), make_benchmark_df(spark, [])
        ),
        [(1, text, [], False)],
    )


def test_job_counts_overlapping_benchmark_items_per_document(spark):
    source = data_folder("sf0.001")
    items = pq.read_table(f"{source}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{source}/documents.parquet").to_pylist()
    counts = {
        doc["doc_id"]: sum(brute_force.has_overlap(doc["text"], item) for item in items)
        for doc in docs
    }
    actual_df = jobs.benchmark_contamination(spark, source).drop("agreeing_words")
    assert any(counts.values())
    assert_rows(
        actual_df, [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    )
