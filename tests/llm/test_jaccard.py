import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.llm import jaccard, linking, set_trie
from cohortwise.llm.jaccard import drop_near_duplicates, link_near_duplicates
from cohortwise.llm.set_trie import similar_sets
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows

SETS = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12)


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with a large near-duplicate cluster, chained edits, duplicates, boilerplate, edge cases and shuffled IDs."""
    rng = random.Random(5)
    template = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[template] * 20,
        template.upper(),
        template.replace(" ", "\n\t"),
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    texts += [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(40)
    ]
    texts += [
        "a b",
        "A  b",
        "b a",
        "a b c",
        "É",
        "é",
        "a b",
        "ab c",
        "a bc",
        "la " * 9,
        "la " * 900,
    ]
    return dict(zip(rng.sample(range(-1_000, 1_000), len(texts)), texts))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    probes=SETS,
    stored=SETS,
    threshold=st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_trie_search_matches_exact_jaccard_similarity(probes, stored, threshold):
    arrays = [pa.array(map(sorted, sets)) for sets in (probes, stored)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_trie, "MEMBERSHIP_BYTES", 50)
        actual = similar_sets(
            threshold, *arrays, np.ones((len(probes), len(stored)), bool)
        )
    assert actual.tolist() == [
        [
            len(probe & candidate) >= threshold * len(probe | candidate)
            for candidate in stored
        ]
        for probe in probes
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "slice_items"),
    [("0.85", 4, 768), ("0.8", 5, 16), ("0.4", 1, 50)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, size, slice_items
):
    monkeypatch.setattr(linking, "SLICE_ITEMS", slice_items)
    texts = make_near_duplicate_corpus()
    linked_df = link_near_duplicates(
        make_documents_df(spark, texts), float(threshold), size
    )
    assert_rows(
        linked_df.drop("text"), brute_force.near_duplicates(texts, threshold, size)
    )


def test_keeps_first_document_per_component_with_oversized_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_ITEMS", 4)
    texts = make_near_duplicate_corpus()
    expected = [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force.near_duplicates(texts, "0.8", 5)
        if doc_id == component_id
    ]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, texts)).select("doc_id"), expected
    )


def test_counts_links_in_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)

    def spy_similar_sets(threshold, probes, stored, candidate_mask):
        n_compared.add(int(candidate_mask.sum()))
        return similar_sets(threshold, probes, stored, candidate_mask)

    monkeypatch.setattr(jaccard, "similar_sets", spy_similar_sets)
    template = generate_text(random.Random(1), 100)
    linked_df = link_near_duplicates(
        make_documents_df(
            spark, {doc_id: f"{template} {doc_id}" for doc_id in range(3_000)}
        )
    )
    assert_rows(linked_df.select("component_id", "n_links").distinct(), [(0, 2_999)])
    assert n_compared.value <= 2 * 3_000


def test_similarity_threshold_is_inclusive(spark):
    texts = {count: " ".join(map(str, range(count + 3))) for count in (14, 17, 20)}
    linked_df = link_near_duplicates(make_documents_df(spark, texts), 0.85, 4)
    assert_rows(
        linked_df.drop("text"), [(14, 14, 14, 0), (17, 17, 17, 1), (20, 20, 17, 1)]
    )


def test_keeps_one_row_per_component_with_duplicate_rows_and_tied_or_null_ids(spark):
    rng = random.Random(1)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (8, text_a + " more"),
        (3, text_b),
        (3, text_b + " more"),
    ]
    rows += [(None, text_c), (None, text_c), (9, None), (9, None), (10, " ")]
    docs_df = corpora.with_clashing_columns(make_documents_df(spark, rows))

    deduplicated = corpora.collect_without_colliding_columns(
        drop_near_duplicates(docs_df)
    ).to_pylist()
    deduplicated = [
        (row["doc_id"], row["text"] and row["text"].removesuffix(" more"))
        for row in deduplicated
    ]
    assert_rows(deduplicated, [(3, text_a), (3, text_b), (None, text_c), *rows[-3:]])

    linked = corpora.collect_without_colliding_columns(
        link_near_duplicates(docs_df)
    ).select(["component_id", "n_links"])
    assert_rows(
        linked,
        [(3, 3)] * 4 + [(3, 1)] * 2 + [(None, 1)] * 2 + [(9, 0), (9, 0), (10, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, {})).count() == 0
