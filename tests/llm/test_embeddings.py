import math

import numpy as np
import pytest

from cohortwise.llm import linking
from cohortwise.llm.embeddings import (
    MAX_TABLES,
    RandomHyperplaneLSH,
    link_similar_vectors,
)
from cohortwise.runtime import create_local_df
from tests.llm import brute_force, corpora
from tests.support import assert_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a vector of random magnitude with exactly the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return rng.uniform(0.1, 9) * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


@pytest.mark.parametrize("slice_items", [768, 40])
def test_links_match_brute_force(spark, monkeypatch, slice_items):
    monkeypatch.setattr(linking, "SLICE_ITEMS", slice_items)
    rng = np.random.default_rng(0)
    vectors = list(rng.standard_normal((150, 32)))
    vectors += [
        make_vector_at_cosine(rng, vector, rng.choice([0.98 - 1e-9, 0.98 + 1e-9]))
        for vector in vectors
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.985))
    vectors += [
        make_vector_at_cosine(rng, vectors[0], rng.uniform(0.985, 0.995))
        for _ in range(200)
    ] + [vectors[0]] * 50
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    ids = rng.permutation(len(vectors)).tolist()

    vectors_df = create_local_df(
        spark, zip(ids, map(list, vectors), labels.tolist()), SCHEMA
    ).repartition(3)
    linked_df = link_similar_vectors(vectors_df, within="label")
    assert_rows(
        linked_df.select(RESULT_COLUMNS),
        brute_force.find_similar_vectors(ids, np.array(vectors), labels, 0.98),
    )


def test_invalid_or_mismatched_vectors_and_labels_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    rows += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0, -2.0], 1), (24, [1.0, 2.0], 2)]
    parallel_rows = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    vectors_df = corpora.with_clashing_columns(
        create_local_df(spark, rows + parallel_rows, SCHEMA)
    )
    linked = corpora.collect_without_colliding_columns(
        link_similar_vectors(vectors_df, within="label"), keep=["label"]
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in parallel_rows
    ]
    assert_rows(linked.select(RESULT_COLUMNS), expected)


def test_compares_all_rows_without_a_grouping_column(spark):
    linked_df = link_similar_vectors(
        create_local_df(spark, [(1, [0.3, 0.7], 1), (2, [0.6, 1.4], None)], SCHEMA),
        threshold=1,
    )
    assert_rows(linked_df.select(RESULT_COLUMNS), [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(create_local_df(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("n_vectors", [0, 1_000, 10**7, 10**11])
def test_lsh_miss_rate_is_bounded_at_any_table_size(n_vectors):
    lsh = RandomHyperplaneLSH.fitting(n_vectors, threshold=0.98, miss_rate=1e-5, seed=0)
    assert lsh.n_tables <= MAX_TABLES
    assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.n_bits) ** lsh.n_tables <= 1e-5
