"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, "Similarity estimation techniques", 2002).

Two vectors at an angle t lie on the same side of a random hyperplane with probability 1 - t / pi. The sign bits
of several projections form the bucket key for one hash table. Vectors that collide in any table are verified with
exact cosine similarity, and the resulting links are grouped into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import list_array, slice_by_size
from cohortwise.llm.frames import (
    left_join_results,
    column,
    text_digest,
    temp_column_name,
)
from cohortwise.llm.linking import similarity_groups, with_groups
from cohortwise.llm.steps import CheckpointManager

# Key bits beyond those needed to index the vectors, so that unrelated vectors rarely collide.
EXTRA_BITS = 5
MAX_TABLES = 128
# Maximum number of projections a task holds in memory at once.
MAX_SIGNS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class RandomHyperplaneLSH:
    n_bits: int
    n_tables: int
    seed: int

    @classmethod
    def fitting(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> Self:
        """Choose the longest useful key that meets ``miss_rate`` at the threshold with at most ``MAX_TABLES`` tables."""
        collision_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        for n_bits in range(min(n_vectors.bit_length() + EXTRA_BITS, 62), 0, -1):
            n_tables = math.ceil(
                math.log(miss_rate) / math.log1p(-(collision_prob**n_bits))
            )
            if n_tables <= MAX_TABLES:
                break
        return cls(n_bits, n_tables, seed)

    def signatures(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_planes = self.n_bits * self.n_tables
        planes = np.empty((0, 0))
        for batch in batches:
            for row_slice in slice_by_size(
                np.full(len(batch), n_planes), MAX_SIGNS_PER_CHUNK
            ):
                for dim, (row_indices, vectors) in _group_by_dimension(
                    batch["payload"][row_slice]
                ).items():
                    if len(planes) != dim:
                        planes = np.random.default_rng(
                            [self.seed, dim]
                        ).standard_normal((dim, n_planes))
                    bucket_keys = (vectors @ planes > 0).reshape(-1, self.n_bits) @ (
                        1 << np.arange(self.n_bits)
                    )
                    bucket_keys = list_array(
                        bucket_keys, np.arange(len(row_indices) + 1) * self.n_tables
                    )
                    yield batch[row_slice].select(["node", "family"]).take(
                        row_indices
                    ).append_column("signs", bucket_keys)


def link_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster rows whose cosine similarity, in double precision, is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the row's
    connected component) and ``kept`` (whether the row has that id). There are no false positives. A pair exactly at
    the threshold is missed with probability ``miss_rate`` at any input size, and more similar pairs less often.

    If ``within`` is set, rows link only when they have the same non-null value in that column. Vectors of different
    dimensions never link, nor do null, empty or zero vectors, or those with a null or non-finite element.
    Duplicate rows link to each other. ``component_id`` is null only if every id in the component is null.
    Input columns are preserved unless a result column overwrites them. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    embedding = column(vector).cast("array<double>")
    blocking_key = column(within) if within else F.lit(0)
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    has_no_nulls = F.array_size(F.array_compact(embedding)) == F.array_size(embedding)
    is_valid = (
        blocking_key.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    dedup_key = F.when(
        is_valid, F.struct(blocking_key.alias("scope"), column(vector).alias("vector"))
    )

    with CheckpointManager(vectors.sparkSession) as checkpoints:
        valid_rows = vectors.select(
            dedup_key.alias("identity"), column(vec_id).alias("id")
        ).filter("identity IS NOT NULL")
        distinct_vectors = valid_rows.groupBy("identity").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        distinct_vectors = checkpoints.write(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        items = distinct_vectors.selectExpr(
            "*", "CAST(identity.vector AS array<double>) AS payload"
        )

        lsh = RandomHyperplaneLSH.fitting(
            distinct_vectors.count(), threshold, miss_rate, seed
        )
        block_digest = text_digest(
            F.to_json(F.struct("identity.scope", F.size("payload")))
        ).alias("family")
        signatures = items.select("node", block_digest, "payload")
        signatures = signatures.mapInArrow(
            lsh.signatures, "node bigint, family binary, signs array<bigint>"
        )
        bucket_keys = signatures.selectExpr("*", "posexplode(signs)").selectExpr(
            "node", "struct(col, pos, family) AS key"
        )

        # Triangle inequality: two vectors within half the threshold angle of a third are within the threshold of each other.
        predicates = [
            partial(_cosine_links, cosine)
            for cosine in (threshold, math.cos(math.acos(threshold) / 2) + 1e-12)
        ]
        groups = similarity_groups(checkpoints, items, bucket_keys, *predicates)
        result_struct = F.struct("n_links", "component_id").alias(
            result_col := temp_column_name()
        )
        linked = checkpoints.keep(
            with_groups(distinct_vectors, groups)
            .filter("n_links > 0")
            .select("identity", result_struct)
        )

    component_id = F.coalesce(F.col(result_col)["component_id"], column(vec_id))
    result_columns = {
        "n_links": F.coalesce(F.col(result_col)["n_links"], F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(column(vec_id)),
    }
    return (
        left_join_results(vectors, dedup_key, linked, "identity")
        .withColumns(result_columns)
        .drop(result_col)
    )


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and matrix, scaling rows by powers of two so squares cannot overflow."""
    dims = vectors.value_lengths().to_numpy()
    matrices = {}
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        matrix = vectors.take(row_indices).flatten().to_numpy().reshape(-1, dim)
        matrices[dim] = row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1]
        )
    return matrices


def _cosine_links(
    threshold: float, left: pa.Array, right: pa.Array, _: np.ndarray
) -> np.ndarray:
    [(_, lhs)], [(_, rhs)] = (
        _group_by_dimension(left).values(),
        _group_by_dimension(right).values(),
    )
    return (
        lhs @ rhs.T / np.sqrt(np.outer((lhs * lhs).sum(1), (rhs * rhs).sum(1)))
        >= threshold
    )
