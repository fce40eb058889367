"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Deduplicate identical texts.
2. Prune texts that cannot reach the threshold because too many of their shingles occur in no other text.
3. Generate candidates by prefix filtering: with shingles sorted by ascending frequency, the prefixes of similar
   sets must overlap (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006).
4. Verify candidates by storing their sets in a prefix tree and traversing it (see ``set_trie``).

No step introduces false negatives. Shingles are represented as 64-bit hashes and stored in the trees in hash order.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    HASH_MULTIPLIER,
    mark_group_starts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from cohortwise.llm.frames import (
    left_join_results,
    column,
    text_digest,
    split_batches,
    share,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from cohortwise.llm.key_filter import KeyFilter
from cohortwise.llm.linking import similarity_groups, with_groups
from cohortwise.llm.set_trie import similar_sets
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.words import TokenizedTexts, hash_at_offsets


def link_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``n_links`` (the number of other rows linked directly) and ``component_id`` (the minimum
    id in the row's connected component). ``component_id`` is null only if every id in the component is null.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words has one
    shingle. Null texts and texts without words have none and never link. Duplicate rows link to each other, but a
    shared id alone does not create a link. Texts are never truncated. Input columns are preserved unless a result
    column overwrites them. Empty input produces empty output.
    """
    rows, result_col = _with_link_results(
        docs, threshold, shingle_size, doc_id, text, count_links=True
    )
    result_struct = F.col(result_col)
    result_columns = {
        "n_shingles": F.coalesce(result_struct["size"], F.lit(0)),
        "component_id": F.coalesce(result_struct["component_id"], column(doc_id)),
        "n_links": F.coalesce(result_struct["n_links"], F.lit(0)),
    }
    return rows.withColumns(result_columns).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each component found by ``link_near_duplicates``, keeping the row with the minimum id.

    Exactly one row per component is kept, even with duplicate rows or tied or null ids. Rows without words are never
    considered duplicates and are all kept.
    """
    rows, result_col = _with_link_results(
        docs, threshold, shingle_size, doc_id, text, count_links=False
    )
    result_struct = F.col(result_col)
    is_representative = result_struct["leads"] & result_struct["first_id"].eqNullSafe(
        column(doc_id)
    )
    with CheckpointManager(docs.sparkSession) as checkpoints:
        rows = checkpoints.keep(rows.filter(result_struct.isNull() | is_representative))
    has_duplicates = F.coalesce(result_struct["copies"] > 1, F.lit(False))
    return (
        rows.filter(~has_duplicates)
        .union(rows.filter(has_duplicates).dropDuplicates([result_col]))
        .drop(result_col)
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as ``(values, offsets)``."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    # Pad short texts to one full shingle with a sentinel that represents no word.
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, size), 0)
    starts = lengths_to_offsets(lengths)
    counts = np.maximum(lengths - size + 1, 0)
    padded = np.full(starts[-1], HASH_MULTIPLIER)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.hashes()

    shingles = hash_at_offsets(
        padded, concat_ranges(starts[:-1], counts), range(size), size
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = mark_group_starts(shingles, lengths_to_row_indices(counts))
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _with_link_results(
    docs: DataFrame,
    threshold: float,
    size: int,
    doc_id: str,
    text: str,
    count_links: bool,
) -> tuple[DataFrame, str]:
    """Add a struct column of link results (null for texts without words). Return the DataFrame and the column name."""
    if not (0 < threshold <= 1 and size >= 1):
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_size must be positive"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    digest = text_digest(sanitize_text(text))
    result_col = temp_column_name()
    rows = docs.select(
        digest.alias("digest"),
        column(doc_id).alias("id"),
        sanitize_text(text).alias("text"),
    )

    with CheckpointManager(docs.sparkSession) as checkpoints:
        texts = checkpoints.write(
            _distinct_texts(rows, size, probed_share=min(1, 2 * (1 - ratio)))
        )
        candidates = checkpoints.write(_prune_by_probes(texts, ratio))
        candidate_filter = share(
            docs.sparkSession, KeyFilter.build(candidates, F.xxhash64("digest"))
        )
        sets = rows.select("digest", F.xxhash64("digest").alias("key"), "text")
        sets = sets.mapInArrow(
            partial(_shingle_candidates, size, candidate_filter),
            "digest binary, payload array<bigint>",
        )
        items = checkpoints.write(
            sets.dropDuplicates(["digest"]).join(candidates, "digest").drop("digest")
        )
        candidate_filter.destroy()

        # Triangle inequality: two sets within half the maximum Jaccard distance of a third link to each other.
        # If only components are needed, a link to the third set is enough.
        predicates = [
            partial(similar_sets, cutoff)
            for cutoff in (ratio, (1 + ratio) / 2 if count_links else ratio)
        ]
        groups = similarity_groups(
            checkpoints,
            items,
            _prefix_filter_keys(checkpoints, items, ratio),
            *predicates,
        )
        result_fields = [
            "node",
            "first_id",
            "copies",
            "size",
            "component_id",
            "leads",
            *["n_links"] * count_links,
        ]
        result_struct = F.struct(*result_fields).alias(result_col)
        return (
            left_join_results(
                docs,
                digest,
                checkpoints.keep(
                    with_groups(texts, groups).select("digest", result_struct)
                ),
                "digest",
            ),
            result_col,
        )


def _max_unshared_shingles(ratio: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return F.expr(
        f"size * {ratio.denominator - ratio.numerator}L div {ratio.denominator}"
    )


def _distinct_texts(rows: DataFrame, size: int, probed_share: Fraction) -> DataFrame:
    """Deduplicate texts that have words, adding a node id, set ``size`` and ``probes`` (shingles in a fixed hash range)."""
    max_hash = int(probed_share * (2**64 - 1)) - 2**63

    def compute_sizes_and_probes(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        shingles, offsets = shingle_sets(texts, size)
        return np.diff(offsets), list_array(
            shingles[shingles <= max_hash],
            lengths_to_offsets(shingles <= max_hash)[offsets],
        )

    with_probes = with_computed_columns(
        rows,
        F.col("text"),
        compute_sizes_and_probes,
        "size bigint, probes array<bigint>",
    ).filter("size > 0")
    agg_exprs = [
        "min(id) AS first_id",
        "count(*) AS copies",
        "first(size) AS size",
        "first(probes) AS probes",
    ]
    return (
        with_probes.groupBy("digest")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _prune_by_probes(texts: DataFrame, ratio: Fraction) -> DataFrame:
    """Drop texts whose probes alone include too many unshared shingles to reach the threshold."""
    probes = texts.select("node", F.explode("probes").alias("shingle"))
    unshared_probes = (
        probes.groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .filter("n = 1")
    )
    with_counts = texts.drop("probes").join(
        unshared_probes.groupBy("node").agg(F.count("*").alias("n_own")), "node", "left"
    )
    return with_counts.filter(
        F.coalesce("n_own", F.lit(0)) <= _max_unshared_shingles(ratio)
    ).drop("n_own")


def _prefix_filter_keys(
    checkpoints: CheckpointManager, items: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``(node, key)`` rows for the shared shingles among each set's ``_max_unshared_shingles`` + 1 rarest."""
    shingles = items.select(
        "node",
        _max_unshared_shingles(ratio).alias("slack"),
        F.explode("payload").alias("key"),
    )
    shared_shingles = checkpoints.write(
        shingles.groupBy("key")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    with_frequency = shingles.join(shared_shingles, "key", "left").fillna(
        {"frequency": 1}
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("frequency", "key"))
    return (
        with_frequency.withColumn("place", rank)
        .filter("place <= slack + 1 AND frequency > 1")
        .select("node", "key")
    )


def _shingle_candidates(
    size: int, wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filtered_batches = (
        batch.take(wanted.value.select(batch["key"].to_numpy())) for batch in batches
    )
    for batch in split_batches(filtered_batches):
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "payload": list_array(*shingle_sets(batch["text"], size)),
            }
        )
