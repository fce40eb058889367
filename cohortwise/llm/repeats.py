"""Exact substring deduplication using suffix ranks (Lee et al., "Deduplicating training data", 2022)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import mark_group_starts, flatten_bytes, list_array, mix64
from cohortwise.llm.frames import (
    left_join_results,
    column,
    text_digest,
    split_batches,
    temp_column_name,
)
from cohortwise.llm.minimizers import minimizer_runs
from cohortwise.llm.sorting import running_sums
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.suffix_ranks import (
    RUN_COLUMNS,
    RUN_SCHEMA,
    map_runs_by_text,
    columns_to_numpy,
    rank_suffixes,
)

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    doc_id: str = "doc_id",
    text: str = "text",
    first_depth: int = 32,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings never
    cross documents, may overlap, and are matched against the original input. Adds ``n_bytes``, the maximal
    ``removed_spans`` (``start`` and ``stop`` in UTF-8 bytes), their total length ``n_removed``, and the remaining
    bytes as ``kept``. The ``kept`` column is binary because a span can end inside a multibyte character.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered deterministically by digest. Texts are
    never truncated. Input columns pass through unless an output column replaces them. Empty input gives empty output.

    Suffixes are ranked by their first ``first_depth`` bytes and then by prefix doubling; see ``suffix_ranks``.
    Ranking skips exact duplicates of earlier texts, as well as passages that are provably unique.
    """
    if min_length < 1 or first_depth < 1:
        raise ValueError("min_length and first_depth must be positive")
    text_bytes = F.coalesce(column(text).cast("binary"), F.lit(b""))
    rows = docs.select(
        text_digest(text_bytes).alias("digest"),
        column(doc_id).alias("id"),
        text_bytes.alias("text"),
    )
    rows = rows.filter(F.length("text") >= min_length)

    with CheckpointManager(docs.sparkSession, few_files=True) as checkpoints:
        offsets = checkpoints.write(_assign_global_offsets(checkpoints, rows))
        texts = checkpoints.write(
            rows.dropDuplicates(["digest"])
            .join(offsets, "digest")
            .select("origin", "text")
        )
        passages = checkpoints.write(_find_candidate_passages(texts, min_length))
        checkpoints.drop(texts)
        spans = _covered_spans(
            rank_suffixes(checkpoints, passages, min_length, first_depth), min_length
        )
        result_col = F.struct("first_id", "spans").alias(
            temp_name := temp_column_name()
        )
        results = checkpoints.keep(
            offsets.join(spans, "origin", "left").select("digest", result_col)
        )

    result_col = F.col(temp_name)
    n_bytes = F.length(text_bytes).cast("bigint")
    is_duplicate = result_col.isNotNull() & ~result_col["first_id"].eqNullSafe(
        column(doc_id)
    )
    full_span = F.array(F.struct(F.lit(0), n_bytes)).cast(SPANS_TYPE)
    spans = F.when(is_duplicate, full_span).otherwise(
        F.coalesce(result_col["spans"], F.array())
    )
    remaining_bytes = _remove_spans(text_bytes, F.col("removed_spans"))
    annotated = (
        left_join_results(docs, text_digest(text_bytes), results, "digest")
        .withColumn("removed_spans", spans)
        .drop(temp_name)
    )
    deduplicated = annotated.withColumns({"n_bytes": n_bytes, "kept": remaining_bytes})
    return deduplicated.withColumn("n_removed", F.expr("n_bytes - length(kept)"))


def _assign_global_offsets(
    checkpoints: CheckpointManager, rows: DataFrame
) -> DataFrame:
    """Assign each distinct text a global byte offset, ordered by its smallest id, with one-byte gaps between texts."""
    texts = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.max(F.length("text")).alias("n_bytes")
    )
    texts = texts.selectExpr("*", "isnull(first_id) AS is_last", "n_bytes + 1L AS end")
    texts = running_sums(checkpoints, texts, ["is_last", "first_id", "digest"], ["end"])
    return texts.selectExpr("digest", "first_id", "end - n_bytes AS origin")


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract the passages whose windows have a repeated minimizer. All other windows are unique."""
    runs = texts.mapInArrow(
        partial(_keyed_runs, window), f"{RUN_SCHEMA}, key bigint, recurs boolean"
    )
    runs = (
        runs.withColumn("n", F.count("*").over(Window.partitionBy("key")))
        .filter("recurs OR n > 1")
        .select(RUN_COLUMNS)
    )
    passages_sql = "transform(spans, s -> struct(s.start, substring(text, int(s.start) + 1, int(s.stop - s.start))))"
    return texts.join(_covered_spans(runs, window), "origin").selectExpr(
        "origin", f"inline({passages_sql}) AS (offset, text)"
    )


def _keyed_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        runs = minimizer_runs(*flatten_bytes(batch["text"]), window)
        origins = batch["origin"].to_numpy()[runs.text]
        _, first_indices, codes, counts = np.unique(
            runs.minimizer, return_index=True, return_inverse=True, return_counts=True
        )
        # Key one run per minimizer by that minimizer. The rest are known repeats, so hash their positions to avoid skew.
        keys = mix64((origins + runs.offset).view(np.uint64)).view(np.int64)
        keys[first_indices] = runs.minimizer[first_indices]
        columns = [
            origins,
            runs.offset,
            runs.length,
            keys,
            runs.recurs | (counts > 1)[codes],
        ]
        yield pa.record_batch(columns, [*RUN_COLUMNS, "key", "recurs"])


def _covered_spans(runs: DataFrame, window: int) -> DataFrame:
    """For each text, merge the windows starting at the positions in ``runs`` into maximal byte ``spans``."""

    def merge_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        origins, starts, lengths = columns_to_numpy(batch, *RUN_COLUMNS)
        stops = starts + lengths + window - 1
        group_starts = np.flatnonzero(
            mark_group_starts(origins) | (starts > np.roll(stops, 1))
        )
        spans = pa.StructArray.from_arrays(
            [starts[group_starts], np.maximum.reduceat(stops, group_starts)],
            ["start", "stop"],
        )
        text_starts = np.flatnonzero(mark_group_starts(origins[group_starts]))
        spans = list_array(spans, np.append(text_starts, len(group_starts)))
        return pa.record_batch(
            {"origin": origins[group_starts[text_starts]], "spans": spans}
        )

    return map_runs_by_text(
        runs.select(RUN_COLUMNS), merge_spans, f"origin bigint, spans {SPANS_TYPE}"
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``.

    The parts are cast to strings because only strings can be joined in linear time. The casts preserve the bytes.
    """
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(text_bytes).cast("bigint"))
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(text_bytes, start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(parts, "").cast("binary")
