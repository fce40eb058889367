"""Bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.frames import column, sanitize_text

# Sampled ids are broadcast, so the number per class is capped.
MAX_ROWS_PER_CLASS = 1_000_000


@dataclass(frozen=True)
class TrainingSample:
    """Sampled ``rows (draw, label, text)``, capped per class, and the class counts before sampling."""

    rows: DataFrame
    class_sizes: tuple[int, int]

    @property
    def prior_log_odds(self) -> float:
        """The smoothed log odds of label 1. Favours label 0 when there are no labels."""
        return float(np.log((self.class_sizes[1] + 0.1) / (self.class_sizes[0] + 0.9)))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows_per_class: int,
    doc_id: str,
    text: str,
) -> TrainingSample:
    """Draw a stratified sample by hashing document ids, so the result does not depend on partitioning.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels gets label 1, and an id
    with multiple texts keeps the last one in sort order.
    """
    if not 1 <= rows_per_class <= MAX_ROWS_PER_CLASS:
        raise ValueError(
            f"rows_per_class must lie between 1 and {MAX_ROWS_PER_CLASS:,}"
        )
    doc_labels = labels.select(
        column(doc_id).alias("id"), column(label).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.expr("int(max(label)) AS label"))
    )
    class_sizes = dict(doc_labels.groupBy("label").count().collect())

    doc_labels = doc_labels.withColumn("draw", F.xxhash64("id"))
    negatives, positives = (
        doc_labels.filter(F.col("label") == value).orderBy("draw").limit(rows_per_class)
        for value in (0, 1)
    )
    texts = docs.select(column(doc_id).alias("id"), sanitize_text(text).alias("text"))
    sample_df = texts.join(F.broadcast(negatives.union(positives)), "id")
    sample_df = sample_df.groupBy("draw", "label").agg(F.max("text").alias("text"))
    return TrainingSample(sample_df, (class_sizes.get(0, 0), class_sizes.get(1, 0)))


def collect_in_sample_order(df: DataFrame) -> pa.Table:
    """Collect a sample, or a DataFrame derived from it, as an Arrow table sorted by ``draw``."""
    return df.toArrow().sort_by("draw")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
