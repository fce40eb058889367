"""An interpretable quality classifier whose log-odds are a sum of human-readable lookup table entries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.vectors import from_matrix, to_matrix
from cohortwise.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from cohortwise.llm.frames import sanitize_text, with_computed_columns
from cohortwise.llm.text_features import text_features
from cohortwise.llm.training import draw_sample, collect_in_sample_order, sigmoid


@dataclass(frozen=True)
class QualityClassifier:
    """An additive text quality classifier. ``model.tables`` reference features by their index in ``features``."""

    features: list[str]
    model: AdditiveModel

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given the full, untruncated text.

        Null texts are scored as empty strings. All rows are preserved, including duplicates, and only an existing
        ``score`` column is overwritten. Empty input produces empty output.
        """
        return with_computed_columns(
            docs,
            sanitize_text(text),
            lambda texts: [self.predict(texts)],
            "score double",
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.model.log_odds(_feature_matrix(texts)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_class: int = 20_000,
    boosting: BoostingSettings = BoostingSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityClassifier:
    """Fit the classifier on at most ``rows_per_class`` documents per 0/1 label (see ``draw_sample``).

    Features are computed on executors and collected to the driver without the text. Sample weights restore the true
    class proportions. If either class is missing, every text gets the same score, close to the prior for label 1.
    """
    sample = draw_sample(docs, labels, label, rows_per_class, doc_id, text)
    feature_names = list(text_features(pa.array([""])))
    features_df = with_computed_columns(
        sample.rows, F.col("text"), _feature_arrays, "features array<double>"
    )
    training_data = collect_in_sample_order(features_df.drop("text"))
    targets = training_data["label"].to_numpy()
    sample_counts = np.bincount(targets, minlength=2)
    if not sample_counts.all():
        return QualityClassifier(
            feature_names, AdditiveModel(sample.prior_log_odds, [], {})
        )

    weights = (sample.class_sizes / sample_counts)[targets]
    features = to_matrix(training_data["features"].combine_chunks(), len(feature_names))
    model = fit_additive_model(
        features, targets, weights / weights.mean(), sample.prior_log_odds, boosting
    )
    return QualityClassifier(feature_names, model)


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _feature_arrays(texts: pa.Array) -> list[pa.Array]:
    return [from_matrix(_feature_matrix(texts))]
