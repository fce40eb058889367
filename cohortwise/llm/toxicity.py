"""Toxicity classifier that runs a bidirectional RNN over all overlapping windows of a text.

Each token has a word embedding and a character n-gram embedding, so the network also handles
out-of-vocabulary words. A text's score is the maximum over its windows. Labels are document-level, so
training alternates between selecting each text's highest-scoring window and training on those windows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_rows,
    lengths_to_row_indices,
)
from cohortwise.llm.frames import MAX_CHUNK_BYTES, sanitize_text, with_computed_columns
from cohortwise.llm.recurrent import Adam, RecurrentNetwork
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.training import draw_sample, collect_in_sample_order, sigmoid
from cohortwise.llm.words import TokenizedTexts, hash_character_ngrams, hash_strings

# Words and character n-grams are hashed into two embedding tables of this many rows each.
EMBEDDING_TABLE_ROWS = 1 << 20
NGRAM_SIZE = 5
# Windows scored per forward pass; small enough to fit in the CPU cache.
WINDOW_BATCH_SIZE = 512
# Clip gradients to this norm, since RNN gradients can explode.
MAX_GRADIENT_NORM = 0.5


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters.

    Windows span ``window`` words and start every ``stride`` words. The highest-scoring windows are selected
    ``n_searches`` times. Word embeddings are masked in a ``word_dropout`` fraction of training windows, so the
    network learns to use the character n-grams.
    """

    window: int = 128
    stride: int = 96
    embedding_size: int = 2
    n_units: int = 16
    n_searches: int = 4
    steps_per_search: int = 75
    batch_size: int = 64
    learning_rate: float = 0.03
    embedding_rate: float = 1.0
    word_dropout: float = 0.25
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "The stride must be positive and leave no gap between windows"
            )


@dataclass(frozen=True)
class EmbeddingIndices:
    """Row indices into the word and character n-gram embedding tables for a set of words."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    n_grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Self:
        ngram_hashes, ngram_counts = hash_character_ngrams(vocabulary, NGRAM_SIZE)
        word_rows, gram_rows = (
            (hashes % EMBEDDING_TABLE_ROWS).astype(np.int32)
            for hashes in (hash_strings(vocabulary), ngram_hashes)
        )
        return cls(word_rows, gram_rows, ngram_counts, lengths_to_offsets(ngram_counts))

    def take(self, word_indices: np.ndarray) -> Self:
        ngram_counts = self.n_grams[word_indices]
        gram_rows = self.gram_rows[
            concat_ranges(self.gram_offsets[word_indices], ngram_counts)
        ]
        return EmbeddingIndices(
            self.word_rows[word_indices],
            gram_rows,
            ngram_counts,
            lengths_to_offsets(ngram_counts),
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a batch of texts. A text's last window is aligned to its end; empty texts have none."""

    words: TokenizedTexts
    width: int
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, tokens: TokenizedTexts, width: int, stride: int) -> Self:
        last_start = np.maximum(tokens.lengths - width, 0)
        counts = np.where(tokens.lengths > 0, -(-last_start // stride) + 1, 0)
        text_indices = lengths_to_row_indices(counts)
        starts = tokens.offsets[text_indices] + np.minimum(
            stride * concat_ranges(np.zeros_like(counts), counts),
            last_start[text_indices],
        )
        return cls(
            tokens,
            width,
            starts,
            np.minimum(tokens.lengths, width)[text_indices],
            lengths_to_offsets(counts),
        )

    def codes(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' token codes as a (timestep, window) matrix, and a mask that is false for padding."""
        timesteps = np.arange(self.width)[:, None]
        mask = timesteps < self.lengths[window_indices]
        return self.words.codes[self.starts[window_indices] + timesteps * mask], mask

    def measure(
        self, score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``score_fn(codes, mask)`` in batches and return one score per window."""
        scores = np.empty(len(self.starts))
        for batch in slice_by_size(np.ones(len(scores), int), WINDOW_BATCH_SIZE):
            scores[batch] = score_fn(*self.codes(batch))
        return scores


@dataclass
class ToxicityClassifier:
    """A fitted toxicity model. Falls back to ``prior_log_odds`` when ``network`` is None."""

    settings: NetworkSettings
    prior_log_odds: float
    network: RecurrentNetwork | None = None
    word_table: np.ndarray | None = None
    gram_table: np.ndarray | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the maximum toxicity probability over all windows of the untruncated text.

        Null texts and texts without words score 0. All rows are preserved, including duplicates, and only an
        existing ``score`` column is overwritten. Empty input produces empty output.
        """
        return with_computed_columns(
            docs,
            sanitize_text(text),
            lambda texts: [self.predict(texts)],
            "score double",
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        tokens = TokenizedTexts.folded(texts)
        windows = Windows.over(tokens, self.settings.window, self.settings.stride)
        log_odds = np.full(len(windows.starts), self.prior_log_odds)
        if self.network is not None:
            log_odds += self.window_evidence(
                windows, self.embed(EmbeddingIndices.of(tokens.vocabulary))
            )
        return reduce_rows(np.maximum, sigmoid(log_odds), windows.offsets)

    def embed(self, embedding_indices: EmbeddingIndices) -> np.ndarray:
        ngram_embeddings = reduce_rows(
            np.add,
            self.gram_table[embedding_indices.gram_rows],
            embedding_indices.gram_offsets,
        )
        ngram_embeddings /= np.maximum(embedding_indices.n_grams, 1)[:, None]
        return np.concatenate(
            [self.word_table[embedding_indices.word_rows], ngram_embeddings], 1
        )

    def window_evidence(self, windows: Windows, embeddings: np.ndarray) -> np.ndarray:
        """Return the network's log odds for each window, assuming balanced classes."""
        return windows.measure(
            lambda codes, mask: self.network.forward(embeddings.take(codes, 0), mask)[0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_class: int = 4_000,
    bytes_per_class: int = 10 << 20,
    settings: NetworkSettings = NetworkSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityClassifier:
    """Train on untruncated texts, sampling at most ``rows_per_class`` and ``bytes_per_class`` for each 0/1 label.

    See ``draw_sample`` for how invalid or conflicting labels are handled. Unless both classes have a text with
    words, no network is trained, and every text with words gets the same score, close to the positive rate.
    """
    sample = draw_sample(docs, labels, label, rows_per_class, doc_id, text)
    with CheckpointManager(docs.sparkSession) as checkpoints:
        rows = checkpoints.write(
            sample.rows.where(F.octet_length("text") <= bytes_per_class)
        )
        sizes = collect_in_sample_order(
            rows.selectExpr("draw", "label", "bigint(octet_length(text)) AS size")
        ).to_pandas()
        draw_cutoffs = (
            sizes[sizes.groupby("label")["size"].cumsum() <= bytes_per_class]
            .groupby("label")
            .draw.max()
        )
        budget_filter = " OR ".join(
            [
                "false",
                *(
                    f"label = {value} AND draw <= {draw}"
                    for value, draw in draw_cutoffs.items()
                ),
            ]
        )
        rows = collect_in_sample_order(rows.where(budget_filter))
    return train_network(
        rows["text"].combine_chunks(),
        rows["label"].to_numpy(),
        sample.prior_log_odds,
        settings,
    )


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    prior_log_odds: float,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityClassifier:
    """Fit the network to a sample using class-balanced mini-batches."""
    tokens = TokenizedTexts.joined(
        [
            TokenizedTexts.folded(texts[chunk])
            for chunk in slice_by_size(byte_lengths(texts), MAX_CHUNK_BYTES)
        ]
    )
    rng = np.random.default_rng(settings.seed)
    indices_by_class = [
        np.flatnonzero((labels == value) & (tokens.lengths > 0)) for value in (0, 1)
    ]
    if not all(map(len, indices_by_class)):
        return ToxicityClassifier(settings, prior_log_odds)

    windows = Windows.over(tokens, settings.window, settings.stride)
    embedding_indices = EmbeddingIndices.of(tokens.vocabulary)
    network = RecurrentNetwork.random(
        2 * settings.embedding_size, settings.n_units, rng
    )
    model = ToxicityClassifier(
        settings,
        prior_log_odds,
        network,
        *_init_embeddings(tokens, embedding_indices, labels, settings),
    )
    optimizer = Adam(network.weights)
    n_steps = settings.n_searches * settings.steps_per_search

    # The network is still untrained, so rank windows by the sum of their words' initial toxicity scores.
    word_scores = model.embed(embedding_indices).sum(1)
    window_scores = windows.measure(
        lambda codes, mask: (word_scores[codes] * mask).sum(0)
    )
    for search_round in range(settings.n_searches):
        if search_round:
            window_scores = model.window_evidence(
                windows, model.embed(embedding_indices)
            )
        ranked_windows = np.lexsort(
            [-window_scores, lengths_to_row_indices(np.diff(windows.offsets))]
        )
        for _ in range(settings.steps_per_search):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_size // 2)
                    for indices in indices_by_class
                ]
            )
            codes, mask = windows.codes(ranked_windows[windows.offsets[batch]])
            word_keep_mask = rng.random(len(batch)) >= settings.word_dropout
            gradients = _update_embeddings(
                model, embedding_indices, codes, mask, labels[batch], word_keep_mask
            )
            optimizer.step(
                gradients, settings.learning_rate * (1 - optimizer.n_steps / n_steps)
            )
    return model


def _update_embeddings(
    model: ToxicityClassifier,
    embedding_indices: EmbeddingIndices,
    codes: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    word_keep_mask: np.ndarray,
) -> dict[str, np.ndarray]:
    """Apply one SGD step to both embedding tables and return the clipped gradients of the network weights.

    Plain SGD barely updates rare words, which keeps the tables from memorizing the training sample.
    """
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    embedding_indices = embedding_indices.take(unique_codes)
    keep_mask = np.column_stack([word_keep_mask, np.ones_like(word_keep_mask)]).repeat(
        model.settings.embedding_size, 1
    )
    log_odds, trace = model.network.forward(
        model.embed(embedding_indices)[inverse] * keep_mask, mask
    )
    gradients, d_inputs = model.network.backward(
        trace, ((sigmoid(log_odds) - labels) / len(labels)).astype("f4")
    )

    d_embeddings = np.stack(
        [
            np.bincount(inverse.ravel(), d.ravel())
            for d in np.moveaxis(d_inputs * keep_mask, 2, 0)
        ],
        1,
    )
    norm = math.sqrt(
        sum(
            np.square(gradient).sum()
            for gradient in [d_embeddings, *gradients.values()]
        )
    )
    scale = MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
    word_updates, pooled_ngram_updates = np.split(
        model.settings.embedding_rate * scale * d_embeddings.astype("f4"), 2, axis=1
    )
    ngram_updates = (
        pooled_ngram_updates / np.maximum(embedding_indices.n_grams, 1)[:, None]
    ).astype("f4")
    np.subtract.at(model.word_table, embedding_indices.word_rows, word_updates)
    np.subtract.at(
        model.gram_table,
        embedding_indices.gram_rows,
        np.repeat(ngram_updates, embedding_indices.n_grams, 0),
    )
    return {name: scale * gradient for name, gradient in gradients.items()}


def _init_embeddings(
    tokens: TokenizedTexts,
    embedding_indices: EmbeddingIndices,
    labels: np.ndarray,
    settings: NetworkSettings,
) -> np.ndarray:
    """Initialize embeddings to zero, except for the first dimension, which scores association with toxic texts.

    A few hundred labelled texts are too few for gradient descent alone to find the discriminative words.
    Within a text, each word counts once, and each n-gram once per distinct word that contains it.
    """
    counts = np.zeros((2, 2, EMBEDDING_TABLE_ROWS), np.int32)
    for codes, label in zip(np.split(tokens.codes, tokens.offsets[1:-1]), labels):
        text_embedding_indices = embedding_indices.take(np.unique(codes))
        counts[0, label, text_embedding_indices.word_rows] += 1
        np.add.at(counts[1, label], text_embedding_indices.gram_rows, np.int32(1))
    tables = np.zeros((2, EMBEDDING_TABLE_ROWS, settings.embedding_size), np.float32)
    for table, (n_clean, n_toxic) in zip(tables, counts):
        toxic_rows = np.flatnonzero(n_toxic)
        table[toxic_rows, 0] = _shrunk_log_odds_ratio(
            n_clean[toxic_rows],
            n_toxic[toxic_rows],
            (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2),
        )
    return tables


def _shrunk_log_odds_ratio(
    n_clean: np.ndarray, n_toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Shrink the log odds ratio, floored at 0, by the posterior probability of a real effect (prior odds 1:1000)."""
    toxic_rate = (n_toxic + base_rate) / (n_toxic + n_clean + 1)
    log_odds_ratio = np.log(toxic_rate / base_rate) - np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    log_likelihood_ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return (
        np.maximum(log_odds_ratio, 0) * sigmoid(log_likelihood_ratio - np.log(1000)) / 2
    )
